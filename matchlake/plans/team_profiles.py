"""Cluster teams into playing profiles by goals scored, goals conceded and draw rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from matchlake.functions.expressions import named_exprs
from matchlake.operators import sides
from matchlake.sources.scratch import materialize

_FEATURES = {
    "scored_per_match": f"{sides.GOALS_FOR} / {sides.PLAYED}",
    "conceded_per_match": f"{sides.GOALS_AGAINST} / {sides.PLAYED}",
    "draw_share": f"{sides.DRAWS} / {sides.PLAYED}",
}
# Run k-means up to _KMEANS_STARTS times, while the unexplained variance ratio exceeds this value.
_GOOD_FIT_THRESHOLD = 0.55
_KMEANS_STARTS = 5


def team_clusters(raw_matches: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each team's averages and its ``cluster_id`` from k-means on standardised features."""
    teams = materialize(
        sides.finished_sides(raw_matches)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id")
        .agg(*named_exprs(played=sides.PLAYED, **_FEATURES))
    )
    stat_exprs = (
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES
    )
    team_count, *feature_stats = teams.selectExpr("count(*)", *stat_exprs).first()
    z_scores = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev
    ]
    if not z_scores:
        return teams.withColumn("cluster_id", lit(0))
    team_features = teams.withColumn("features", array_to_vector(array(*z_scores)))

    models = []
    for seed in range(_KMEANS_STARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
        )
        models.append(kmeans.fit(team_features))
        if models[-1].summary.trainingCost <= _GOOD_FIT_THRESHOLD * team_count * len(
            z_scores
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(team_features).drop("features")
