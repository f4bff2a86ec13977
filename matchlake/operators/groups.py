"""Estimate group sizes and distribute work so that skewed groups do not overload a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from matchlake.functions.expressions import named_exprs
from matchlake.sources.scratch import materialize

# Session config: the maximum number of rows per key that a single task may process.
GROUP_ROWS_SETTING = "spark.matchlake.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
# Session config: the equivalent limit for narrow rows processed in NumPy, about 50 MB by default.
SOLVER_ROWS_SETTING = "spark.matchlake.maxSolverRows"
DEFAULT_SOLVER_ROWS = 1_000_000

# Expected number of sampled rows for a key whose size equals the limit.
_SAMPLES_AT_LIMIT = 100


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_solver_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that NumPy may process in a single task."""
    return int(spark.conf.get(SOLVER_ROWS_SETTING, str(DEFAULT_SOLVER_ROWS)))


def estimate_max_group_size(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> int:
    """Estimate the largest group's row count, accurately enough to compare it with ``limit``."""
    fraction = min(1.0, _SAMPLES_AT_LIMIT / (limit or max_group_rows(df.sparkSession)))
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    largest_group = counts.select("count").orderBy(desc("count")).first()
    return round(largest_group["count"] / fraction) if largest_group else 0


def repartition_by_group_size(
    df: DataFrame, group: str, keys: Sequence[str], target_bytes: int
) -> DataFrame:
    """Hash-partition each ``group`` by ``keys`` into dedicated partitions of about ``target_bytes``.

    Adaptive execution uses compressed sizes, but a sort holds its rows uncompressed, which is ten
    times larger for JSON. Sizes are therefore computed up front, collecting one value per group.
    """
    varlen_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = (zeroifnull(octet_length(name)).cast("bigint") for name in varlen_columns)
    row_bytes = sum(lengths, lit(8 * len(df.columns)))
    partition_ranges, total_partitions = [], 0
    for group_hash, group_bytes in sorted(
        df.groupBy(xxhash64(group)).agg(F.sum(row_bytes)).collect()
    ):
        num_partitions = math.ceil(group_bytes / target_bytes)
        partition_ranges.append(
            f"{group_hash}L, struct({total_partitions} AS first, {num_partitions} AS tasks)"
        )
        total_partitions += num_partitions
    if not partition_ranges:
        return df
    partition_range = expr(f"map({', '.join(partition_ranges)})")[xxhash64(group)]
    partition_id = partition_range["first"] + pmod(
        xxhash64(*keys), partition_range["tasks"]
    )
    return df.repartitionById(total_partitions, partition_id.cast("int"))


def solve_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    in_task: Callable[[pa.Table], pa.Table],
    by_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an iterative computation on independent groups of any size, with non-null ``keys``.

    Groups within the solver limit use the local solver ``in_task``, at the cost of one shuffle. They
    are hashed into buckets because per-group call overhead would dominate. Larger groups use the
    distributed solver ``by_joins``. Both must accept multiple groups at once and return ``schema``.
    """
    spark, df = df.sparkSession, materialize(df)
    limit = max_solver_rows(spark)
    sizes = df.groupBy(*keys).count()
    total_rows, max_group_size = sizes.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    num_buckets = max(
        total_rows // max_group_rows(spark), 4 * spark.sparkContext.defaultParallelism
    )

    def solve_small_groups(small_groups: DataFrame) -> DataFrame:
        bucket = named_exprs(
            _bundle=f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
        )
        return (
            small_groups.select("*", *bucket)
            .groupBy("_bundle")
            .applyInArrow(in_task, schema)
        )

    if max_group_size <= limit:
        return solve_small_groups(df)
    large_keys = materialize(sizes.filter(f"count > {limit}"))
    large_results = by_joins(materialize(df.join(large_keys, list(keys), "left_semi")))
    return solve_small_groups(df.join(large_keys, list(keys), "left_anti")).unionByName(
        large_results
    )
