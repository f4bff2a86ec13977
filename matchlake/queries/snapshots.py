"""Queries that land, archive, flatten and inspect API snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.expressions import named_exprs
from matchlake.operators.documents import flatten, parse_documents
from matchlake.operators.slices import SLICED_ENDPOINTS
from matchlake.plans import snapshots
from matchlake.queries._inputs import new_landing_zone, new_warehouse, read_responses
from matchlake.schemas import API_SNAPSHOTS, ENDPOINTS
from matchlake.sources.archive import DailyArchive, compact
from matchlake.sources.landing import FILE_KEY
from matchlake.sources.tables import read_table


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every response as a JSON file, and list the files with their size and SHA-256."""
    landing = new_landing_zone(spark)
    landing.land(read_responses(spark, data_dir))
    return _replace_with_fingerprint(
        landing.read(endpoints=None).select(*FILE_KEY, "content"), "content"
    )


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landing zone, report whether each file is a JSON object, and summarize its contents."""
    landing = new_landing_zone(spark)
    landing.land(read_responses(spark, data_dir))
    return snapshots.describe_files(landing.read())


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each day's latest responses as Parquet, which loads can read instead of landed files."""
    archive = DailyArchive(new_warehouse(spark, data_dir))
    archive.land(read_responses(spark, data_dir))
    return _replace_with_fingerprint(
        archive.read().select(*FILE_KEY, "snapshot_id", "body"), "body"
    )


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive snapshots with identical bodies, then archive and list the result."""
    compacted_df = compact(read_table(spark, data_dir, API_SNAPSHOTS))
    archive = new_warehouse(spark, data_dir).table(
        "compacted_snapshots", compacted_df.schema
    )
    archive.overwrite(compacted_df)
    return _replace_with_fingerprint(archive.read(), "body")


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid document into one typed row per match, including its raw JSON element."""
    return _flatten_endpoint(spark, data_dir, "matches")


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid document into one typed row per team, including its raw JSON element."""
    return _flatten_endpoint(spark, data_dir, "teams")


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid document into one typed row per standings entry, with season, stage and group."""
    return _flatten_endpoint(spark, data_dir, "standings")


def flatten_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid document into one typed row per scorer, defaulting missing counts to 0."""
    return _flatten_endpoint(spark, data_dir, "scorers")


def schema_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents that cannot be loaded, and list them with the rejection reason."""
    rejected_df = snapshots.rejected_documents(read_responses(spark, data_dir))
    quarantine = new_warehouse(spark, data_dir).table("quarantine", rejected_df.schema)
    quarantine.append(rejected_df)
    return quarantine.read().drop("body", "error")


def slice_replacement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which standings and scorers slices a load would keep, create, replace or empty."""
    existing_dfs = {
        name: read_table(spark, data_dir, ENDPOINTS[name]) for name in SLICED_ENDPOINTS
    }
    return snapshots.slice_preview(read_responses(spark, data_dir), existing_dfs)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches added, changed or removed upstream between consecutive snapshots."""
    return snapshots.match_differences(read_responses(spark, data_dir))


def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's daily position in the published standings."""
    return snapshots.standings_movement(read_responses(spark, data_dir))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON path and value type in the documents to detect upstream schema drift."""
    return snapshots.profile_json_paths(read_responses(spark, data_dir))


def _flatten_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    documents_df = parse_documents(read_responses(spark, data_dir), [endpoint])
    return flatten(documents_df, endpoint, keep=["snapshot_id"])


def _replace_with_fingerprint(df: DataFrame, column: str) -> DataFrame:
    exprs = named_exprs(
        size_bytes=f"bigint(octet_length({column}))", sha256=f"sha2({column}, 256)"
    )
    return df.select("*", *exprs).drop(column)
