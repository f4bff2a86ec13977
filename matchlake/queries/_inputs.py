"""Helpers for reading query inputs and creating output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import API_SNAPSHOTS, TableSchema
from matchlake.sources.landing import LandingZone
from matchlake.sources.scratch import new_folder
from matchlake.sources.tables import read_raw_tables, read_table, ensure_parallelism
from matchlake.sources.warehouse import Warehouse


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, API_SNAPSHOTS), "snapshot_id")


def new_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, new_folder(spark, "landing"))


def new_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSchema
) -> Warehouse:
    """Create a warehouse with ``seed_tables`` initialized from the input tables of the same name."""
    seed_dfs = read_raw_tables(spark, data_dir, seed_tables)
    return Warehouse(spark, new_folder(spark, "warehouse"), seed_dfs)
