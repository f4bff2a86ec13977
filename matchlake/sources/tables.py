"""Readers for input tables, stored as one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import RAW_TABLES, TableSchema
from matchlake.session import prepare_session


def read_table(spark: SparkSession, input_dir: str, schema: TableSchema) -> DataFrame:
    """Read one table with its declared schema, without schema inference.

    Every query starts here, so this is also where ``prepare_session`` is applied.
    """
    prepare_session(spark)
    return spark.read.schema(schema.ddl).parquet(f"{input_dir}/{schema.name}.parquet")


def read_raw_tables(
    spark: SparkSession, input_dir: str, schemas: Iterable[TableSchema] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read raw-layer tables into a dict keyed by table name."""
    return {schema.name: read_table(spark, input_dir, schema) for schema in schemas}


def ensure_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    JSON text compresses so well that a single split can take minutes to parse. Scans that already
    have enough splits, including all large ones, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, unique_column)
