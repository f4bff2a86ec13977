"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached. This makes them survive executor
loss, truncates the lineage of iterative jobs, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.folders import Folder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{_unique_name(purpose)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back. The files are deleted on application exit."""
    spark = df.sparkSession
    folder = Folder(spark, new_folder(spark, "rows"))
    materialized_df = _write_and_read(spark, df, folder.path)
    folder.remove_at_exit()
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of ``df``, preserving its current partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._shared = Folder(spark, shared_folder(spark))
        self._name = _unique_name("scratch")

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = self._shared.child(f"{self._name}/{uuid.uuid4().hex}")
        return _write_and_read(self._spark, df, path, partition_by)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._shared.remove_child(self._name)


def _unique_name(purpose: str) -> str:
    return f"matchlake-{purpose}-{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
