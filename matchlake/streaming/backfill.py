"""Backfill a streaming job by replaying its source's historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.operators.batches import split_by_range
from matchlake.streaming.job import StreamJob


def backfill(job: StreamJob, history_df: DataFrame, num_batches: int = 2) -> DataFrame:
    """Replay ``history_df``, which the job must not have processed yet, and return its result.

    The first column of every source is an arrival sequence number, so late data is also replayed
    late. The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_dir = f"{job.warehouse.root}/inboxes/{job.name}"
    parallelism = job.spark.sparkContext.defaultParallelism
    for batch_df in split_by_range(history_df, job.source.columns[0], num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        job.start(job.watch(input_dir), state_partitions=parallelism).awaitTermination()
    return job.read()
