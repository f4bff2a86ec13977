"""Base class for streaming jobs, with a file source, checkpointing and an exactly-once sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchlake.schemas import TableSchema
from matchlake.sources.scratch import Scratch
from matchlake.sources.warehouse import Warehouse

# Late rows must not be dropped, so there are no watermarks. Keep the unbounded state on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """Incrementally updates warehouse tables from a stream that may have late or duplicate rows.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and each table
    skips batches it has already committed. The checkpoint is stored in the warehouse because batch
    IDs are only meaningful together with it.
    """

    name: str
    source: TableSchema
    # Schema and key of the output table, which is named after the job by default.
    schema: str | None = None
    key: Sequence[str] = ()
    # Columns used to look up existing rows for a batch, if different from the full key.
    bucket_by: Sequence[str] = ()
    # Whether ``prepare`` deduplicates or aggregates in Spark's state store.
    is_stateful = False

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = warehouse.table(self.name, self.schema, self.key, self.bucket_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose new or updated rows form each micro-batch."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write a micro-batch. Must be idempotent per ``batch_id``, whenever it is retried."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def watch(self, input_dir: str, max_batch_bytes: int = 4 << 30) -> DataFrame:
        """Stream the Parquet files that arrive in ``input_dir``, using the source schema."""
        reader = self.spark.readStream.schema(self.source.ddl)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(input_dir)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval (``every``), stop once caught up.

        ``state_partitions`` is fixed on first start and defaults to the session's shuffle
        partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = dict(_ROCKSDB_STATE_SETTINGS) if self.is_stateful else {}
        if self.is_stateful and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._sink)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
        )
        with _START_LOCK, _settings(self.spark, settings):
            return writer.start()

    def _sink(self, batch_df: DataFrame, epoch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            # A stateful batch must be evaluated exactly once, and runs without adaptive execution.
            batch_df = scratch.materialize(batch_df) if self.is_stateful else batch_df
            self.apply(batch_df, f"{self.name}-{epoch_id}")


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
