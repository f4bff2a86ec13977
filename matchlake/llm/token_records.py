"""Store token ids in length-delimited record files, with an offset index for random access.

A dataset folder contains ``records/``, whose files are sorted by ``doc_id`` when read in name order,
and ``index/``, a Parquet table with one row per document. Records use TFRecord framing. Each payload
holds the ``doc_id`` (8 bytes), its not-null flag (1), the bytes per token id (1), and the token ids.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, xxhash64

from matchlake.llm.tasks import record_files
from matchlake.llm.vocabulary import Vocabulary
from matchlake.sources.folders import Folder
from matchlake.sources.scratch import Scratch

FILE_BYTES = 256 << 20


class TokenRecords:
    """Reads and writes token records in a folder that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._records = f"{self._folder.uri()}/records"

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, file_bytes: int = FILE_BYTES
    ) -> None:
        """Tokenize the documents and write one record each. The output folder must be empty.

        Each task writes a ``doc_id`` range and rolls over to a new file after about ``file_bytes``.
        Token ids use two bytes if the vocabulary allows, otherwise four. The index is committed
        last, so its presence marks the write as complete.

        A null or empty text produces only the end-of-document token, and a text is never split
        across records. A null ``doc_id`` sorts first. Rows with a duplicate ``doc_id`` each get a
        record, ordered deterministically by text hash. Empty input produces an empty index.
        """
        if self._folder.names():
            raise FileExistsError(f"{self._folder.path} is not empty")
        sort_columns = ["doc_id", "tie"]
        sorted_df = (
            docs.select("doc_id", "text", xxhash64("text").alias("tie"))
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        id_bytes = 2 if vocabulary.largest_id < 1 << 16 else 4
        write_partition = partial(
            record_files.write_records, self._records, id_bytes, file_bytes
        )
        with Scratch(self._spark) as scratch:
            local_index_df = vocabulary.apply(
                sorted_df, write_partition, f"{record_files.INDEX_SCHEMA}, part int"
            )
            index_df = _add_partition_offsets(scratch.materialize(local_index_df))
            index_df.write.parquet(self._folder.child("index"))

    def index(self) -> DataFrame:
        """Load the index, with one row per document.

        Rows hold ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and the record location.
        """
        return self._spark.read.schema(record_files.INDEX_SCHEMA).parquet(
            self._folder.child("index")
        )

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the documents for the given ``index()`` rows in order, or all documents by default.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers).
        The read fails if a record has an invalid length or checksum.
        """
        if index_df is None:
            n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            index_df = (
                self.index()
                .repartitionByRange(n_partitions, "start")
                .sortWithinPartitions("start")
            )
        return index_df.select("start", "file", "offset", "size").mapInArrow(
            partial(record_files.read_records, self._records),
            record_files.DOCUMENTS_SCHEMA,
        )

    def read_shuffled(self, seed: int, n_partitions: int) -> DataFrame:
        """Read all documents in a reproducible random order, across ``n_partitions`` partitions.

        Only the index is shuffled; each record is fetched by its offset.
        """
        keyed_index_df = self.index().withColumn("draw", xxhash64("start", lit(seed)))
        return self.read(
            keyed_index_df.repartition(n_partitions, "draw").sortWithinPartitions(
                "draw", "start"
            )
        )


def _add_partition_offsets(local_index_df: DataFrame) -> DataFrame:
    """Make ``start`` a global offset by adding the token counts of all preceding partitions.

    Collects one count per partition to the driver.
    """
    tokens_by_partition = dict(local_index_df.groupBy("part").sum("n_tokens").collect())
    token_counts = (
        tokens_by_partition.get(partition_id, 0)
        for partition_id in range(max(tokens_by_partition, default=0))
    )
    partition_offsets = split(
        lit(",".join(map(str, accumulate(token_counts, initial=0)))), ","
    )
    global_start = col("start") + partition_offsets.cast("array<bigint>")[col("part")]
    return local_index_df.withColumn("start", global_start).drop("part")
