"""Pack documents into training sequences with almost no padding and no unnecessary splits.

Spark computes a histogram of piece lengths, and a plan of packing patterns is fitted to it. The
size of both depends only on the sequence capacity. The pieces then get global row numbers, ordered
by length, and each piece's row number determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from matchlake.functions.expressions import named_exprs
from matchlake.llm.columns import join_lookup, unique_column_name
from matchlake.llm.packing_plan import Pattern, plan_sequences
from matchlake.llm.tasks import token_ids
from matchlake.llm.tasks.arrays import sizes_to_offsets, to_struct_array
from matchlake.llm.vocabulary import Vocabulary
from matchlake.operators.numbering import number_rows
from matchlake.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the pieces from ``split_documents`` with their slots from ``assign_to_sequences``."""
    return assign_to_sequences(split_documents(docs, vocabulary, capacity), capacity)


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode documents and split those longer than a sequence; the first piece holds the remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit integers) and their checksum ``ids_crc32``. A null or empty text
    yields one piece containing only the end token. Each row yields its own pieces, even if its
    ``doc_id`` is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = vocabulary.apply(
        docs,
        lambda encode, rows: token_ids.encode_and_split(encode, capacity, rows),
        token_ids.PIECES_SCHEMA,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to ``split_documents`` rows.

    Pieces of equal length are assigned to slots in a deterministic pseudorandom order, which mixes
    documents well and lets any number of them be numbered in parallel.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {capacity}"
            )
        histogram[length] = count

    lengths = pieces.select(
        row_id_col, "length", xxhash64("doc_id", "piece").alias("draw")
    )
    numbered = number_rows(lengths, ["length", "draw", row_id_col], "number", after=-1)
    slot = _lookup_slot(pieces.sparkSession, plan_sequences(histogram), col("number"))
    assignments = numbered.select(row_id_col, inline(array(slot)))
    return join_lookup(pieces, col(row_id_col), assignments, row_id_col).drop(
        row_id_col
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(*named_exprs(pieces=sorted_pieces))
        .select(
            "sequence_id",
            *named_exprs(
                ids="aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))",
                doc_ids="pieces.doc_id",
                lengths="pieces.length",
            ),
        )
    )


def _lookup_slot(
    spark: SparkSession, plan: Counter[Pattern], row_number: Column
) -> Column:
    broadcast_slots = spark.sparkContext.broadcast(_build_slot_table(plan))

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        length, per_sequence, n_sequences, first_sequence_id, offset = (
            broadcast_slots.value
        )
        bounds = sizes_to_offsets(per_sequence * n_sequences)
        slot = bounds.searchsorted(row_numbers.to_numpy(), "right") - 1
        sequence_index, piece_index = np.divmod(
            row_numbers.to_numpy() - bounds[slot], per_sequence[slot]
        )
        return to_struct_array(
            sequence_id=first_sequence_id[slot] + sequence_index,
            offset=offset[slot] + piece_index * length[slot],
        )

    return arrow_udf(assign_slots, "struct<sequence_id: bigint, offset: bigint>")(
        row_number
    )


def _build_slot_table(plan: Counter[Pattern]) -> np.ndarray:
    """Build a lookup table with one column per length in each pattern, sorted by length.

    The rows are piece length, pieces per sequence, sequence count, first sequence id and offset.
    """
    slots, first_sequence_id = [], 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in pattern:
            slots.append((length, per_sequence, n_sequences, first_sequence_id, offset))
            offset += length * per_sequence
        first_sequence_id += n_sequences
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T
