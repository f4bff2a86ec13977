"""Split a table into consecutive batches and deduplicate batches against stored rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matchlake.sources.warehouse import Table


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into ascending, equal-width ranges of a non-null integer or timestamp column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low == high:
        return [df]
    value = col(column)
    value_type = df.schema[column].dataType
    bounds = (low + (high - low) * i // num_batches for i in range(1, num_batches))
    bound_conditions = [value <= lit(str(bound)).cast(value_type) for bound in bounds]
    return [
        df.filter(up_to_end & ~before_start)
        for before_start, up_to_end in pairwise(
            [lit(False), *bound_conditions, lit(True)]
        )
    ]


def deduplicate_batch(batch: DataFrame, table: Table, id_column: str) -> DataFrame:
    """Return the distinct rows of ``batch`` whose id is not already in ``table``.

    Rows that share an id must be identical. Only the batch's buckets and id range are read. Unlike
    streaming ``dropDuplicates``, this keeps no state of seen ids and deduplicates before the shuffle.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    existing_ids = (
        table.read(near=batch)
        .select(id_column)
        .filter(col(id_column).between(min_id, max_id))
    )
    return batch.distinct().join(existing_ids, id_column, "left_anti")
