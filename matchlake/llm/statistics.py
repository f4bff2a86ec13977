"""Exact word, character, line and repetition counts used by the quality operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from matchlake.llm.columns import add_fields, apply_text_udf
from matchlake.llm.tasks.arrays import to_struct_array
from matchlake.llm.tasks.text_statistics import COUNT_COLUMNS, count


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add each of ``COUNT_COLUMNS`` as a ``bigint``; all are 0 for a null or blank ``text``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words covered by any eight-word window that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return add_fields(
        docs,
        apply_text_udf(
            lambda texts: to_struct_array(**count(texts)), f"struct<{fields}>"
        ),
    )


def collect_counts(sample_df: DataFrame, *extra_columns: str) -> dict[str, np.ndarray]:
    """Collect a bounded sample's counts and extra columns to the driver, sorted by ``draw``."""
    table = (
        sample_df.select("draw", *COUNT_COLUMNS, *extra_columns)
        .toArrow()
        .sort_by("draw")
    )
    return {name: table[name].to_numpy() for name in table.column_names}
