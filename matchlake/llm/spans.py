"""Column expressions for merging half-open ``(start, end)`` spans and removing them from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    get,
    length,
    lit,
    size,
    sort_array,
    when,
    zip_with,
)

from matchlake.llm.columns import bind, text_bytes

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted.

    Starts and ends are sorted independently. A gap follows an end if and only if the next start
    is greater than that end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: _null_as_true(start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: _null_as_true(end < get(starts, i + 1))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    return bind(
        sort_array(spans["start"]),
        lambda starts: bind(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def bytes_outside(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside the spans, which must be sorted and disjoint.

    With ``whole_characters``, a character is removed only if all of its bytes are covered, so the
    result is valid UTF-8.
    """

    def remove_spans(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start, end = start.cast("int"), end.cast("int")
            if whole_characters:
                start = _align_to_char_boundary(data, start, -1)
                end = _align_to_char_boundary(data, end, 1)
            return data.substr(start + 1, end - start).cast("string")

        gap_starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        gap_ends = array_append(spans["start"], length(data).cast("bigint"))
        return array_join(zip_with(gap_starts, gap_ends, extract_gap), "").cast(
            "binary"
        )

    return bind(text_bytes(), remove_spans)


def text_outside(spans: Column) -> Column:
    """Remove the byte spans from ``text``. With no spans, return it unchanged, even if null."""
    remaining_text = bytes_outside(spans, whole_characters=True).cast("string")
    return when(size(spans) > 0, remaining_text).otherwise(col("text"))


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Move ``offset`` to the nearest UTF-8 character boundary in the given direction."""
    candidates = [offset + direction * distance for distance in range(4)]

    def is_continuation_byte(pos: Column) -> Column:
        return data.substr(pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

    return coalesce(
        *(when(~is_continuation_byte(pos), pos) for pos in candidates), offset
    )


def _null_as_true(condition: Column) -> Column:
    return coalesce(condition, lit(True))
