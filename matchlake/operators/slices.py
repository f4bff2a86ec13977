"""Slice overwrite: replace the rows of a competition and season with those of its latest document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake.functions.expressions import last_by, named_exprs
from matchlake.schemas import ENDPOINTS, SEASON_KEY

SLICED_ENDPOINTS = tuple(
    name for name, schema in ENDPOINTS.items() if schema.key == SEASON_KEY
)
SLICE_KEY = ("endpoint", *SEASON_KEY)


def select_latest_valid_documents(
    documents: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the latest valid parsed document with a non-empty list for each endpoint and slice.

    An empty list leaves the slice unchanged, whereas a list of groups with no entries clears it.
    Neither produces flattened rows, so slices must be selected at the document level.
    """
    value_columns = [column for column in documents.columns if column not in SLICE_KEY]
    return (
        documents.filter("has_list")
        .groupBy(*SLICE_KEY)
        .agg(*named_exprs(winner=last_by(value_columns, order)))
        .select(*SLICE_KEY, "winner.*")
    )
