"""Parquet archives of API responses, which avoid the landing zone's small files problem."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, try_validate_utf8

from matchlake.functions.expressions import first_by, named_exprs
from matchlake.operators.groups import estimate_max_group_size
from matchlake.operators.joins import join_aggregate
from matchlake.operators.sequences import Sequences
from matchlake.schemas import API_SNAPSHOTS, ENDPOINTS, SNAPSHOT_ORDER
from matchlake.sources.landing import FILE_KEY, deduplicate_responses
from matchlake.sources.warehouse import Warehouse

_PARTITION_COLUMN = "snapshot_date"
_SERIES_KEY = ("competition_code", "endpoint")


class DailyArchive:
    """A single splittable table that loads can read in place of the landing zone.

    It is partitioned by day, and sorted by competition and endpoint within each file.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = f"{API_SNAPSHOTS.ddl}, snapshot_date date"
        self._table = warehouse.table(
            "daily_archive", schema, FILE_KEY, partition_by=_PARTITION_COLUMN
        )

    def land(self, responses_df: DataFrame) -> None:
        """Upsert the latest response for each competition, day and endpoint."""
        self._table.replace(deduplicate_responses(responses_df))

    def hold_only(self, files_df: DataFrame) -> None:
        """Overwrite the archive with the given files' contents, byte for byte."""
        if "content" in files_df.columns:
            archive_columns = named_exprs(
                snapshot_id="bigint(NULL)", body="CAST(content AS string)"
            )
            files_df = files_df.select(*FILE_KEY, "fetched_at", *archive_columns)
        self._table.overwrite(files_df)

    def read(
        self,
        competitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read the selected responses, pruning partitions by day; ``None`` selects all."""
        predicate = lit(True)
        if competitions is not None:
            predicate &= col("competition_code").isin(list(competitions))
        if days is not None:
            predicate &= col(_PARTITION_COLUMN).isin(list(days))
        files_df = self._table.read(keys=predicate)
        size_bytes = octet_length("body").cast("bigint")
        return files_df.withColumns(
            {"size_bytes": size_bytes, "body": try_validate_utf8("body")}
        )

    def listing(
        self,
        competitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """List the selected documents. ``body`` is included, but only scanned if it is used."""
        return self.read(competitions, days).filter(col("endpoint").isin(*ENDPOINTS))

    def open(self, listing_df: DataFrame) -> DataFrame:
        """Add ``body`` to a listing that was stored without it."""
        if "body" in listing_df.columns:
            return listing_df
        return listing_df.join(self.read().select(*FILE_KEY, "body"), list(FILE_KEY))


def compact(responses_df: DataFrame) -> DataFrame:
    """Collapse each run of identical bodies from a competition and endpoint into one row.

    Runs are detected on SHA-256 digests to avoid sorting or comparing the bodies themselves.
    """
    digests_df = responses_df.select(
        *_SERIES_KEY, *SNAPSHOT_ORDER, *named_exprs(digest="sha2(body, 256)")
    )
    runs_df = (
        Sequences.of(
            digests_df,
            _SERIES_KEY,
            SNAPSHOT_ORDER,
            estimate_max_group_size(responses_df, _SERIES_KEY),
        )
        .number_runs(["digest"], "run")
        .rows.groupBy(*_SERIES_KEY, "run")
        .agg(
            *named_exprs(
                snapshot_id=f"{first_by(['snapshot_id'], SNAPSHOT_ORDER)}.snapshot_id",
                first_fetched_at="min(fetched_at)",
                last_fetched_at="max(fetched_at)",
                copies="count(*)",
            )
        )
    )
    return join_aggregate(
        responses_df.select("snapshot_id", "body"), runs_df, ["snapshot_id"]
    ).select(
        "snapshot_id",
        *_SERIES_KEY,
        "first_fetched_at",
        "last_fetched_at",
        "copies",
        "body",
    )
