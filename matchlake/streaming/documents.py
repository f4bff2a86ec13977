"""Streaming jobs that process fetched API documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.operators.documents import flatten, parse_documents
from matchlake.operators.joins import join_null_safe
from matchlake.operators.slices import select_latest_valid_documents
from matchlake.operators.upsert import FIRST_SEEN, LAST_SEEN
from matchlake.plans.load import Batch, Loader, RetryPolicy
from matchlake.schemas import (
    API_SNAPSHOTS,
    RAW_MATCHES,
    RAW_STANDINGS,
    SEASON_KEY,
    SNAPSHOT_ORDER,
    TableSchema,
    to_ddl,
)
from matchlake.sources.scratch import Scratch
from matchlake.sources.tables import ensure_parallelism
from matchlake.sources.warehouse import Table, Warehouse
from matchlake.streaming.job import StreamJob

_LOAD_ORDER_TYPE = "struct<fetched_at: timestamp_ntz, snapshot_id: bigint>"
_ELEMENT_ORDER_TYPE = f"struct<load_order: {_LOAD_ORDER_TYPE}, item_index: int>"


class Ingest(StreamJob):
    """Loads documents into the raw tables as they arrive, as if they had come in fetch order."""

    name = "ingest"
    source = API_SNAPSHOTS

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.raw(RAW_MATCHES)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        loader = _OutOfOrderLoader(self.warehouse, retry=RetryPolicy(times=0))
        loader.load(ensure_parallelism(batch_df, "snapshot_id"), SNAPSHOT_ORDER, batch)


class _OutOfOrderLoader(Loader):
    """A loader that tracks each row's source order to merge late-arriving documents correctly."""

    def table(self, schema: TableSchema) -> Table:
        if not schema.mutable:
            return super().table(schema)
        ddl = f"{schema.ddl}, {FIRST_SEEN} {_ELEMENT_ORDER_TYPE}, {LAST_SEEN} {_ELEMENT_ORDER_TYPE}"
        return self.warehouse.table(schema.name, ddl, schema.key)

    def last_id(self, schema: TableSchema) -> int:
        """Return the maximum id, writing initial rows in the same scan as more batches follow."""
        return self.table(schema).take_over("id")

    def replace_slices(
        self, batch: Batch, endpoint: str, documents_df: DataFrame
    ) -> None:
        recent_df = _drop_superseded_documents(
            self.warehouse, endpoint, documents_df, batch.name
        )
        super().replace_slices(batch, endpoint, recent_df)


class CurrentStandings(StreamJob):
    """Maintains the latest standings per season. Its only state is each slice's load order."""

    name = "current_standings"
    source = API_SNAPSHOTS
    schema = f"""snapshot_id bigint, group_index int, item_index int,
        {to_ddl(RAW_STANDINGS.loaded_fields)}, fetched_at timestamp_ntz"""
    key = SEASON_KEY

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_load_order_df = stream_df.select(
            "*", *named_exprs(load_order=struct_of(SNAPSHOT_ORDER))
        )
        return parse_documents(with_load_order_df, ["standings"], payloads=False)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        with Scratch(self.spark) as scratch:
            latest_df = scratch.materialize(
                select_latest_valid_documents(batch_df, ["load_order"])
            )
            recent_df = _drop_superseded_documents(
                self.warehouse, self.name, latest_df, batch
            )
            standings_df = flatten(recent_df, "standings", SNAPSHOT_ORDER)
            self.table.replace(standings_df, cleared=recent_df, batch=batch)


def _drop_superseded_documents(
    warehouse: Warehouse, name: str, documents_df: DataFrame, batch: str
) -> DataFrame:
    """Drop documents older than their slice's high-water mark, and advance it for later batches.

    The marks are stored in a separate state table because an emptied slice has no rows to hold one.
    State is written before the data, so a retry selects the same documents again.
    """
    state_table = warehouse.table(
        f"{name}_slice_sources",
        f"competition_code string, season_id bigint, newest {_LOAD_ORDER_TYPE}",
        SEASON_KEY,
    )
    state_df = state_table.read(near=documents_df)
    recent_df = join_null_safe(
        documents_df, state_df, SEASON_KEY, "left_anti", "load_order < newest"
    )
    state_table.replace(
        recent_df.groupBy(*SEASON_KEY).agg(*named_exprs(newest="max(load_order)")),
        batch=batch,
    )
    return recent_df
