"""Load documents into the raw layer: upsert matches and teams, replace slices, log each document."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from matchlake.functions.expressions import named_exprs, sql_text, struct_of
from matchlake.operators.documents import flatten, parse_documents
from matchlake.operators.layout import EndpointLayout
from matchlake.operators.numbering import number_rows
from matchlake.operators.slices import (
    SLICE_KEY,
    SLICED_ENDPOINTS,
    select_latest_valid_documents,
)
from matchlake.operators.upsert import (
    FIRST_SEEN,
    resolve_immutable_values,
    upserted_rows,
)
from matchlake.schemas import (
    ENDPOINTS,
    EXTRACTION_LOG,
    RAW_TABLES,
    SNAPSHOT_ORDER,
    TableSchema,
)
from matchlake.session import run_concurrently
from matchlake.sources.scratch import Scratch
from matchlake.sources.warehouse import Table, Warehouse

T = TypeVar("T")

log = logging.getLogger(__name__)

# Called with the batch and table names before the table is written; return True to stop the load.
StopSignal = Callable[[str, str], bool]

_UPSERT_ORDER = ("load_order", "item_index")


class LoadStopped(Exception):
    """Raised when a load is stopped between table writes. It is not retried, but can be rerun."""


class DocumentsRejected(Exception):
    """Raised when a load has rejected at least one invalid document."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of a load's total documents, rejected documents and records in valid documents."""

    documents: int
    rejected: int
    records: int

    @property
    def passed(self) -> bool:
        return self.rejected == 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(*map(sum, zip(astuple(self), astuple(other))))

    def require_passed(self) -> None:
        if not self.passed:
            raise DocumentsRejected(
                f"{self.rejected} of {self.documents} documents were rejected"
            )


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step and the delay between attempts."""

    times: int = 2
    delay_seconds: float = 5.0

    def run(self, step: Callable[[], T]) -> T:
        for _ in range(self.times):
            try:
                return step()
            except LoadStopped:
                raise
            except Exception:
                log.warning(
                    "step failed, retrying in %s s", self.delay_seconds, exc_info=True
                )
                time.sleep(self.delay_seconds)
        return step()


@dataclass(frozen=True)
class Batch:
    """One load's parsed documents and the ``endpoints`` with at least one record list."""

    name: str
    documents: DataFrame
    report: LoadReport
    endpoints: Collection[str]

    def of_endpoint(self, endpoint: str) -> DataFrame:
        """Return the documents for ``endpoint`` that contain a record list."""
        endpoint_docs = self.documents.filter(f"endpoint = '{endpoint}' AND has_list")
        return endpoint_docs.select(
            *SLICE_KEY, "has_list", "load_order", "extracted_at", endpoint
        )


class Loader:
    """Loads documents into the raw tables of a warehouse.

    Each table write is atomic and records the batch name. To resume a load that stopped between
    tables, rerun it with the same name. The log is written last, so it never reports success for
    data that has not been committed to the other tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Sequence[TableSchema] = RAW_TABLES,
        retry: RetryPolicy = RetryPolicy(),
        stop: StopSignal | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.retry = retry
        self._stop = stop
        self._endpoints = [
            name for name, schema in ENDPOINTS.items() if schema in tables
        ]
        self._writes_log = EXTRACTION_LOG in tables
        self._last_ids: dict[str, int] = {}
        self._settled: dict[tuple[str, str], DataFrame] = {}
        self._loads_several = False

    def has_loaded(self, batch: str) -> bool:
        """Return whether the batch was committed to the log, which marks it as complete."""
        return self.table(EXTRACTION_LOG).has_batch(batch)

    def load(
        self,
        responses: DataFrame,
        order_by: Sequence[str] = SNAPSHOT_ORDER,
        batch: str | None = None,
    ) -> LoadReport:
        """Load ``responses`` ordered by ``order_by``. Invalid responses are logged and skipped.

        Responses have the columns ``competition_code``, ``endpoint``, ``body`` and ``fetched_at``.
        ``fetched_at`` becomes ``extracted_at`` in every output row.
        """
        batch = batch or uuid.uuid4().hex
        return self.load_batches(
            responses.withColumn("batch", lit(batch)), order_by, [batch]
        )[0]

    def load_batches(
        self, responses: DataFrame, order_by: Sequence[str], batch_names: Sequence[str]
    ) -> list[LoadReport]:
        """Load batches sequentially; the ``batch`` column assigns each response to a batch.

        All bodies are parsed once into a scratch table, and their matches and teams are looked up
        once. The tables within each batch are then written concurrently.
        """
        if not batch_names:
            return []
        self._last_ids.clear()
        self._settled.clear()
        self._loads_several = len(batch_names) > 1
        with Scratch(self.warehouse.spark) as scratch:
            staged, batches = self.retry.run(
                partial(self._stage, scratch, responses, order_by, batch_names)
            )
            self._for_each_endpoint(partial(self._look_up, scratch, staged, batches))
            for batch in batches:
                self._for_each_endpoint(partial(self._write, batch))
                if self._writes_log:
                    self.retry.run(partial(self.append_log, batch))
                if batch.report.passed:
                    log.info("load %s passed: %s", batch.name, batch.report)
                else:
                    log.warning("load %s failed in part: %s", batch.name, batch.report)
        return [batch.report for batch in batches]

    def table(self, schema: TableSchema) -> Table:
        return self.warehouse.raw(schema)

    def last_id(self, schema: TableSchema) -> int:
        """Return the maximum id. In a multi-batch load, the same scan persists any initial rows."""
        table = self.table(schema)
        return (
            table.take_over("id")
            if self._loads_several
            else table.high_water_mark("id")
        )

    def upsert(self, batch: Batch, endpoint: str) -> None:
        schema = ENDPOINTS[endpoint]
        table = self.table(schema)
        updates = flatten(
            batch.of_endpoint(endpoint), endpoint, ["load_order", "extracted_at"]
        )
        immutable_values = self._settled.get((batch.name, endpoint))
        # A merge that tracks FIRST_SEEN joins full rows anyway, so the first write can overwrite.
        full_overwrite = FIRST_SEEN in table.columns and not table.exists()
        write = table.overwrite if full_overwrite else table.replace
        options = {
            "is_staged": True,
            "settled": immutable_values,
            "whole": full_overwrite,
        }
        with upserted_rows(
            table, updates, schema.mutable, _UPSERT_ORDER, **options
        ) as merged:
            write(merged, batch=batch.name)

    def replace_slices(self, batch: Batch, endpoint: str, documents: DataFrame) -> None:
        """Replace the affected slices, assigning new ids by load order and position in the document."""
        table = self.table(ENDPOINTS[endpoint])
        latest_docs = select_latest_valid_documents(documents, ["load_order"])
        entries = flatten(latest_docs, endpoint, ["load_order", "extracted_at"])
        order_by = ["load_order", *EndpointLayout(endpoint).position_columns]
        numbered = self._numbered(
            ENDPOINTS[endpoint], entries, order_by, batch.report.records
        )
        table.replace(numbered, cleared=documents, batch=batch.name)

    def append_log(self, batch: Batch) -> None:
        """Append one log entry per document. Empty batches are not recorded, so can be rerun."""
        table = self.table(EXTRACTION_LOG)
        if not batch.report.documents:
            table.create()
            return
        outcome_cols = named_exprs(
            records_loaded="record_count",
            status="if(error IS NULL, 'success', 'error')",
            error_message="error",
        )
        entries = batch.documents.select(
            "load_order", "competition_code", "endpoint", "extracted_at", *outcome_cols
        )
        numbered = self._numbered(
            EXTRACTION_LOG, entries, ["load_order"], batch.report.documents
        )
        table.append(numbered, batch.name)

    def _numbered(
        self, schema: TableSchema, df: DataFrame, order_by: Sequence[str], max_rows: int
    ) -> DataFrame:
        """Assign new ids. In a multi-batch load, only the first batch looks up the maximum id."""
        last_id = self._last_ids.get(schema.name)
        if last_id is None:
            last_id = self.last_id(schema)
        self._last_ids[schema.name] = last_id + max_rows
        return number_rows(df, order_by, "id", last_id, max_rows)

    def _for_each_endpoint(self, step: Callable[[str], None]) -> None:
        steps = (
            partial(self.retry.run, partial(step, endpoint))
            for endpoint in self._endpoints
        )
        run_concurrently(self.warehouse.spark, steps)

    def _look_up(
        self,
        scratch: Scratch,
        staged: DataFrame,
        batches: Sequence[Batch],
        endpoint: str,
    ) -> None:
        """Resolve immutable values in one read when several pending batches upsert into a table."""
        schema = ENDPOINTS[endpoint]
        table = self.table(schema)
        if endpoint in SLICED_ENDPOINTS or FIRST_SEEN in table.columns:
            return
        pending = {
            turn: batch.name
            for turn, batch in enumerate(batches)
            if endpoint in batch.endpoints and not table.has_batch(batch.name)
        }
        if len(pending) < 2:
            return
        documents = staged.filter(
            col("turn").isin(*pending) & (col("endpoint") == endpoint)
        )
        updates = flatten(documents, endpoint, ["turn", "load_order", "extracted_at"])
        immutable_values = scratch.materialize(
            resolve_immutable_values(table, updates, schema.mutable, _UPSERT_ORDER)
        )
        for turn, name in pending.items():
            self._settled[name, endpoint] = immutable_values.filter(
                f"array_contains(turns, {turn})"
            )

    def _write(self, batch: Batch, endpoint: str) -> None:
        table = self.table(ENDPOINTS[endpoint])
        if table.has_batch(batch.name):
            return
        if self._stop and self._stop(batch.name, ENDPOINTS[endpoint].name):
            raise LoadStopped(
                f"load {batch.name} stopped before {ENDPOINTS[endpoint].name}"
            )
        if endpoint not in batch.endpoints:
            table.create()
        elif endpoint in SLICED_ENDPOINTS:
            self.replace_slices(batch, endpoint, batch.of_endpoint(endpoint))
        else:
            self.upsert(batch, endpoint)

    def _stage(
        self,
        scratch: Scratch,
        responses: DataFrame,
        order_by: Sequence[str],
        batch_names: Sequence[str],
    ) -> tuple[DataFrame, list[Batch]]:
        batch_index_expr = (
            f"array_position(array({', '.join(map(sql_text, batch_names))}), batch) - 1"
        )
        metadata_cols = named_exprs(
            turn=batch_index_expr,
            load_order=struct_of(order_by),
            extracted_at="fetched_at",
        )
        parsed = parse_documents(
            responses.select("competition_code", "endpoint", "body", *metadata_cols),
            ENDPOINTS if self._writes_log else self._endpoints,
            payloads=bool(self._endpoints),
        ).drop(*(name for name in ENDPOINTS if name not in self._endpoints))
        observation = Observation()
        parsed = parsed.observe(
            observation, *map(_load_summary_agg, range(len(batch_names)))
        )
        staged = scratch.materialize(
            parsed, partition_by="turn" if len(batch_names) > 1 else None
        )
        return staged, [
            Batch(name, staged.filter(f"turn = {i}"), LoadReport(*counts), endpoints)
            for i, (name, (*counts, endpoints)) in enumerate(
                zip(batch_names, observation.get.values())
            )
        ]


def _load_summary_agg(turn: int) -> Column:
    """Aggregate the report counts and the endpoints with a record list for batch index ``turn``."""
    in_batch = f"turn = {turn}"
    return expr(f"""struct(
        count_if({in_batch}),
        count_if({in_batch} AND error IS NOT NULL),
        zeroifnull(sum(if({in_batch}, record_count, 0))),
        collect_set(if({in_batch} AND has_list, endpoint, NULL))) AS turn_{turn}""")
