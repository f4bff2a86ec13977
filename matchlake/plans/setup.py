"""Set up the raw layer of a warehouse, importing existing rows that conform to its schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.plans.primary_keys import (
    quarantine_table,
    filter_rejected,
    filter_accepted,
    with_insert_outcomes,
)
from matchlake.schemas import RAW_TABLES, TableSchema
from matchlake.session import run_concurrently
from matchlake.sources.warehouse import Warehouse


def create_raw_tables(
    warehouse: Warehouse, existing: Mapping[str, DataFrame] | None = None
) -> None:
    """Create any missing raw tables, leaving existing tables unchanged.

    Each new table is seeded from the ``existing`` entry with its name, which must have the declared
    types. Rows with a null or duplicate id, or with a string too long for its column, are
    quarantined in ``<table>_rejected``.
    """

    def create_table(schema: TableSchema) -> None:
        table = warehouse.raw(schema)
        if table.exists():
            return
        rows = (
            existing[schema.name]
            if existing and schema.name in existing
            else table.read()
        )
        outcomes = with_insert_outcomes(rows, schema, stored=rows.limit(0))
        # Write the raw table last, because its existence marks the setup as complete.
        quarantine_table(warehouse, schema).overwrite(filter_rejected(outcomes))
        table.overwrite(filter_accepted(outcomes))

    run_concurrently(
        warehouse.spark, (partial(create_table, schema) for schema in RAW_TABLES)
    )


def open_raw_tables(warehouse: Warehouse) -> None:
    """Register the current snapshot of each raw table as a temporary view in this session."""
    for schema in RAW_TABLES:
        warehouse.raw(schema).read().createOrReplaceTempView(schema.name)


def describe_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return each raw table's column count, stored and rejected row counts, and maximum id."""

    def describe_table(schema: TableSchema) -> DataFrame:
        stored = warehouse.raw(schema).read().select("id", *named_exprs(kept="true"))
        rejected = (
            quarantine_table(warehouse, schema)
            .read()
            .select("id", *named_exprs(kept="false"))
        )
        return stored.unionByName(rejected).agg(
            *named_exprs(
                table_name=f"'{schema.name}'",
                column_count=str(len(schema.fields)),
                row_count="count_if(kept)",
                rejected_rows="count_if(NOT kept)",
                max_id="max(id) FILTER (WHERE kept)",
            )
        )

    return reduce(DataFrame.unionByName, map(describe_table, RAW_TABLES))


def raw_row_metadata(warehouse: Warehouse) -> DataFrame:
    """Return the table name, competition and load time of every row in the raw layer."""
    tables = (
        warehouse.raw(schema)
        .read()
        .select(
            *named_exprs(table_name=f"'{schema.name}'"),
            "competition_code",
            "extracted_at",
        )
        for schema in RAW_TABLES
    )
    return reduce(DataFrame.unionByName, tables)
