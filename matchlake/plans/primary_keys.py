"""Insert exported rows, enforcing the table's primary key and quarantining violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.operators.joins import join_aggregate
from matchlake.schemas import TableSchema
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Table, Warehouse


def with_insert_outcomes(
    incoming: DataFrame, schema: TableSchema, stored: DataFrame
) -> DataFrame:
    """Add each row's ``outcome`` and ``offered_rows``, the number of incoming rows with its id.

    The outcome is the first match among null_id, repeated_id, stored_id, too_long and taken.
    Only conflicting ids are joined back, so a clean export is not shuffled.
    """
    incoming_ids = incoming.select("id", *named_exprs(is_offer="true"))
    conflicts = (
        incoming_ids.union(stored.select("id", *named_exprs(is_offer="false")))
        .groupBy("id")
        .agg(*named_exprs(_offers="count_if(is_offer)", _rows="count(*)"))
        .filter("_rows > 1")
    )
    bounded_fields = (field for field in schema.fields if field.max_length)
    is_too_long = " OR ".join(
        f"length({field.name}) > {field.max_length}" for field in bounded_fields
    )
    outcome = f"""CASE WHEN id IS NULL THEN 'null_id' WHEN _offers > 1 THEN 'repeated_id'
                       WHEN _rows > 1 THEN 'stored_id' WHEN {is_too_long} THEN 'too_long'
                       ELSE 'taken' END"""
    return join_aggregate(incoming, conflicts, ["id"], "left").select(
        *schema.columns,
        *named_exprs(offered_rows="coalesce(_offers, 1)", outcome=outcome),
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("outcome = 'taken'")


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rows rejected by ``with_insert_outcomes``, with their outcome as ``reason``."""
    return outcomes.filter("outcome != 'taken'").withColumnRenamed("outcome", "reason")


def quarantine_table(warehouse: Warehouse, schema: TableSchema) -> Table:
    """Return the table that holds a raw table's rejected rows in full, with their ``reason``."""
    return warehouse.table(f"{schema.name}_rejected", f"{schema.ddl}, reason string")


def insert_export(
    warehouse: Warehouse, schema: TableSchema, export: DataFrame
) -> DataFrame:
    """Insert rows into the match or team table without updating existing ones.

    Returns one row per incoming id, with its outcome and its row counts in the target and
    quarantine tables after the insert. The quarantine is written first so a failure loses no rows.
    """
    table = warehouse.raw(schema)
    quarantine = quarantine_table(warehouse, schema)
    outcomes = materialize(
        with_insert_outcomes(export, schema, table.read(near=export))
    )
    quarantine.append(filter_rejected(outcomes))
    table.replace(filter_accepted(outcomes))

    ids = outcomes.select("id", "offered_rows", "outcome")
    for location, rows in (
        ("stored", table.read(near=outcomes)),
        ("quarantined", quarantine.read()),
    ):
        persisted_ids = rows.select("id", *named_exprs(place=f"'{location}'"))
        ids = ids.unionByName(persisted_ids, allowMissingColumns=True)
    aggs = named_exprs(
        offered_rows="max(offered_rows)",
        outcome="max(outcome)",
        stored_rows="count_if(place = 'stored')",
        quarantined_rows="count_if(place = 'quarantined')",
    )
    report = ids.groupBy("id").agg(*aggs).filter("outcome IS NOT NULL")
    return report.select(*named_exprs(table_name=f"'{schema.name}'"), "*")
