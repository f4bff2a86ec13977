"""General-purpose helpers for building SQL column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Turn ``name="SQL expression"`` pairs into columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sql_text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_timestamp(value: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression. Struct comparison is field by field, null-safe and nulls first."""
    return f"struct({', '.join(columns)})"


def first_by(columns: Iterable[str], order_by: Iterable[str]) -> str:
    """Aggregate to a struct of ``columns`` from each group's first row, including nulls."""
    return f"min_by({struct_of(columns)}, {struct_of(order_by)})"


def last_by(columns: Iterable[str], order_by: Iterable[str]) -> str:
    """Aggregate to a struct of ``columns`` from each group's last row, including nulls."""
    return f"max_by({struct_of(columns)}, {struct_of(order_by)})"


def rounded_mean(column: str) -> str:
    """Average an integer column to two decimal places, rounding half away from zero.

    Uses integer arithmetic for exact rounding. A double mean rounds 23/40 to 0.57, and a decimal
    ``avg`` rounds 148/299 to 0.50.
    """
    total = f"CAST(sum({column}) AS decimal(22, 0))"
    count = f"nullif(count({column}), 0)"
    return f"((200 * {total} + CAST(sign({total}) AS int) * {count}) DIV (2 * {count})) / 100"
