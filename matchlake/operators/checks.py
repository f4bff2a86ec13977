"""Declarative data quality checks: not null, unique and accepted values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame

from matchlake.functions.expressions import named_exprs, sql_text
from matchlake.operators.joins import join_aggregate


@dataclass(frozen=True)
class Check:
    """A data quality rule on one column of one model."""

    model: str
    column: str
    rule: str
    accepted: tuple[str, ...] = ()

    @property
    def suspect(self) -> str:
        """SQL predicate for failing rows. For ``unique``, matching rows fail only if duplicated."""
        if self.rule == "accepted_values":
            return f"{self.column} NOT IN ({', '.join(map(sql_text, self.accepted))})"
        return f"{self.column} IS {'NULL' if self.rule == 'not_null' else 'NOT NULL'}"


def not_null(model: str, column: str) -> Check:
    """Build a check that counts one failure per row in which the column is null."""
    return Check(model, column, "not_null")


def unique(model: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(model, column, "unique")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    return Check(model, column, "accepted_values", tuple(values))


class ChecksFailed(Exception):
    """Raised when at least one data quality check fails."""


def build_check_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    Each model is scanned once for all of its checks, and all checks share one aggregation.
    """
    candidates = _select_failure_candidates(models, dict(enumerate(checks)))
    rule_expr = _check_attribute_expr(checks, "rule")
    failures_expr = (
        f"decode({rule_expr}, 'not_null', count, 'unique', int(count > 1), 1)"
    )
    failure_counts = (
        candidates.groupBy("check", "value")
        .count()
        .select("check", *named_exprs(failures=failures_expr))
    )
    zero_counts = candidates.sparkSession.range(len(checks), numPartitions=1).select(
        *named_exprs(check="int(id)", failures="0L")
    )
    return (
        failure_counts.unionByName(zero_counts)
        .groupBy("check")
        .agg(*named_exprs(failures="sum(failures)"))
        .select(
            *_check_metadata_columns(checks),
            "failures",
            *named_exprs(passed="failures = 0"),
        )
    )


def find_failing_rows(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    id_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per check and failing model row, with its ``row_id`` and ``bad_value``."""
    row_checks = {i: check for i, check in enumerate(checks) if check.rule != "unique"}
    unique_checks = {
        i: check for i, check in enumerate(checks) if check.rule == "unique"
    }
    failure_dfs = (
        [_select_failure_candidates(models, row_checks, id_columns)]
        if row_checks
        else []
    )
    if unique_checks:
        candidates = _select_failure_candidates(models, unique_checks, id_columns)
        duplicates = candidates.groupBy("check", "value").count().filter("count > 1")
        failure_dfs.append(
            join_aggregate(candidates, duplicates, ["check", "value"], "left_semi")
        )
    return reduce(DataFrame.unionByName, failure_dfs).select(
        *_check_metadata_columns(checks), "row_id", *named_exprs(bad_value="value")
    )


def require_passed(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` if ``report``, which has one row per check, contains failures."""
    messages = [
        f"{row.model}.{row.column_name} {row.rule} ({row.failures})"
        for row in report.filter("NOT passed").collect()
    ]
    if messages:
        raise ChecksFailed("; ".join(sorted(messages)))


def _select_failure_candidates(
    models: Mapping[str, DataFrame],
    checks: Mapping[int, Check],
    id_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return candidate failures as ``check`` (its index), ``value`` (string) and optional ``row_id``."""

    def select_for_model(model: str) -> DataFrame:
        stack_args = ", ".join(
            f"if({check.suspect}, {index}, NULL), CAST({check.column} AS string)"
            for index, check in checks.items()
            if check.model == model
        )
        num_checks = sum(check.model == model for check in checks.values())
        row_id = [f"{id_columns[model]} AS row_id"] if id_columns else []
        return models[model].selectExpr(
            f"stack({num_checks}, {stack_args}) AS (check, value)", *row_id
        )

    model_names = dict.fromkeys(check.model for check in checks.values())
    return reduce(DataFrame.unionByName, map(select_for_model, model_names)).filter(
        "check IS NOT NULL"
    )


def _check_attribute_expr(checks: Sequence[Check], attribute: str) -> str:
    return f"array({', '.join(sql_text(getattr(check, attribute)) for check in checks)})[check]"


def _check_metadata_columns(checks: Sequence[Check]) -> list[Column]:
    return named_exprs(
        model=_check_attribute_expr(checks, "model"),
        column_name=_check_attribute_expr(checks, "column"),
        rule=_check_attribute_expr(checks, "rule"),
    )
