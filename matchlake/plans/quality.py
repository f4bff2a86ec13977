"""Data quality checks that run on the published models during every refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchlake.functions.football import RESULTS, STATUSES
from matchlake.operators.checks import (
    accepted_values,
    build_check_report,
    not_null,
    find_failing_rows,
    unique,
)
from matchlake.plans.models import MODELS
from matchlake.sources.warehouse import Warehouse

CHECKS = (
    unique("stg_matches", "match_id"),
    not_null("stg_matches", "match_id"),
    not_null("stg_matches", "competition_code"),
    accepted_values("stg_matches", "status", STATUSES),
    unique("stg_teams", "team_id"),
    not_null("stg_teams", "team_id"),
    not_null("stg_teams", "team_name"),
    unique("stg_standings", "standing_id"),
    not_null("stg_standings", "standing_id"),
    unique("stg_scorers", "scorer_id"),
    not_null("stg_scorers", "scorer_id"),
    not_null("stg_scorers", "goals"),
    not_null("team_match_results", "team_id"),
    not_null("team_match_results", "result"),
    accepted_values("team_match_results", "result", RESULTS),
    not_null("team_match_results", "points_earned"),
    unique("match_facts", "match_id"),
    not_null("match_facts", "match_id"),
    unique("cup_team_summary", "team_id"),
    not_null("cup_team_summary", "team_id"),
    not_null("cup_team_summary", "total_points"),
)


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the result of every declared check. Enforce them with ``checks.require_passed``."""
    return build_check_report(models, CHECKS)


def store_report(warehouse: Warehouse, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the checks once, write the results to the ``quality_report`` table and return them."""
    report = quality_report(models)
    table = warehouse.table("quality_report", report.schema)
    table.overwrite(report)
    return table.read()


def quality_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the model rows that fail a check."""
    return find_failing_rows(
        models, CHECKS, {name: model.id_column for name, model in MODELS.items()}
    )
