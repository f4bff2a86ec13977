"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from matchlake.queries.catalog import QUERIES

# Queries whose returned plan covers all of their computation.
SINGLE_PLAN_QUERIES = """
    cup_team_summary match_facts quality_report slice_replacement_report snapshot_diff
    standings_movement match_change_history status_counts_as_of orphan_team_refs missing_loads
    standings_reconciliation season_tables table_by_matchday head_to_head team_form team_streaks
    fixture_previews top_scorers player_careers competition_rollup
""".split()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.maxToStringFields", "1000")

    def explain_query(name):
        QUERIES[name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(plan_of, name):
    assert not re.search("Broadcast|Cartesian|EvalPython", plan_of(name))


def test_summary_scans_matches_once_with_filter_pushdown_and_column_pruning(plan_of):
    plan = plan_of("cup_team_summary")
    assert plan.count("raw_matches.parquet") == 1
    assert re.search(r"PushedFilters: .*status,FINISHED.*competition_code,WC", plan)
    assert "raw_payload" not in plan


@pytest.mark.parametrize("name", ["flatten_matches", "flatten_standings"])
def test_flatten_avoids_shuffle_and_parses_values_and_payloads_once_each(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in operators(plan)
    assert plan.count("from_json(") == 2


def test_payload_is_parsed_once(plan_of):
    assert plan_of("frozen_column_drift").count("parseJson(") == 1


@pytest.mark.parametrize("name", ["team_form", "team_streaks", "load_volume_anomalies"])
def test_chained_windows_share_one_shuffle(plan_of, name):
    assert operators(plan_of(name)).count("Exchange") == 1


def test_top_scorers_are_limited_before_the_shuffle(plan_of):
    assert operators(plan_of("top_scorers")).count("WindowGroupLimit") == 2
