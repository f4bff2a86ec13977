"""Tests for document validation and flattening. The invalid response bodies are synthetic."""

import json
import random
import re
from datetime import date, datetime

import pytest

from matchlake.functions.json_values import MAX_DEPTH
from matchlake.operators.documents import flatten, parse_documents
from matchlake.schemas import ENDPOINTS
from tests.awkward_data import make_edge_case_tables
from tests.support import make_response, responses, values

VALIDATION_CASES = [
    ("matches", '{"matches": [{"id": 1}]}', None),
    ("matches", ' {"matches": null} \n', None),
    ("matches", '{"teams": 3}', None),
    (
        "matches",
        '{"matches": [{"id": "-07", "score": null, "homeTeam": [1], "season": ""}]}',
        None,
    ),
    (
        "matches",
        '{"matches": [{"id": 1, "status": "{\\"a\\": 1}", "stage": "[1]"}]}',
        None,
    ),
    ("matches", '{"matches": [1], "matches": [{"id": null, "id": 1}]}', None),
    ("matches", '{"season": {"id": "next"}, "matches": [{"id": 1}]}', None),
    ("matches", "", "malformed_json"),
    ("matches", '{"matches": [{"id": 1}', "malformed_json"),
    ("matches", '{"matches": []} trailing', "malformed_json"),
    ("matches", '{"matches": []}, {}', "malformed_json"),
    ("matches", '{"matches": []}]}', "malformed_json"),
    ("matches", "{'matches': []}", "malformed_json"),
    ("matches", '{"matches": [],}', "malformed_json"),
    ("matches", '{"odds": NaN}', "malformed_json"),
    ("matches", '{"note": "raw\ttab"}', "malformed_json"),
    ("matches", "null", "bad_shape"),
    ("matches", '[{"matches": []}]', "bad_shape"),
    ("matches", '{"matches": {}}', "bad_shape"),
    ("matches", '{"matches": ""}', "bad_shape"),
    ("matches", '{"matches": [{}, null]}', "bad_shape"),
    ("matches", '{"matches": ["{\\"id\\": 1}"]}', "bad_shape"),
    ("matches", '{"matches": [], "matches": 1}', "bad_shape"),
    ("standings", '{"standings": [{"table": 1}]}', "bad_shape"),
    ("standings", '{"standings": [{"table": [[]]}]}', "bad_shape"),
    ("matches", '{"matches": [{"id": "x"}, {}]}', "missing_id"),
    ("teams", '{"teams": [{"id": 1, "id": null}]}', "missing_id"),
    ("matches", '{"matches": [{"id": 2.0}]}', "bad_value"),
    ("matches", '{"matches": [{"id": 2.0, "score": 1}]}', "bad_value"),
    ("matches", '{"matches": [{"id": 1e2}]}', "bad_value"),
    ("matches", '{"matches": [{"id": "+1"}]}', "bad_value"),
    ("matches", '{"matches": [{"id": "1\\n"}]}', "bad_value"),
    ("matches", '{"matches": [{"id": 9223372036854775808}]}', "bad_value"),
    ("matches", '{"matches": [{"id": 1, "matchday": 2147483648}]}', "bad_value"),
    (
        "matches",
        '{"matches": [{"id": 1, "season": {"endDate": "2026-02-30"}}]}',
        "bad_value",
    ),
    (
        "matches",
        '{"matches": [{"id": 1, "utcDate": "2026-02-03T24:00:00Z"}]}',
        "bad_value",
    ),
    (
        "matches",
        '{"matches": [{"id": 1, "utcDate": "2026-02-03T10:00:00"}]}',
        "bad_value",
    ),
    ("matches", '{"matches": [{"id": 1, "status": {"a": 1}}]}', "bad_value"),
    ("standings", '{"standings": [{"group": [], "table": [{}]}]}', "bad_value"),
    ("scorers", '{"season": {"id": "next"}, "scorers": [{}]}', "bad_value"),
    ("scorers", '{"season": {"id": "next"}, "scorers": []}', None),
    (
        "teams",
        '{"teams": [{"id": 1, "tla": "ELEVEN_LONG"}, {"id": true}]}',
        "bad_value",
    ),
    ("teams", '{"teams": [{"id": 1, "tla": "ELEVEN_LONG"}]}', "too_long"),
    ("teams", '{"teams": [{"id": 1, "tla": "%s"}]}' % ("🦅" * 10), None),
]


def parse_and_flatten(spark, endpoint, *contents):
    responses_df = responses(
        spark, *(make_response(endpoint, content) for content in contents)
    )
    return flatten(parse_documents(responses_df), endpoint)


def get_error_reasons(responses_df):
    errors = values(parse_documents(responses_df), "snapshot_id", "error")
    return [error and error.split(":")[0] for _, error in errors]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_first_failed_validation_rule(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    actual = get_error_reasons(
        responses(
            session,
            *(make_response(endpoint, body) for endpoint, body, _ in VALIDATION_CASES),
        )
    )
    assert [
        (*case[:2], reason) for case, reason in zip(VALIDATION_CASES, actual)
    ] == VALIDATION_CASES


def test_rejects_overlong_competition_code_even_without_records(spark):
    assert get_error_reasons(
        responses(spark, make_response("teams", [], code="ELEVEN_LONG"))
    ) == ["too_long"]


def test_flattens_match_to_typed_row_with_raw_payload(spark):
    payload = {
        "id": "3000000001",
        "utcDate": "2026-03-08T02:30:00Z",
        "status": True,
        "stage": 16,
        "season": {"id": 7, "startDate": "2026-06-11"},
        "homeTeam": {"id": 10, "name": 'São "P" 🦅'},
        "awayTeam": None,
        "score": {"fullTime": {"home": 2, "away": None}},
        "odds": {"books": [{"open": 1.85}, None]},
    }
    row = parse_and_flatten(spark, "matches", [payload]).first().asDict()
    assert json.loads(row.pop("raw_payload")) == payload
    assert {column: value for column, value in row.items() if value is not None} == {
        "item_index": 0,
        "id": 3000000001,
        "competition_code": "WC",
        "season_id": 7,
        "season_start_date": date(2026, 6, 11),
        "utc_date": datetime(2026, 3, 8, 2, 30),
        "status": "true",
        "stage": "16",
        "home_team_id": 10,
        "home_team_name": 'São "P" 🦅',
        "home_score": 2,
    }


@pytest.mark.parametrize("season", ['{"id": 1}', '"odd"'], ids=["regular", "irregular"])
def test_preserves_original_number_formatting(spark, season):
    payload = (
        '{"id":1,"name":1.50,"odds":[12345678901234567.5,1e400,-0,2.0],"tla":12345678.5,'
        '"venue":"a \\"1.50\\": 2.0"}'
    )
    [team] = parse_and_flatten(
        spark, "teams", f'{{"season": {season}, "teams": [{payload}]}}'
    ).collect()
    assert (team.name, team.tla, team.venue) == ("1.50", "12345678.5", 'a "1.50": 2.0')
    assert team.raw_payload == payload


def test_rejects_body_exceeding_max_depth_with_nesting_error(spark):
    def make_nested_response(depth):
        nested_arrays = "[" * (depth - 1) + "]" * (depth - 1)
        return make_response(
            "teams", f'{{"teams": [{{"id": 1, "name": "[["}}], "x": {nested_arrays}}}'
        )

    parsed_df = parse_documents(
        responses(
            spark, make_nested_response(MAX_DEPTH), make_nested_response(MAX_DEPTH + 1)
        )
    )
    assert values(parsed_df, "snapshot_id", "record_count", "error") == [
        (1, 1, None),
        (2, 0, "malformed_json: the body is nested more than 999 levels deep"),
    ]


def test_standings_rows_include_season_and_group(spark):
    groups = [
        {"group": "A", "table": [{"points": 3}, {"points": None}]},
        {"group": "B"},
        {"group": "C", "stage": "GROUP_STAGE", "table": [{"points": 1}]},
    ]
    standings_df = parse_and_flatten(spark, "standings", groups)
    assert values(
        standings_df,
        "group_index",
        "item_index",
        "season_id",
        "group_name",
        "raw_payload",
    ) == [
        (0, 0, 1, "A", '{"points":3}'),
        (0, 1, 1, "A", '{"points":null}'),
        (2, 0, 1, "C", '{"points":1}'),
    ]


def test_missing_scorer_counts_default_to_zero_without_changing_payload(spark):
    scorers_df = parse_and_flatten(spark, "scorers", [{"goals": None, "assists": 3}])
    assert values(scorers_df, "goals", "assists", "penalties", "raw_payload") == [
        (0, 3, 0, '{"goals":null,"assists":3}')
    ]


@pytest.mark.parametrize("endpoint", ENDPOINTS)
def test_missing_null_and_empty_lists_produce_no_rows(spark, endpoint):
    assert parse_and_flatten(spark, endpoint, "{}", None, []).isEmpty()


def test_fuzzed_document_errors_match_reference_validator(spark):
    rng = random.Random(7)
    snapshots = [
        r
        for r in make_edge_case_tables(seed=2)["api_snapshots"]
        if r["endpoint"] in ENDPOINTS
    ]
    fuzzed_responses = [
        make_response(row["endpoint"], mutate(row["body"], rng))
        for row in snapshots
        for _ in range(20)
    ]
    expected = [
        get_reference_error(row["endpoint"], row["body"]) for row in fuzzed_responses
    ]
    assert len(set(expected)) == 6
    actual = get_error_reasons(responses(spark, *fuzzed_responses))
    assert [
        (row, a, b) for row, a, b in zip(fuzzed_responses, actual, expected) if a != b
    ] == []


def mutate(body, rng):
    """Replace a random JSON token with another value, key or punctuation character."""
    tokens = re.findall(r'"(?:[^"\\]|\\.)*"|[\w.-]+|\S', body) or [""]
    replacements = [
        "null",
        "1.0",
        "[]",
        "{}",
        "[[{}]]",
        '"id"',
        '"table"',
        "01",
        "\\",
        "",
        "-",
        "tru",
    ]
    replacements.append(json.dumps("x" * 101))
    tokens[rng.randrange(len(tokens))] = rng.choice(rng.choice([tokens, replacements]))
    return " ".join(tokens)


def get_reference_error(endpoint, body):
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed_json"

    def is_nullable_object_list(items):
        return (
            items is None
            or isinstance(items, list)
            and all(isinstance(i, dict) for i in items)
        )

    if not isinstance(document, dict) or not is_nullable_object_list(
        document.get(endpoint)
    ):
        return "bad_shape"
    records = document.get(endpoint) or []
    groups = records if endpoint == "standings" else [{"table": records}]
    if not all(is_nullable_object_list(group.get("table")) for group in groups):
        return "bad_shape"
    objects_by_origin = {
        "document": [document] if records else [],
        "group": [group for group in groups if group.get("table")],
        "element": [
            element for group in groups for element in group.get("table") or []
        ],
    }
    if endpoint in ("matches", "teams") and any(
        e.get("id") is None for e in objects_by_origin["element"]
    ):
        return "missing_id"
    field_values = [
        (field, value)
        for field in ENDPOINTS[endpoint].fields
        for obj in objects_by_origin[field.origin]
        if field.path and (value := get_value_at_path(obj, field.path)) is not None
    ]
    if not all(has_type(value, field.type) for field, value in field_values):
        return "bad_value"
    if any(
        field.max_length and len(str(value)) > field.max_length
        for field, value in field_values
    ):
        return "too_long"
    return None


def get_value_at_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def has_type(value, column_type):
    if column_type == "string":
        return not isinstance(value, (dict, list))
    if column_type in ("int", "bigint"):
        bound = 2**31 if column_type == "int" else 2**63
        return re.fullmatch("-?[0-9]+", str(value)) and -bound <= int(value) < bound
    date_format = "%Y-%m-%d" if column_type == "date" else "%Y-%m-%dT%H:%M:%SZ"
    try:
        return datetime.strptime(str(value), date_format).strftime(date_format) == value
    except ValueError:
        return False
