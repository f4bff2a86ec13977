"""Small synthetic input tables that cover the edge cases their schemas allow.

They contain nulls, ties, duplicates and extreme values, and every table is skewed so that one key
holds at least a third of the rows. Some document bodies are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta

from matchlake.schemas import (
    ENDPOINTS,
    EXTRACTION_LOG,
    MATCH_FEED,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    SEASON_PLACES,
    TEAM_FEED,
)

# New York's clocks skip from 02:00 to 03:00 on this day.
_DST_TRANSITION = datetime(2026, 3, 8, 2)
_NAMES = [
    "Aldor",
    "aldor",
    "Aldor ",
    "",
    "Öst 🦅",
    "Öst ￮",
    '[TBD] "B"',
    "{}",
    "a,b\nc",
]
_CODES = ["WC"] * 8 + ["BSA", "BSA", "wc", "a/b", "..", "", "_é %2F", "ELEVEN_LONG"]
_TEAM_IDS = [1] * 7 + [2, 3, 4, 5, 6, 7, 8, 0, -(2**63), 2**63 - 1]
_COUNTS = [0, 0, 1, 1, 2, 3, 7, -1]
_CHOICES = {
    "competition_code": _CODES,
    "season_id": [1] * 5 + [2, 2**40],
    "status": ["FINISHED"] * 9
    + ["TIMED", "SCHEDULED", "IN_PLAY", "CANCELLED", "finished", ""],
    "stage": ["REGULAR_SEASON", "GROUP_STAGE", "GROUP_STAGE", "SEMI_FINALS", "FINAL"],
    "group_name": ["GROUP_A", "GROUP_A", "GROUP_B"],
    "winner": ["HOME_TEAM"] * 4 + ["AWAY_TEAM", "AWAY_TEAM", "DRAW", "DRAW", "draw"],
    "matchday": [1, 1, 2, 3, 5, -1, 2**31 - 1],
    "team_id": _TEAM_IDS,
    "home_team_id": _TEAM_IDS,
    "away_team_id": [*_TEAM_IDS, *range(20, 50)],
    "match_id": [3] * 12 + [*range(490, 510)],
    "player_id": [1] * 10 + [*range(2, 22)],
    "home_score": [*_COUNTS * 6, 2**31 - 1],
    "records_loaded": [10] * 6 + [0, 4, 5, 20, 21, -3, 2**31 - 1],
    "endpoint": ["matches"] * 5 + [*ENDPOINTS, "squads"],
}
_INVALID_VALUES = [
    "n/a",
    2.5,
    2.0,
    2**31,
    2**63,
    "x" * 101,
    {"a": 1},
    [],
    True,
    "2026-02-30",
    "7",
]


def make_edge_case_tables(seed):
    generator = _DataGenerator(seed)
    return {
        "raw_matches": [generator.stored_match(i) for i in range(500)],
        "raw_teams": [
            generator.row(RAW_TEAMS, id=team) for team in [1, 2, 3, 4, 5, 0, 30, 99]
        ]
        + [generator.row(RAW_TEAMS, id=100, tla="ELEVEN_LONG")],
        "raw_standings": [generator.row(RAW_STANDINGS, id=3 * i) for i in range(120)],
        "raw_scorers": [generator.row(RAW_SCORERS, id=i - 200) for i in range(150)],
        "extraction_log": [generator.log_row(i) for i in range(500)],
        "api_snapshots": generator.responses(220),
        "match_feed": generator.feed(MATCH_FEED, 500),
        "team_feed": generator.feed(TEAM_FEED, 200),
        "season_places": [generator.row(SEASON_PLACES, id=i) for i in range(30)],
    }


def set_path(element, path, value):
    *parents, key = path.split(".")
    for parent in parents:
        element = element.setdefault(parent, {})
    element[key] = value


class _DataGenerator(random.Random):
    def time(self, days=(0, 1, 2, 5, 9)):
        minutes = self.choice([0, 0, 5, 10, 15, 25, 36, 46, 61, 1319])
        return _DST_TRANSITION + timedelta(days=self.choice(days), minutes=minutes)

    def value(self, field):
        if field.name in _CHOICES:
            return self.choice(_CHOICES[field.name])
        if field.name == "utc_date":
            return self.time(days=(-400, -300, -80, -40, 0, 0, 1, 3, 30))
        if field.type == "timestamp_ntz":
            return self.time()
        return self.choice(
            {"string": _NAMES, "date": [date(2026, 2, 28)]}.get(field.type, _COUNTS)
        )

    def row(self, schema, **overrides):
        return {
            f.name: self.value(f) for f in schema.fields if self.random() > 0.06
        } | overrides

    def stored_match(self, match_id):
        payload = json.dumps(self.element(RAW_MATCHES, spoil=0.1) | self.extras())
        invalid_payloads = [None, "", "[]", payload[:-1], payload + "}"]
        payload = self.choice([payload] * 20 + invalid_payloads)
        return self.row(RAW_MATCHES, id=match_id, raw_payload=payload)

    def extras(self):
        mixed_values = [3, "-3", "REGULAR", None, *_INVALID_VALUES]
        referee = {"id": self.choice(mixed_values), "name": self.choice(mixed_values)}
        half_time = {"home": self.choice(mixed_values), "away": 1}
        return {
            "attendance": self.choice(mixed_values),
            "referees": self.choice(
                [[referee], [referee, {}], [], [1, referee], referee, None]
            ),
            "score": {
                "duration": self.choice(mixed_values),
                "halfTime": self.choice([half_time, 4]),
            },
        }

    def log_row(self, log_id):
        status = self.choice(["success"] * 6 + ["error", "error", "Success", None])
        return self.row(EXTRACTION_LOG, id=log_id, status=status)

    def feed(self, schema, count):
        """Generate feed records that mostly repeat a few states, including duplicate deliveries."""
        states = [self.row(schema) for _ in range(30)]
        rows = []
        for feed_id in range(count):
            required = {field.name: self.value(field) for field in schema.fields[1:3]}
            state = self.choice(states[:2] * 20 + states)
            rows.append(
                state | required | {"feed_id": feed_id, "fetched_at": self.time()}
            )
        return rows + self.sample(rows, count // 10) + [rows[0]] * (count // 2)

    def element(self, schema, spoil):
        element = {"unknown": {"kept": [1.5, None]}}
        for field in schema.fields:
            if field.path == "id":
                ids = _CHOICES["match_id" if schema == RAW_MATCHES else "team_id"]
                element["id"] = None if self.random() < spoil else self.choice(ids)
            elif field.path and field.origin == "element" and self.random() > 0.05:
                value = self.choice([self.value(field)] * 12 + [None])
                if isinstance(value, date):
                    value = value.isoformat() + (
                        "Z" if isinstance(value, datetime) else ""
                    )
                invalid_value = self.choice(_INVALID_VALUES)
                set_path(
                    element,
                    field.path,
                    invalid_value if self.random() < spoil else value,
                )
        if self.random() < 0.1:
            element[self.choice(["score", "team", "homeTeam"])] = self.choice(
                [None, "?", [1]]
            )
        return element

    def body(self, endpoint):
        def make_items():
            schema = ENDPOINTS.get(endpoint, RAW_TEAMS)
            return [
                self.element(schema, spoil=0.004)
                for _ in range(self.choice([0, 1, 3, 6]))
            ]

        items = make_items()
        if endpoint == "standings":
            tables = [
                self.choice([make_items()] * 12 + [None, {}, [1]]) for _ in items[:2]
            ]
            items = [
                {"stage": "GROUP_STAGE", "group": "GROUP_A", "table": t} for t in tables
            ]
        season = self.choice([{"id": 1}] * 6 + [{"id": "2"}, {"id": "next"}, {}, None])
        items = self.choice([items] * 30 + [None, {}, [*items, None]])
        document = {"competition": {"code": self.choice(["WC", 7])}, "season": season}
        text = json.dumps(document | {endpoint: items}, indent=self.choice([None, 2]))
        return self.choice(
            [text] * 40 + ["", text[:-2], f"[{text}]", text + " x", "{}", "null"]
        )

    def responses(self, count):
        rows, last_bodies = [], {}
        for snapshot_id in range(count):
            endpoint = self.choice([*ENDPOINTS] * 3 + ["matches"] * 3 + ["squads"])
            if endpoint not in last_bodies or self.random() < 0.8:
                last_bodies[endpoint] = self.body(endpoint)
            rows.append(
                {
                    "snapshot_id": snapshot_id,
                    "competition_code": self.choice(_CODES),
                    "endpoint": endpoint,
                    "fetched_at": self.time(days=(0, 1, 3)),
                    "body": last_bodies[endpoint],
                }
            )
        return rows
