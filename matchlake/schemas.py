"""Schema definitions for the raw layer and its input tables.

Each column is declared once. That declaration drives the Parquet read schema, the source JSON
path, validation, and whether an upsert may update the column.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A typed column.

    ``path`` is the JSON path of the value, relative to ``origin``: an array element, its enclosing
    standings group, or the document root. Columns without a path are populated by the loader.
    """

    name: str
    type: str
    path: str | None = None
    max_length: int | None = None
    origin: Literal["element", "group", "document"] = "element"
    zero_if_null: bool = False


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, its merge key, and the columns an upsert updates."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    mutable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return to_ddl(self.fields)

    @property
    def loaded_fields(self) -> list[Field]:
        """The fields that hold source document data, excluding load metadata."""
        return [
            field for field in self.fields if field.path or field == COMPETITION_CODE
        ]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


SEASON_KEY = ("competition_code", "season_id")
SEASON_TEAM_KEY = (*SEASON_KEY, "team_id")

COMPETITION_CODE = Field("competition_code", "string", max_length=10)
_SURROGATE_ID = Field("id", "bigint")
_UPSTREAM_ID = Field("id", "bigint", "id")
_DOCUMENT_SEASON = Field("season_id", "bigint", "season.id", origin="document")
_PAYLOAD = Field("raw_payload", "string")
_EXTRACTED_AT = Field("extracted_at", "timestamp_ntz")
_FETCHED_AT = Field("fetched_at", "timestamp_ntz")

MATCH_DETAILS = (
    COMPETITION_CODE,
    Field("competition_name", "string", "competition.name", 100),
    Field("season_id", "bigint", "season.id"),
    Field("season_start_date", "date", "season.startDate"),
    Field("season_end_date", "date", "season.endDate"),
    Field("utc_date", "timestamp_ntz", "utcDate"),
    Field("status", "string", "status", 30),
    Field("matchday", "int", "matchday"),
    Field("stage", "string", "stage", 50),
    Field("group_name", "string", "group", 50),
    Field("home_team_id", "bigint", "homeTeam.id"),
    Field("home_team_name", "string", "homeTeam.name", 100),
    Field("away_team_id", "bigint", "awayTeam.id"),
    Field("away_team_name", "string", "awayTeam.name", 100),
    Field("home_score", "int", "score.fullTime.home"),
    Field("away_score", "int", "score.fullTime.away"),
    Field("winner", "string", "score.winner", 20),
)

TEAM_DETAILS = (
    COMPETITION_CODE,
    Field("name", "string", "name", 100),
    Field("short_name", "string", "shortName", 50),
    Field("tla", "string", "tla", 10),
    Field("crest_url", "string", "crest"),
    Field("address", "string", "address"),
    Field("website", "string", "website"),
    Field("founded", "int", "founded"),
    Field("club_colors", "string", "clubColors", 100),
    Field("venue", "string", "venue", 100),
)

# Columns whose values only become known as a match is played.
RESULT_COLUMNS = ("status", "home_score", "away_score", "winner")

RAW_MATCHES = TableSchema(
    "raw_matches",
    (_UPSTREAM_ID, *MATCH_DETAILS, _PAYLOAD, _EXTRACTED_AT),
    key=("id",),
    mutable=(*RESULT_COLUMNS, "raw_payload", "extracted_at"),
)

RAW_TEAMS = TableSchema(
    "raw_teams",
    (_UPSTREAM_ID, *TEAM_DETAILS, _PAYLOAD, _EXTRACTED_AT),
    key=("id",),
    mutable=("name", "raw_payload", "extracted_at"),
)

RAW_STANDINGS = TableSchema(
    "raw_standings",
    (
        _SURROGATE_ID,
        COMPETITION_CODE,
        _DOCUMENT_SEASON,
        Field("stage", "string", "stage", 50, origin="group"),
        Field("group_name", "string", "group", 50, origin="group"),
        Field("position", "int", "position"),
        Field("team_id", "bigint", "team.id"),
        Field("team_name", "string", "team.name", 100),
        Field("played_games", "int", "playedGames"),
        Field("won", "int", "won"),
        Field("draw", "int", "draw"),
        Field("lost", "int", "lost"),
        Field("points", "int", "points"),
        Field("goals_for", "int", "goalsFor"),
        Field("goals_against", "int", "goalsAgainst"),
        Field("goal_difference", "int", "goalDifference"),
        _PAYLOAD,
        _EXTRACTED_AT,
    ),
    key=SEASON_KEY,
)

RAW_SCORERS = TableSchema(
    "raw_scorers",
    (
        _SURROGATE_ID,
        COMPETITION_CODE,
        _DOCUMENT_SEASON,
        Field("player_id", "bigint", "player.id"),
        Field("player_name", "string", "player.name", 100),
        Field("player_nationality", "string", "player.nationality", 100),
        Field("team_id", "bigint", "team.id"),
        Field("team_name", "string", "team.name", 100),
        Field("goals", "int", "goals", zero_if_null=True),
        Field("assists", "int", "assists", zero_if_null=True),
        Field("penalties", "int", "penalties", zero_if_null=True),
        _PAYLOAD,
        _EXTRACTED_AT,
    ),
    key=SEASON_KEY,
)

EXTRACTION_LOG = TableSchema(
    "extraction_log",
    (
        _SURROGATE_ID,
        COMPETITION_CODE,
        Field("endpoint", "string", max_length=50),
        Field("records_loaded", "int"),
        Field("status", "string", max_length=20),
        Field("error_message", "string"),
        _EXTRACTED_AT,
    ),
)

API_SNAPSHOTS = TableSchema(
    "api_snapshots",
    (
        Field("snapshot_id", "bigint"),
        COMPETITION_CODE,
        Field("endpoint", "string"),
        _FETCHED_AT,
        Field("body", "string"),
    ),
)

MATCH_FEED = TableSchema(
    "match_feed",
    (
        Field("feed_id", "bigint"),
        Field("match_id", "bigint"),
        *MATCH_DETAILS,
        _FETCHED_AT,
    ),
)

TEAM_FEED = TableSchema(
    "team_feed",
    (
        Field("feed_id", "bigint"),
        Field("team_id", "bigint"),
        *TEAM_DETAILS,
        _FETCHED_AT,
    ),
)

SEASON_PLACES = TableSchema(
    "season_places",
    (
        _SURROGATE_ID,
        COMPETITION_CODE,
        Field("season_id", "bigint"),
        Field("qualifying_places", "int"),
        Field("relegation_places", "int"),
    ),
)

# Target table for each endpoint, in the order a competition's files are loaded.
ENDPOINTS = {
    "matches": RAW_MATCHES,
    "teams": RAW_TEAMS,
    "standings": RAW_STANDINGS,
    "scorers": RAW_SCORERS,
}

RAW_TABLES = (*ENDPOINTS.values(), EXTRACTION_LOG)

# Sort keys for event-time (fetch) order, independent of arrival order.
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
FEED_ORDER = ("fetched_at", "feed_id")

# Match columns whose upstream changes are reported.
TRACKED_COLUMNS = (
    "utc_date",
    "status",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "winner",
)
