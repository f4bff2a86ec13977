"""Streaming jobs over the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import last_by, named_exprs, struct_of
from matchlake.functions.football import IS_FINISHED
from matchlake.operators.batches import deduplicate_batch
from matchlake.operators.joins import join_null_safe
from matchlake.operators.sequences import Lag, Sequences
from matchlake.operators.upsert import FIRST_SEEN, LAST_SEEN, upserted_rows
from matchlake.plans.models import stage_matches, stage_teams, with_team_badges
from matchlake.plans.totals import FIXTURE_COLUMNS, TeamTotals
from matchlake.schemas import FEED_ORDER, MATCH_FEED, RAW_TEAMS, RESULT_COLUMNS
from matchlake.sources.scratch import Scratch
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.job import StreamJob


class Scoreboard(StreamJob):
    """Tracks the latest state of each match, and when and how often it appeared in the feed.

    Each feed record becomes a partial aggregate, and these can be merged in any order.
    """

    name = "scoreboard"
    source = MATCH_FEED
    schema = """match_id bigint, competition_code string, utc_date timestamp_ntz, status string,
        home_score int, away_score int, winner string, last_feed_id bigint,
        first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, first_finished_at timestamp_ntz,
        sightings bigint"""
    key = ("match_id",)

    _SHOWN = ("competition_code", "utc_date", *RESULT_COLUMNS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._counted = warehouse.table(
            f"{self.name}_counted", "feed_id bigint", bucket_by=["feed_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("match_id", *FEED_ORDER, *self._SHOWN)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with Scratch(self.spark) as scratch:
            new_records = scratch.materialize(
                deduplicate_batch(batch_df, self._counted, "feed_id")
            )
            # Write the processed IDs last, so an earlier failure leaves these records new on retry.
            self.table.replace(self._merged(new_records), batch=batch_id)
            self._counted.append(new_records, batch_id)

    def _merged(self, records: DataFrame) -> DataFrame:
        match_ids = records.select("match_id").distinct()
        existing = self.table.read(near=match_ids).join(
            match_ids, "match_id", "left_semi"
        )
        initial_exprs = named_exprs(
            last_feed_id="feed_id",
            first_seen_at="fetched_at",
            last_seen_at="fetched_at",
            first_finished_at=f"if({IS_FINISHED}, fetched_at, NULL)",
            sightings="1L",
        )
        agg_exprs = named_exprs(
            newest=last_by(
                [*self._SHOWN, "last_feed_id"], ["last_seen_at", "last_feed_id"]
            ),
            first_seen_at="min(first_seen_at)",
            last_seen_at="max(last_seen_at)",
            first_finished_at="min(first_finished_at)",
            sightings="sum(sightings)",
        )
        combined = records.select("match_id", *self._SHOWN, *initial_exprs).unionByName(
            existing
        )
        return combined.groupBy("match_id").agg(*agg_exprs).select("*", "newest.*")


class LiveTotals(StreamJob):
    """Maintains team totals per competition, retracting results that are corrected or reopened."""

    name = "live_totals"
    source = MATCH_FEED

    _PLACE = "struct<fetched_at: timestamp_ntz, feed_id: bigint>"
    _MATCHES = f"""match_id bigint, competition_code string, home_team_id bigint,
        away_team_id bigint, status string, home_score int, away_score int, winner string,
        {FIRST_SEEN} {_PLACE}, {LAST_SEEN} {_PLACE}"""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._totals = TeamTotals(warehouse, self.name)
        self.table = self._totals.table
        self._matches = warehouse.table(
            f"{self.name}_matches", self._MATCHES, ["match_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "match_id", *FEED_ORDER, *FIXTURE_COLUMNS, *RESULT_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with upserted_rows(
            self._matches, batch_df, RESULT_COLUMNS, FEED_ORDER
        ) as upserted:
            self._totals.apply(self._matches, upserted, batch_id)


class MatchFeedFacts(StreamJob):
    """Builds a fact table of staged, deduplicated feed records enriched with team badges."""

    name = "sighting_facts"
    source = MATCH_FEED
    schema = """feed_id bigint, match_id bigint, competition_code string, match_date timestamp_ntz,
        status string, home_team_id bigint, home_team_tla string, home_team_crest string,
        away_team_id bigint, away_team_tla string, away_team_crest string, home_score int,
        away_score int, total_goals int, winner_name string, is_finished boolean,
        fetched_at timestamp_ntz"""
    bucket_by = ("feed_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        staged = stage_matches(stream_df)
        return staged.select(
            [column for column in staged.columns if column in self.table.columns]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_records = deduplicate_batch(batch_df, self.table, "feed_id")
        team_ids = batch_df.selectExpr(
            "explode(array(home_team_id, away_team_id)) AS id"
        )
        teams = stage_teams(self.warehouse.raw(RAW_TEAMS).read(near=team_ids))
        self.table.append(with_team_badges(new_records, teams), batch_id)


class StatusChanges(StreamJob):
    """Emits an event whenever a match's status differs from its previous record in feed order.

    A late record can add, update or retract subsequent events, so the full history is retained
    and each match in a batch is recomputed from its earliest new record onward.
    """

    name = "status_changes"
    source = MATCH_FEED
    schema = """feed_id bigint, match_id bigint, competition_code string, old_status string,
        new_status string, previous_seen_at timestamp_ntz, changed_at timestamp_ntz"""
    key = ("match_id", "feed_id")
    bucket_by = ("match_id",)

    _SIGHTINGS = """match_id bigint, fetched_at timestamp_ntz, feed_id bigint,
        competition_code string, status string"""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._sightings = warehouse.table(
            f"{self.name}_sightings", self._SIGHTINGS, bucket_by=self.bucket_by
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._sightings.columns)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self._sightings.append(batch_df, batch_id)
        cutoffs = batch_df.groupBy("match_id").agg(
            *named_exprs(since=f"min({struct_of(FEED_ORDER)})")
        )
        with Scratch(self.spark) as scratch:
            cutoffs = scratch.materialize(cutoffs)
            events = self._events(scratch.materialize(self._sightings_since(cutoffs)))
            stale_events = self.table.read(near=cutoffs).join(cutoffs, "match_id")
            stale_events = stale_events.filter(
                "struct(changed_at AS fetched_at, feed_id) >= since"
            )
            self.table.replace(events, cleared=stale_events, batch=batch_id)

    def _sightings_since(self, cutoffs: DataFrame) -> DataFrame:
        """Return each match's records from ``since`` onward, plus the latest one before it.

        A single aggregation removes both duplicates and older records.
        """
        dedup_key = named_exprs(
            slot=f"if({struct_of(FEED_ORDER)} >= since, feed_id, NULL)"
        )
        return (
            join_null_safe(self._sightings.read(near=cutoffs), cutoffs, ["match_id"])
            .groupBy("match_id", *dedup_key)
            .agg(
                *named_exprs(
                    seen=last_by(
                        [*FEED_ORDER, "competition_code", "status"], FEED_ORDER
                    )
                )
            )
            .select("match_id", "seen.*")
        )

    def _events(self, records: DataFrame) -> DataFrame:
        return (
            Sequences.of(records, ["match_id"], FEED_ORDER)
            .measure(before=Lag("status", "fetched_at"))
            .rows.filter("before IS NOT NULL AND NOT (before.status <=> status)")
            .select(
                "*",
                *named_exprs(
                    old_status="before.status",
                    new_status="status",
                    previous_seen_at="before.fetched_at",
                    changed_at="fetched_at",
                ),
            )
        )
