"""Retention policy that keeps the landed files needed to rebuild the raw tables.

A match or team takes its frozen columns from the first file that lists it and all others from the
last; a slice takes everything from its last file. No other file affects a rebuild.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.functions.expressions import named_exprs
from matchlake.operators.documents import parse_documents, typed_entries
from matchlake.operators.slices import SLICED_ENDPOINTS
from matchlake.plans.daily import DailyJobs
from matchlake.schemas import ENDPOINTS
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import FILE_KEY
from matchlake.sources.scratch import materialize


def retain_needed_files(
    jobs: DailyJobs, archive: DailyArchive, cut_off: date
) -> DataFrame:
    """Sync ``archive`` to exactly the unexpired files and return each file's retention decision.

    A file is ``invalid`` and kept for repair, ``needed`` by ``needed_for`` ids or slices,
    ``recent`` if dated ``cut_off`` or later, or else ``expired``. The landed files are not
    modified, so a replay from the archive can be tested before they are deleted.
    """
    listing = jobs.listing()
    decisions = materialize(
        _retention_decisions(
            materialize(_summarize_files(jobs.landing.open(listing))), cut_off
        )
    )
    retained = listing.join(
        decisions.filter("decision != 'expired'"), list(FILE_KEY), "left_semi"
    )
    archive.hold_only(jobs.landing.open(retained))
    return decisions


def _summarize_files(files: DataFrame) -> DataFrame:
    """Return each file's metadata, validity and the ids or season it lists, dropping the body."""
    upsert_endpoints = [name for name in ENDPOINTS if name not in SLICED_ENDPOINTS]
    id_exprs = ", ".join(
        f"{typed_entries(name, ['id'])}.id" for name in upsert_endpoints
    )
    return parse_documents(
        files.select(*FILE_KEY, "size_bytes", "body"), payloads=False
    ).select(
        *FILE_KEY,
        "size_bytes",
        "season_id",
        "has_list",
        *named_exprs(is_valid="error IS NULL", ids=f"coalesce({id_exprs})"),
    )


def _retention_decisions(summaries: DataFrame, cut_off: date) -> DataFrame:
    file_order = "struct(snapshot_date, competition_code)"
    needed_for_ids = (
        summaries.select(*FILE_KEY, *named_exprs(id="explode(ids)"))
        .groupBy("endpoint", "id")
        .agg(
            *named_exprs(
                ends=f"array_distinct(array(min({file_order}), max({file_order})))"
            )
        )
        .selectExpr("endpoint", "inline(ends)")
    )
    needed_for_slices = (
        summaries.filter(col("has_list") & col("endpoint").isin(*SLICED_ENDPOINTS))
        .groupBy("endpoint", "competition_code", "season_id")
        .agg(*named_exprs(snapshot_date="max(snapshot_date)"))
    )
    ref_counts = (
        needed_for_ids.unionByName(needed_for_slices.drop("season_id"))
        .groupBy(*FILE_KEY)
        .count()
    )
    decision = f"""CASE WHEN NOT is_valid THEN 'invalid' WHEN count > 0 THEN 'needed'
                        WHEN snapshot_date >= DATE '{cut_off}' THEN 'recent' ELSE 'expired' END"""
    return summaries.join(ref_counts, list(FILE_KEY), "left").select(
        *FILE_KEY,
        "size_bytes",
        *named_exprs(needed_for="zeroifnull(count)", decision=decision),
    )
