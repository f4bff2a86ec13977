"""The landing zone: one JSON file at ``<competition>/<YYYY-MM-DD>/<endpoint>.json`` per response.

Spark's file sources do not fit this layout. Its writers generate their own file names and append
newlines; its readers skip empty files and hold the full file listing on the driver. Instead, Spark
assigns directories to tasks, and the tasks list, read and write the files with PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from matchlake.functions.expressions import last_by, named_exprs, sql_timestamp
from matchlake.operators.groups import max_solver_rows
from matchlake.operators.joins import join_null_safe
from matchlake.schemas import ENDPOINTS, SNAPSHOT_ORDER
from matchlake.sources.folders import Folder
from matchlake.sources.scratch import materialize
from matchlake.tasks import landing_files

FILE_KEY = ("competition_code", "snapshot_date", "endpoint")
LISTING_SCHEMA = """competition_code string, snapshot_date date, endpoint string, size_bytes bigint,
             fetched_at timestamp_ntz"""

# Target bytes per read task, and the estimated cost of opening a file, in bytes.
_TASK_BYTES, _OPENING_BYTES = 128 << 20, 128 << 10


def filter_by_fetch_date(responses_df: DataFrame, day: date) -> DataFrame:
    """Filter responses to one UTC day, using a range predicate that can be pushed down."""
    start = datetime.combine(day, time.min)
    end = sql_timestamp(start + timedelta(days=1))
    return responses_df.filter(
        f"fetched_at >= {sql_timestamp(start)} AND fetched_at < {end}"
    )


def latest_response_per_file(responses_df: DataFrame) -> DataFrame:
    """Return the latest response's fetch time and id per competition, UTC day and endpoint."""
    return (
        responses_df.withColumn("snapshot_date", to_date("fetched_at"))
        .groupBy(*FILE_KEY)
        .agg(*named_exprs(last=last_by(SNAPSHOT_ORDER, SNAPSHOT_ORDER)))
        .select(*FILE_KEY, "last.*")
    )


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Keep the latest response per file key, chosen without reading the ``body`` column."""
    join_key = ["snapshot_id"]
    broadcast_limit = max_solver_rows(responses_df.sparkSession)
    ids_df = materialize(latest_response_per_file(responses_df).select(join_key))
    join_type = "left_semi"
    if ids_df.count() > broadcast_limit:
        # Superseded ids may be few enough to broadcast. If not, a hash join avoids sorting bodies.
        join_type = "left_anti"
        superseded_df = materialize(
            join_null_safe(responses_df.select(join_key), ids_df, join_key, join_type)
        )
        ids_df = (
            superseded_df
            if superseded_df.count() <= broadcast_limit
            else superseded_df.hint("shuffle_hash")
        )
    latest_df = join_null_safe(responses_df, ids_df, join_key, join_type)
    return latest_df.withColumn("snapshot_date", to_date("fetched_at"))


class LandingZone:
    """A directory tree of raw API responses, on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self._cores = spark.sparkContext.defaultParallelism

    def land(self, responses_df: DataFrame) -> None:
        """Write bodies byte for byte. Each day's latest response overwrites any existing file."""
        files_df = deduplicate_responses(responses_df).select(
            *FILE_KEY, *named_exprs(content="CAST(body AS binary)")
        )
        write_counts_df = files_df.mapInArrow(
            partial(landing_files.write_files, self.root), "files bigint"
        )
        write_counts_df.write.format("noop").mode("append").save()

    def listing(
        self,
        competitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
        endpoints: Iterable[str] | None = ENDPOINTS,
    ) -> DataFrame:
        """Return one row per selected file; ``None`` selects all, and missing paths are skipped.

        Listing runs on the executors and prunes directories outside the selection. Files do not
        record their fetch time, so ``fetched_at`` is the file's modification time.
        """
        if competitions is None:
            list_codes = partial(landing_files.list_competitions, self.root)
            codes_df = self.spark.range(0, 1, 1, 1).mapInArrow(
                list_codes, "competition_code string"
            )
            codes_df = codes_df.repartition(self._cores, "competition_code")
        else:
            selected_codes = pa.array(sorted(set(competitions)), pa.string())
            codes_df = self.spark.createDataFrame(
                pa.table({"competition_code": selected_codes})
            )
        filters = (
            None if values is None else set(values) for values in (days, endpoints)
        )
        list_files = partial(landing_files.list_files, self.root, *filters)
        return materialize(codes_df.mapInArrow(list_files, LISTING_SCHEMA))

    def open(self, listing_df: DataFrame) -> DataFrame:
        """Add each listed file's bytes as ``content``, and as ``body`` if they are valid UTF-8.

        The task count scales with the number and size of the files.
        """
        [estimated_bytes] = listing_df.selectExpr(
            f"zeroifnull(sum(size_bytes + {_OPENING_BYTES}))"
        ).first()
        files_df = listing_df.repartition(
            max(self._cores, estimated_bytes // _TASK_BYTES), *FILE_KEY
        ).mapInArrow(
            partial(landing_files.read_files, self.root),
            StructType(list(listing_df.schema)).add("content", "binary"),
        )
        return files_df.select(
            "*", *named_exprs(body="try_validate_utf8(CAST(content AS string))")
        )

    def read(
        self,
        competitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
        endpoints: Iterable[str] | None = ENDPOINTS,
    ) -> DataFrame:
        """Return the selected files with their contents."""
        return self.open(self.listing(competitions, days, endpoints))
