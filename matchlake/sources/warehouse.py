"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new numbered directory and is committed once Spark adds ``_SUCCESS`` to it.
Nothing is modified in place, so a failed write leaves the table unchanged and readers never see a
partial write. The directory name includes the caller's batch name, so a batch replayed by a retry
or a restarted stream is detected and skipped. Concurrent writers to a table are not supported.

Large tables are hash-bucketed by key, with one subdirectory per bucket, so that a batch reads only
the buckets containing its keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import compress
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from matchlake.functions.expressions import named_exprs
from matchlake.operators.groups import repartition_by_group_size
from matchlake.operators.joins import join_null_safe, split_by_bloom_filter
from matchlake.schemas import TableSchema
from matchlake.sources.folders import Folder

# Session setting: the target bucket size when a table is rewritten.
BUCKET_BYTES_SETTING = "spark.matchlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20

_WHOLE = "whole"
_APPENDED = "appended"
_CHANGED = "changed"
_FOLDER_NAME = re.compile(
    rf"([0-9]+)-({_WHOLE}|{_APPENDED}|{_CHANGED})(?:_([0-9]+))?(?:-(.+))?"
)
# Maximum number of version directories a reader has to open.
_MAX_LIVE_VERSIONS = 256
# Rebucket the table once its buckets reach this multiple of the target size.
_BUCKET_GROWTH = 4
# A batch that touches more buckets than this falls back to a full table scan.
_MAX_NAMED_BUCKETS = 5000
# Target uncompressed bytes per task when sorting and writing a partitioned table.
_TASK_BYTES = 128 << 20
_METADATA_COLUMNS = ("_present", "_version")


class _Version(NamedTuple):
    number: int
    kind: str
    buckets: int
    batch: str | None

    @property
    def folder(self) -> str:
        kind = self.kind if self.buckets == 1 else f"{self.kind}_{self.buckets}"
        return f"{self.number:010d}-{kind}" + (f"-{self.batch}" if self.batch else "")


class Table:
    """A table that supports overwrites, plus either appends or, with a ``key``, upserts.

    Reads return the ``initial`` rows until the first write, which carries them over. Rows are
    bucketed on ``bucket_by``, which is the key (the default) or a subset of it. A table with
    ``partition_by`` is partitioned on that column instead. Stored columns not declared in
    ``schema`` are hidden from reads and preserved in rows that a write does not modify.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        initial: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._initial = initial
        self._bucket_by = [] if partition_by else list(bucket_by or key)
        self._partition_by = partition_by

    @property
    def columns(self) -> list[str]:
        return (self._schema or self.read().schema).fieldNames()

    def exists(self) -> bool:
        return any(map(self._is_complete, self._attempts()))

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch name has been committed."""
        return any(
            v.batch == _escape(batch) and self._is_complete(v) for v in self._attempts()
        )

    def read(
        self, near: DataFrame | None = None, keys: Column | str = "true"
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``near``, a DataFrame with the bucket columns, prunes the scan to the buckets of its rows.
        ``keys`` is a predicate on key columns that is pushed down to the scan of every version.
        """
        return self._selected(near, lambda df: df.filter(keys))

    def candidates(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose key may be in ``lookup_df``; an exact join must drop false positives.

        A Bloom filter discards the other rows during the scan, however large ``lookup_df`` is.
        """
        self._require_key()
        return self._selected(
            lookup_df, lambda df: split_by_bloom_filter(df, lookup_df, self.key)[0]
        )

    def as_sql(self) -> str:
        """Return the SQL for a view of the current committed snapshot, runnable in any session."""
        live_versions = self._live_versions()
        columns = ", ".join(self.columns)

        def build_source_sql(versions: list[_Version]) -> str:
            pattern = f"{{{','.join(v.folder for v in versions)}}}" + "/*" * (
                live_versions[0].buckets > 1
            )
            return f"parquet.`{self._folder.uri().replace('`', '``')}/{pattern}`"

        base_source = build_source_sql([v for v in live_versions if v.kind != _CHANGED])
        delta_versions = [
            v
            for v in live_versions
            if v.kind == _CHANGED and self._folder.size_of(v.folder)
        ]
        if not delta_versions:
            return f"SELECT {columns} FROM {base_source}"
        key = ", ".join(self.key)
        join_condition = " AND ".join(f"w.{k} <=> n.{k}" for k in self.key)
        return f"""SELECT {columns}
            FROM (SELECT {columns}, 0 AS _version FROM {base_source}
                  UNION ALL SELECT {columns}, _version FROM {build_source_sql(delta_versions)} WHERE _present) w
            ANTI JOIN (SELECT {key}, max(_version) AS _newest FROM {build_source_sql(delta_versions)} GROUP BY ALL) n
            ON {join_condition} AND _version < _newest"""

    def high_water_mark(self, column: str) -> int:
        """Return the maximum written to an integer column, or 0 if none; replaced rows may count.

        Older versions are scanned only for values above the latest version's maximum. If values
        increase with every write, Parquet statistics allow all of those rows to be skipped.
        """
        live_versions = self._live_versions()
        max_value = _max_value(
            (
                self._scan(live_versions[-1:], self._schema)
                if live_versions
                else self._unwritten()
            ),
            column,
        )
        if len(live_versions) > 1:
            older_df = self._scan(live_versions[:-1], self._schema)
            older_max = _max_value(
                (
                    older_df
                    if max_value is None
                    else older_df.filter(col(column) > max_value)
                ),
                column,
            )
            max_value = max_value if older_max is None else older_max
        return max_value or 0

    def take_over(self, column: str) -> int:
        """Write the initial rows if they are not stored yet, and return the ``high_water_mark``.

        Both happen in one scan, whereas a first ``replace`` alone needs two. That ``replace`` is
        then stored as an uncompacted delta, so this is only worthwhile if more writes follow.
        """
        if self._initial is None or self.exists():
            return self.high_water_mark(column)
        observation = Observation()
        self.overwrite(
            self._unwritten().observe(observation, F.max(column).alias("mark"))
        )
        return observation.get["mark"] or 0

    def create(self) -> None:
        """Write the initial rows, or an empty table, unless the table exists."""
        if not self.exists():
            self._write(_WHOLE, self._unwritten(), batch=None)

    def overwrite(self, df: DataFrame, batch: str | None = None) -> None:
        self._write(_WHOLE, self._conform(df), batch)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        if self.key:
            raise ValueError(
                "a table with a key is changed with replace(), not append()"
            )
        live_versions = self._live_versions()
        df = self._conform(df)
        num_buckets = self._buckets_for(
            self._sizes(live_versions) if self._bucket_by else []
        )
        if self._can_add_to(live_versions, num_buckets):
            self._write(_APPENDED, df, batch, live_versions[0].buckets)
        else:
            combined_df = self._with_all_columns(live_versions).unionByName(
                df, allowMissingColumns=True
            )
            self._write(_WHOLE, combined_df, batch, num_buckets)

    def replace(
        self, df: DataFrame, cleared: DataFrame | None = None, batch: str | None = None
    ) -> None:
        """Delete the stored rows whose key occurs in ``df`` or ``cleared``, and insert ``df``.

        Only the delta is written, and ``read`` applies it (merge-on-read). The table is compacted
        once the deltas are as large as the base version, so write cost scales with batch size
        rather than table size.
        """
        self._require_key()
        df = self._conform(df)
        delta_df = df.withColumn("_present", lit(True))
        if cleared is not None:
            tombstones_df = cleared.select(*self.key, *named_exprs(_present="false"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        live_versions = self._live_versions()
        sizes = self._sizes(live_versions)
        num_buckets = self._buckets_for(sizes)
        if self._can_add_to(live_versions, num_buckets) and sum(sizes[1:]) < sizes[0]:
            self._write(_CHANGED, delta_df, batch, live_versions[0].buckets)
        else:
            unchanged_df = self._untouched(
                live_versions, delta_df.select(self.key).distinct()
            )
            self._write(
                _WHOLE,
                unchanged_df.unionByName(df, allowMissingColumns=True),
                batch,
                num_buckets,
            )

    def superseded_folders(self) -> list[str]:
        """List directories that no new reader needs. Deleting them is left to a retention job."""
        min_live_version = min((v.number for v in self._live_versions()), default=0)
        return [
            self._folder.child(v.folder)
            for v in self._attempts()
            if v.number < min_live_version
        ]

    def _attempts(self) -> list[_Version]:
        """List all versions, including failed writes, newest first."""
        name_matches = map(
            _FOLDER_NAME.fullmatch, sorted(self._folder.names(), reverse=True)
        )
        return [
            _Version(int(m[1]), m[2], int(m[3] or 1), m[4]) for m in name_matches if m
        ]

    def _is_complete(self, version: _Version) -> bool:
        return self._folder.holds(f"{version.folder}/_SUCCESS")

    def _live_versions(self) -> list[_Version]:
        """List the latest full version and all versions committed after it, oldest first."""
        live_versions = []
        for version in filter(self._is_complete, self._attempts()):
            live_versions.append(version)
            if version.kind == _WHOLE:
                break
        return live_versions[::-1]

    def _sizes(self, versions: list[_Version]) -> list[int]:
        return [self._folder.size_of(version.folder) for version in versions]

    def _buckets_for(self, sizes: list[int]) -> int:
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return max(sum(sizes) // bucket_bytes, 1) if self._bucket_by else 1

    def _can_add_to(self, live_versions: list[_Version], num_buckets: int) -> bool:
        return (
            0 < len(live_versions) < _MAX_LIVE_VERSIONS
            and num_buckets < _BUCKET_GROWTH * live_versions[0].buckets
        )

    def _bucket(self, num_buckets: int) -> Column:
        schema = self._schema or self.read().schema
        bucket_columns = (
            col(column).cast(schema[column].dataType) for column in self._bucket_by
        )
        return pmod(xxhash64(*bucket_columns), lit(num_buckets))

    def _subfolders(self, near: DataFrame | None, num_buckets: int) -> str:
        """Return a glob suffix for the buckets of ``near``, or an empty string to read them all."""
        if near is None or num_buckets == 1:
            return ""
        bucket_rows = (
            near.select(self._bucket(num_buckets))
            .distinct()
            .take(_MAX_NAMED_BUCKETS + 1)
        )
        # _SUCCESS holds no data, but ensures the glob matches when a version lacks these buckets.
        names = ["_SUCCESS", *(f"_bucket={bucket}" for (bucket,) in bucket_rows)]
        return (
            f"/{{{','.join(names)}}}" if len(bucket_rows) <= _MAX_NAMED_BUCKETS else ""
        )

    def _write(
        self, kind: str, df: DataFrame, batch: str | None, num_buckets: int = 1
    ) -> None:
        if batch and self.has_batch(batch):
            return
        version_number = max((v.number for v in self._attempts()), default=0) + 1
        if kind == _CHANGED:
            df = df.withColumn("_version", lit(version_number))
        if partition_column := self._partition_by:
            df = repartition_by_group_size(
                df, partition_column, self.key or df.columns, _TASK_BYTES
            )
        if num_buckets > 1:
            partition_column = "_bucket"
            df = df.withColumn(partition_column, self._bucket(num_buckets)).hint(
                "rebalance", partition_column
            )
        if partition_column:
            df = df.sortWithinPartitions(partition_column, *self.key or self._bucket_by)
        version = _Version(version_number, kind, num_buckets, batch and _escape(batch))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder.child(version.folder), partitionBy=partition_column)

    def _scan(
        self, versions: list[_Version], schema: StructType | None, bucket_glob: str = ""
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        paths = [
            self._folder.child(version.folder + bucket_glob) for version in versions
        ]
        if self._partition_by:
            union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
            return reduce(union_by_name, map(reader.parquet, paths)).select(
                schema.names if schema else "*"
            )
        return reader.parquet(*paths, recursiveFileLookup=True, mergeSchema=True)

    def _selected(
        self, near: DataFrame | None, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the current rows, applying ``key_filter`` to the scan of every version."""
        live_versions = self._live_versions()
        if not live_versions:
            return key_filter(self._unwritten())
        return self._current(
            live_versions,
            self._schema,
            key_filter,
            self._subfolders(near, live_versions[0].buckets),
        )

    def _current(
        self,
        live_versions: list[_Version],
        schema: StructType | None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        bucket_glob: str = "",
    ) -> DataFrame:
        """Merge deltas into the base rows, keeping only the latest version of each changed key."""
        base_df = key_filter(
            self._scan(
                [v for v in live_versions if v.kind != _CHANGED], schema, bucket_glob
            )
        )
        if not (delta_versions := [v for v in live_versions if v.kind == _CHANGED]):
            return base_df
        self._require_key()
        schema = (
            StructType(list(base_df.schema))
            .add("_present", "boolean")
            .add("_version", "integer")
        )
        deltas_df = key_filter(self._scan(delta_versions, schema, bucket_glob))
        latest_versions_df = deltas_df.groupBy(self.key).agg(
            *named_exprs(_newest="max(_version)")
        )
        upserts_df = deltas_df.filter("_present").drop("_present")
        combined_df = base_df.withColumn("_version", lit(0)).union(upserts_df)
        current_df = join_null_safe(
            combined_df, latest_versions_df, self.key, "left_anti", "_version < _newest"
        )
        return current_df.drop("_version")

    def _with_all_columns(self, live_versions: list[_Version]) -> DataFrame:
        """Read the table with its merged schema so that a rewrite preserves undeclared columns."""
        if not (
            non_empty_versions := list(
                compress(live_versions, self._sizes(live_versions))
            )
        ):
            return self.read()
        fields = {
            f.name: f
            for f in self._scan(non_empty_versions, None)
            .drop(*_METADATA_COLUMNS)
            .schema
        }
        fields |= {field.name: field for field in self._schema or []}
        return self._current(live_versions, StructType(list(fields.values())))

    def _untouched(
        self, live_versions: list[_Version], changed_keys_df: DataFrame
    ) -> DataFrame:
        """Return the rows a rewrite leaves unchanged. Most skip the shuffle unless deltas exist."""
        existing_df = self._with_all_columns(live_versions)
        if any(version.kind == _CHANGED for version in live_versions):
            return join_null_safe(existing_df, changed_keys_df, self.key, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(
            existing_df, changed_keys_df, self.key
        )
        return unmatched_df.union(
            join_null_safe(candidates_df, changed_keys_df, self.key, "left_anti")
        )

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"{self._folder.path} is changed by key and must be opened with it"
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast to their types; a missing column is an error."""
        return (
            df.select(self.columns).to(self._schema.toNullable())
            if self._schema
            else df
        )

    def _unwritten(self) -> DataFrame:
        if self._initial is None and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        # The optimizer treats a false filter as an empty relation and eliminates joins against it.
        empty_df = self.spark.range(0).filter("false").select()
        df = empty_df if self._initial is None else self._initial
        missing_fields = [
            field for field in self._schema or [] if field.name not in df.columns
        ]
        null_columns = named_exprs(
            **{
                f.name: f"CAST(NULL AS {f.dataType.simpleString()})"
                for f in missing_fields
            }
        )
        return self._conform(df.select("*", *null_columns))


class Warehouse:
    """A directory of tables. ``initial`` maps table names to their initial rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._initial = dict(initial or {})

    @property
    def database(self) -> str:
        """The catalog database for this warehouse's views, named after the root directory."""
        return re.sub("[^a-z0-9]", "_", self.root.rpartition("/")[2].lower())

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> Table:
        path = f"{self.root}/{name}"
        initial = self._initial.get(name)
        return Table(self.spark, path, schema, key, initial, bucket_by, partition_by)

    def raw(self, schema: TableSchema) -> Table:
        """Return a raw-layer table with its declared columns and key."""
        return self.table(schema.name, schema.ddl, schema.key)


def _max_value(df: DataFrame, column: str) -> int | None:
    max_row = df.select(column).orderBy(desc(column)).first()
    return None if max_row is None else max_row[0]


def _escape(batch: str) -> str:
    return quote(batch, safe="")
