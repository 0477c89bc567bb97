"""Plain Parquet output tables that remain consistent across job restarts.

Every write commits one numbered directory with an atomic rename. A replayed micro-batch is a no-op
because its directory already exists, and partial writes are never visible. Existing files are not
modified or deleted.
"""

import bisect
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.sources import storage
from matchlytics.sources.lookups import KeyLookup, join_on_keys

# Every eighth version of a keyed table compacts the previous seven, every 64th the previous 63,
# and so on. The number of directories to read thus grows logarithmically with the number of batches.
COMPACTION_FACTOR = 8


class VersionedFolder:
    """A directory in which each write creates a numbered version subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def new_version(self) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging path and commits it as the next version on success."""
        return storage.staged(self.spark, self.folder(self.last_version() + 1))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return storage.exists(self.spark, self.folder(1))

    def last_version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return last_version(
            lambda version: storage.exists(self.spark, self.folder(version))
        )

    def current_folder(self) -> str:
        """Return the directory of the latest version."""
        return self.folder(self.last_version())

    def folder(self, version: int) -> str:
        """Return the directory of the given version. Versions start at 1."""
        return get_version_path(self.path, version)


class SnapshotTable(VersionedFolder):
    """A batch output table for which each run publishes a full snapshot."""

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with a new snapshot and return the rows as stored."""
        # Rebalancing coalesces small partitions into one file each and splits large ones.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        with self.new_version() as staging_dir:
            output_df.write.parquet(staging_dir, partitionBy=list(partition_by))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.current_folder())
            .select(*df.columns)
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.spark.read.parquet(self.current_folder())


class RunTables(VersionedFolder):
    """A group of tables that each batch run appends to in a single atomic commit."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        super().__init__(spark, path)
        self.schemas = schemas

    def add_run(self, **tables: DataFrame) -> None:
        """Atomically append rows to every table."""
        with self.new_version() as staging_dir:
            for table, schema in self.schemas.items():
                tables[table].select(
                    *create_empty_df(self.spark, schema).columns
                ).write.parquet(f"{staging_dir}/{table}")

    def location(self, table: str) -> str:
        """Return a glob that any Parquet reader can use to load a table across all runs."""
        return f"{self.path}/v*/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table's rows from all runs."""
        if not self.exists():
            return create_empty_df(self.spark, self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(self.location(table))


class AppendTable:
    """An append-only table partitioned by micro-batch. Any Parquet reader or file stream can read it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = create_empty_df(spark, schema).columns

    def append(self, df: DataFrame, batch_id: int, has_rows: bool = False) -> None:
        """Append a micro-batch, unless it is empty or already committed.

        Set ``has_rows`` to skip the emptiness check when the batch is known to be non-empty.
        """
        if not storage.exists(self.spark, self._folder(batch_id)) and (
            has_rows or not df.isEmpty()
        ):
            with storage.staged(self.spark, self._folder(batch_id)) as staging_dir:
                df.select(*self.columns).write.parquet(staging_dir)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all rows, or only those of the given micro-batch."""
        location = self.path if batch_id is None else self._folder(batch_id)
        if not storage.exists(self.spark, location):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(location).drop("micro_batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/micro_batch={batch_id}"


class KeyedTable:
    """A merge-on-read table in which each micro-batch upserts rows by key.

    A batch writes only its own changes, and reads return the latest rows for each key. Version 0
    holds the optional seed rows and version ``n + 1`` the changes of batch ``n``, so every batch
    must call :meth:`upsert` or :meth:`skip`.

    The first key column must be a non-null integer ID or string. The large versions (seed and compacted)
    are range-partitioned on it and index each file's min and max, so a lookup opens only the files it needs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = create_empty_df(spark, schema).columns
        self._file_ranges = lru_cache(maxsize=64)(self._read_file_ranges)

    def seed(self, df: DataFrame, in_ranges: bool = False) -> None:
        """Write the seed rows if not yet committed. ``in_ranges`` skips the shuffle for range-partitioned input."""
        self._commit(self._stamped(df, 0), 0, in_ranges)

    def is_seeded(self) -> bool:
        """Return whether seed rows have been committed."""
        return storage.exists(self.spark, self._folder(0))

    def upsert(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | Column | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same keys, unless the batch is already committed.

        Stored rows for the keys in ``cleared`` are deleted, even if no new row replaces them.
        ``cleared`` may instead be a condition: rows of ``df`` that match it are written as tombstones.
        """
        version = batch_id + 1
        df = self._stamped(df, version)
        if cleared is not None:
            df = self._with_markers(df, cleared, version)
        versions_to_compact = [
            v
            for v in _get_covering_versions(version - 1)
            if v > version - _version_span(version)
        ]
        self._commit(
            (
                self._newest(self._load(versions_to_compact).unionByName(df))
                if versions_to_compact
                else df
            ),
            version,
        )

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's counts to the stored totals. Every non-key column must be a count."""
        sums = (
            F.sum(column).alias(column)
            for column in self.columns
            if column not in self.keys
        )
        combined_df = counts.select(*self.columns).union(
            self.read(batch_id, matching=counts.select(*self.keys))
        )
        self.upsert(combined_df.groupBy(*self.keys).agg(*sums), batch_id)

    def skip(self, batch_id: int) -> None:
        """Commit a micro-batch with no changes. No Spark job runs unless compaction is due."""
        if (batch_id + 1) % COMPACTION_FACTOR:
            storage.make_folder(self.spark, self._folder(batch_id + 1))
        else:
            self.upsert(create_empty_df(self.spark, self.schema), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a micro-batch."""
        return self._visible(
            self._load([batch_id + 1]).filter(f"version = {batch_id + 1}")
        )

    def read(
        self,
        before_batch: int | None = None,
        matching: DataFrame | KeyLookup | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of the given micro-batch.

        ``matching`` filters the result by the values of one or more leading key columns.
        """
        versions = self._versions(
            self._last_version() if before_batch is None else before_batch
        )
        if not versions:
            return create_empty_df(self.spark, self.schema)
        if matching is not None:
            return self._look_up(
                versions,
                matching if isinstance(matching, KeyLookup) else KeyLookup(matching),
            )
        *delta_versions, base_version = versions
        df = self._load([base_version])
        if delta_versions:
            # The base version is the largest, and only needs filtering, not deduplication.
            changes = self._load(delta_versions)
            df = join_on_keys(df, changes.select(*self.keys), "left_anti")
            df = df.unionByName(
                self._newest(changes) if len(delta_versions) > 1 else changes
            )
        return self._visible(df)

    def superseded_folders(self) -> list[str]:
        """List directories whose files can be expired, as neither readers nor a replay of the last batch need them."""
        latest_version = self._last_version()
        live_versions = {
            *_get_covering_versions(latest_version),
            *_get_covering_versions(latest_version - 1),
        }
        return [
            self._folder(version)
            for version in range(1, latest_version)
            if version not in live_versions
        ]

    def _look_up(self, versions: Sequence[int], lookup: KeyLookup) -> DataFrame:
        paths = []
        for version in versions:
            version_dir = self._folder(version)
            file_ranges = (
                None if version % COMPACTION_FACTOR else self._file_ranges(version_dir)
            )
            if file_ranges is None:
                paths.append(version_dir)
            else:
                paths += [
                    f"{version_dir}/{name}"
                    for name, low, high in file_ranges
                    if lookup.may_lie_in(low, high)
                ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        matched_df = lookup.select_from(self._scan(paths))
        return self._visible(
            self._newest(matched_df) if len(versions) > 1 else matched_df
        )

    def _last_version(self) -> int:
        return last_version(
            lambda version: storage.exists(self.spark, self._folder(version))
        )

    def _versions(self, max_version: int) -> list[int]:
        return _get_covering_versions(max_version) + ([0] if self.is_seeded() else [])

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            *self.columns, f"{version}L AS version", "false AS is_marker"
        )

    def _with_markers(
        self, df: DataFrame, cleared: DataFrame | Column, version: int
    ) -> DataFrame:
        if isinstance(cleared, Column):
            return df.withColumn("is_marker", cleared.eqNullSafe(True))
        tombstones = cleared.selectExpr(
            *self.keys, f"{version}L AS version", "true AS is_marker"
        ).distinct()
        return df.unionByName(tombstones, allowMissingColumns=True)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("is_marker IS NOT TRUE").selectExpr(*self.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _commit(self, df: DataFrame, version: int, in_ranges: bool = False) -> None:
        if not storage.exists(self.spark, self._folder(version)):
            with storage.staged(self.spark, self._folder(version)) as staging_dir:
                self._save(
                    df,
                    staging_dir,
                    by_range=version % COMPACTION_FACTOR == 0,
                    in_ranges=in_ranges,
                )

    def _save(
        self, df: DataFrame, output_dir: str, by_range: bool, in_ranges: bool
    ) -> None:
        output_df = (
            df.repartitionByRange(*self.keys) if by_range and not in_ranges else df
        )
        output_df.sortWithinPartitions(*self.keys).write.parquet(output_dir)
        if by_range:
            self._write_file_ranges(output_dir)

    def _write_file_ranges(self, output_dir: str) -> None:
        """Write the per-file min/max key index, scanning the data only if footer statistics are unavailable."""
        df, key = self._scan([output_dir]), self.keys[0]
        ranges = storage.read_footer_ranges(df, key)
        if ranges is None:
            ranges = df.groupBy("_metadata.file_name").agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            )
        ranges.write.parquet(f"{output_dir}/_index/ranges")

    def _read_file_ranges(self, version_dir: str) -> list[Row] | None:
        """Collect the min/max key index, if any. At one row per file, it costs the driver no more than a listing."""
        index_path = f"{version_dir}/_index/ranges"
        return (
            self.spark.read.parquet(index_path).collect()
            if storage.exists(self.spark, index_path)
            else None
        )

    def _load(self, versions: Sequence[int]) -> DataFrame:
        return self._scan([self._folder(version) for version in versions])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, version BIGINT, is_marker BOOLEAN"
        ).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def get_version_path(path: str, version: int) -> str:
    """Return the path of a version within a :class:`VersionedFolder`."""
    return f"{path}/v{version:06d}"


def last_version(version_exists: Callable[[int], bool]) -> int:
    """Return the highest version, or 0. Versions are contiguous, so a binary search avoids listing them all."""
    upper_bound = 1
    while version_exists(upper_bound):
        upper_bound *= 2
    return bisect.bisect_left(
        range(1, upper_bound), True, key=lambda version: not version_exists(version)
    )


def _version_span(version: int) -> int:
    """Return how many versions, up to and including this one, its directory covers."""
    span = 1
    while version % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return span


def _get_covering_versions(max_version: int) -> list[int]:
    """Return the versions whose directories together cover 1 to ``max_version``, newest first."""
    versions = []
    while max_version > 0:
        versions.append(max_version)
        max_version -= _version_span(max_version)
    return versions
