"""Archive jobs: load files, compact events and rebuild the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.strict_json import allow_duplicate_keys
from matchlytics.operators import archives
from matchlytics.operators.replay import interleave_feed, plan_feed
from matchlytics.operators.sequences import get_max_group_rows
from matchlytics.operators.versions import compact_events
from matchlytics.sources.files import read_archive_files
from matchlytics.sources.outputs import RunTables, SnapshotTable, VersionedFolder
from matchlytics.sources.schemas import EVENT_FIELDS, MATCH_FIELDS, columns_ddl
from matchlytics.sources.storage import cached, stored
from matchlytics.sources.tables import read_table

_LINEAGE_SCHEMA = "seq BIGINT, archive_file STRING, element_pos INT"

# Sanitised suffix of the archive file name plus a hash of the full name: short, unique and path-safe.
_FEED_FOLDER = "concat(regexp_replace(right(archive_file, 40), '[^A-Za-z0-9]', '-'), '-', sha1(archive_file))"


class LoadedArchive(RunTables):
    """Tables written under ``output`` by all runs of :func:`load_archive`.

    ``location("events")`` and ``location("matches")`` can be passed to any job that reads the archives.
    """

    def __init__(self, spark: SparkSession, output: str):
        schemas = {
            "events": f"{_LINEAGE_SCHEMA}, {columns_ddl(EVENT_FIELDS)}",
            "matches": f"{_LINEAGE_SCHEMA}, {columns_ddl(MATCH_FIELDS)}",
            "files": "file_name STRING, problem STRING, elements INT, first_seq BIGINT",
        }
        super().__init__(spark, f"{output}/loads", schemas)

    def events(self) -> DataFrame:
        """Return the typed events with their sequence number, source file and array index."""
        return self.read("events")

    def matches(self) -> DataFrame:
        """Return the typed match records with their sequence number, source file and array index."""
        return self.read("matches")

    def loaded_files(self) -> DataFrame:
        """Return the names of the successfully loaded files."""
        return self.read("files").filter("problem IS NULL").select("file_name")

    def quarantine(self) -> DataFrame:
        """Return the files that have not yet loaded successfully, with their failure reasons."""
        load_attempts = self.read("files").select("file_name", "problem")
        return load_attempts.join(
            self.loaded_files(), "file_name", "left_anti"
        ).distinct()

    def last_seq(self) -> int:
        """Return the highest sequence number assigned so far, or 0 if there is none."""
        return self.read("files").agg(F.sum("elements")).first()[0] or 0


def load_archive(spark: SparkSession, archive: str, output: str) -> LoadedArchive:
    """Load JSON archive files into typed tables, skipping files already loaded and retrying quarantined ones.

    Files are read once and split into elements, which are decoded in parallel. Each element gets a stable
    ``seq``, ordered by run, file name and position. A run's events, matches and file manifest are
    committed atomically, so a file is never partially loaded.
    """
    allow_duplicate_keys(spark)
    tables = LoadedArchive(spark, output)
    pending_files = read_archive_files(spark, archive).join(
        tables.loaded_files(), "file_name", "left_anti"
    )
    pieces = stored(archives.split_files(pending_files))
    manifest = stored(archives.build_file_manifest(pieces, tables.last_seq() + 1))
    events = archives.parse_archived_events(pieces, manifest)
    matches = archives.parse_archived_matches(pieces, manifest)
    tables.add_run(events=events, matches=matches, files=manifest)
    return tables


def compact_archive(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write the latest version of each event to a new event table."""
    return SnapshotTable(spark, f"{output}/events").publish(
        compact_events(read_table(spark, "match_events", events))
    )


def build_feed(
    spark: SparkSession,
    events: str,
    records: str,
    output: str,
    compression: str = "none",
    bundled: bool = False,
) -> DataFrame:
    """Write the archives as feed text, split into parts per archive file, and return the numbered lines.

    Each version of ``output/feed`` contains the ``text`` files, the same ``lines`` as a table, and a
    ``manifest`` mapping text directories to archive files. Parts are named by their first line number,
    so concatenating them in name order gives the complete file.

    Uncompressed text is many times larger than the archives. With ``compression="gzip"``, each part is a
    ``.txt.gz`` file of the same lines, which batch and streaming text readers decompress transparently.

    Many small archive files produce equally many small parts. With ``bundled``, parts are combined into files
    in a shared directory, sorted by archive file and first line, and the manifest has one row per part.
    """
    sources = read_table(spark, "match_events", events), read_table(
        spark, "match_records", records
    )
    plan = plan_feed(*sources)
    lines = interleave_feed(*sources, plan)
    if bundled:
        partition_cols = {"folder": F.lpad(F.spark_partition_id(), 9, "0")}
        keys = ["archive_file", "first_line"]
    else:
        partition_cols = {
            "folder": F.expr(_FEED_FOLDER),
            "part": F.lpad("first_line", 15, "0"),
        }
        keys = ["archive_file"]
    feed_versions = VersionedFolder(spark, f"{output}/feed")
    result = lines.drop("first_line")
    with cached(lines) as cached_lines, feed_versions.new_version() as version_path:
        sorted_lines = cached_lines.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, "archive_file", "line_pos"
        )
        writer = sorted_lines.select(*partition_cols, "line_text").write.partitionBy(
            *partition_cols
        )
        if bundled:
            writer = writer.option("maxRecordsPerFile", get_max_group_rows(spark))
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            f"{version_path}/text", compression=compression
        )
        cached_lines.drop("first_line").write.parquet(
            f"{version_path}/lines", compression="zstd"
        )
        # The plan has each file's line count, but not the partition that each part was bundled into.
        line_counts = (
            cached_lines.withColumn("lines", F.lit(1)) if bundled else plan.ranges
        )
        manifest = line_counts.groupBy(
            *keys, partition_cols["folder"].alias("folder")
        ).agg(F.expr("sum(lines) AS lines"))
        manifest.select(*keys, "lines", "folder").write.parquet(
            f"{version_path}/manifest"
        )
    return spark.read.schema(result.schema).parquet(
        f"{feed_versions.current_folder()}/lines"
    )
