"""Rosters as headerless CSV files: player ID, legacy (as-written) weight, team ID, goals and roster position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlytics.sources import storage
from matchlytics.sources.outputs import KeyedTable

ROSTER_SCHEMA = (
    "player_id BIGINT, contri DOUBLE, team_id STRING, goals STRING, roster_pos INT"
)
ROSTER_COLUMNS = tuple(field.split()[0] for field in ROSTER_SCHEMA.split(","))

# Strings must round-trip unchanged, including whitespace, quotes and line breaks.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_rosters(rosters: DataFrame, output_dir: str) -> None:
    """Write one file per match to a new directory, partitioned as ``match_id=<id>``."""
    # Write cost is dominated by file count rather than file size, so use every core.
    num_partitions = rosters.sparkSession.sparkContext.defaultParallelism
    partitioned_df = rosters.select("match_id", *ROSTER_COLUMNS).repartition(
        num_partitions, "match_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("match_id", "roster_pos")
    sorted_df.write.options(**_CSV_OPTIONS).partitionBy("match_id").csv(output_dir)


def write_roster_bundle(
    rosters: DataFrame, output_dir: str, keys: Sequence[str]
) -> None:
    """Write multiple rosters per file, with ``keys`` as trailing columns that identify each roster."""
    rosters.select(*ROSTER_COLUMNS, *keys).write.options(**_CSV_OPTIONS).csv(output_dir)


def read_rosters(
    spark: SparkSession, input_dir: str, key_schema: str = "match_id BIGINT"
) -> DataFrame:
    """Read roster files by column position, taking ``key_schema`` columns from partition paths or trailing fields.

    For a :class:`RosterTable` directory, only each match's current entries are returned. Legacy files
    end each line with a comma instead of a position, which is read as position 0.
    """
    table = RosterTable(spark, input_dir)
    return (
        table.read() if table.exists() else _read_files(spark, [input_dir], key_schema)
    )


def _read_files(
    spark: SparkSession, paths: Sequence[str], key_schema: str, **options: str
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, **options, multiLine=True)
    # The CSV reader parses empty strings as null, but a team key is never null.
    return reader.csv(list(paths), f"{ROSTER_SCHEMA}, {key_schema}").fillna(
        {"roster_pos": 0, "team_id": ""}
    )


class RosterTable(KeyedTable):
    """A keyed table of each match's current roster file. Tombstones for emptied rosters are stored alongside."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"match_id BIGINT, {ROSTER_SCHEMA}", ["match_id"])

    def exists(self) -> bool:
        """Return whether any micro-batch has written to the table."""
        return storage.exists(self.spark, self._folder(1))

    def _save(
        self, df: DataFrame, output_dir: str, by_range: bool, in_ranges: bool
    ) -> None:
        write_rosters(df.filter("NOT is_marker"), output_dir)
        df.filter("is_marker").write.parquet(f"{output_dir}/_cleared/matches")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        entries = _read_files(
            self.spark, paths, "version BIGINT, match_id BIGINT", basePath=self.path
        )
        entries = entries.selectExpr("*", "false AS is_marker")
        tombstone_dirs = [
            subdir
            for path in paths
            if storage.exists(self.spark, subdir := f"{path}/_cleared/matches")
        ]
        return (
            entries.unionByName(super()._scan(tombstone_dirs))
            if tombstone_dirs
            else entries
        )

    def _folder(self, version: int) -> str:
        """Return a Hive-style partition path for the version, since the CSV files have no version column."""
        return f"{self.path}/version={version}"
