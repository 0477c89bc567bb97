"""Readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchlytics.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS
from matchlytics.sources.storage import find_missing_columns


def read_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read a Parquet file or directory using the input table's predefined schema.

    Raise ValueError if required columns are missing, since Spark would silently read them as null.
    """
    # A captured feed log has one subdirectory per batch.
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        location, recursiveFileLookup=table == "feed_lines"
    )
    if missing_columns := find_missing_columns(df, REQUIRED_COLUMNS[table]):
        raise ValueError(
            f"{location} is no {table} table: it lacks {', '.join(missing_columns)}"
        )
    return df


@dataclass(frozen=True)
class Tables:
    """The input tables in a data directory, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the named table."""
        return read_table(self.spark, table, self.location(table))

    @property
    def events(self) -> DataFrame:
        """The event archive, including every received version of each event."""
        return self.read("match_events")

    @property
    def records(self) -> DataFrame:
        """The match archive, including every received record for each match."""
        return self.read("match_records")

    @property
    def players(self) -> DataFrame:
        """The player registry, which may contain duplicate rows."""
        return self.read("players")

    @property
    def feed(self) -> DataFrame:
        """The captured feed, one row per line."""
        return self.read("feed_lines")
