"""Streaming sources of feed lines."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from matchlytics.sources import storage
from matchlytics.sources.files import with_file_position
from matchlytics.sources.outputs import last_version, get_version_path
from matchlytics.sources.schemas import TABLE_SCHEMAS
from matchlytics.sources.storage import resolve_arrow_path

# Default address of the provider's feed.
DEFAULT_HOST = "localhost"
DEFAULT_PORT = 6100


class RawLineStream(NamedTuple):
    """A stream of unnumbered lines, with a flag for whether its source can replay a micro-batch."""

    rows: DataFrame
    replayable: bool


def stream_feed_log(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream any feed log: a Parquet file or growing directory of numbered lines with their arrival times.

    Every trigger lists the whole directory. Prefer :func:`stream_captured_log` for an unbounded log.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["feed_lines"]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, location):
        # The file source accepts directories and globs, but not a plain file path.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(location)


def create_captured_log(spark: SparkSession, location: str) -> None:
    """Mark a directory as a captured feed log, which grows only by appending numbered versions."""
    storage.make_folder(spark, f"{location}/_captured")


def is_captured_log(spark: SparkSession, location: str) -> bool:
    """Return whether the location was initialised by :func:`create_captured_log`."""
    return storage.exists(spark, f"{location}/_captured")


def stream_captured_log(spark: SparkSession, location: str) -> DataFrame:
    """Stream a captured log using version numbers as offsets, so each trigger lists only new directories."""
    spark.dataSource.register(_CapturedLogDataSource)
    return (
        spark.readStream.format(_CapturedLogDataSource.name())
        .option("uri", storage.qualify_uri(spark, location))
        .load()
    )


class _CapturedLogReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self.file_system, self.root = resolve_arrow_path(uri)

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        def version_exists(version: int) -> bool:
            return (
                self.file_system.get_file_info(
                    get_version_path(self.root, version)
                ).type
                == FileType.Directory
            )

        return {"version": last_version(version_exists)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        version_dirs = (
            get_version_path(self.root, version + 1)
            for version in range(start["version"], end["version"])
        )
        files = (
            file
            for path in version_dirs
            for file in self.file_system.get_file_info(FileSelector(path))
        )
        return [
            InputPartition([file.path]) for file in files if file.extension == "parquet"
        ] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            with pq.ParquetFile(path, filesystem=self.file_system) as file:
                yield from file.iter_batches(
                    batch_size=8192, columns=TABLE_SCHEMAS["feed_lines"].names
                )


class _CapturedLogDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "captured_feed_log"

    def schema(self) -> StructType:
        return TABLE_SCHEMAS["feed_lines"]

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CapturedLogReader(self.options["uri"])


def stream_socket(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> RawLineStream:
    """Stream raw lines from a TCP socket, with their arrival times.

    A single partition preserves line order. The socket source is not replayable, so its lines
    should be captured into a feed log and scored from there.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    lines = spark.readStream.format("socket").options(**options).load()
    address = F.lit(f"{host}:{port}")
    source_columns = {
        "feed_name": address,
        "origin": address,
        "split_start": F.lit(0).cast("BIGINT"),
    }
    return RawLineStream(lines.withColumns(source_columns), replayable=False)


def stream_text_files(spark: SparkSession, input_dir: str) -> RawLineStream:
    """Stream raw lines from text files added to a directory or its subdirectories.

    The arrival time is the file's modification time, and the feed name is its parent directory's name.
    """
    lines = with_file_position(
        spark.readStream.text(input_dir, recursiveFileLookup=True)
    ).selectExpr(
        "value",
        "written_at AS timestamp",
        "element_at(split(origin, '/'), -2) AS feed_name",
        "origin",
        "split_start",
    )
    return RawLineStream(lines, replayable=True)
