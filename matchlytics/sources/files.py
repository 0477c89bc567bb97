"""Readers for raw inputs: archive files, player register CSV files and plain text lines."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.sources.schemas import PLAYER_FIELDS, wire_schema
from matchlytics.sources.tables import read_table


def read_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Read archive files as one row per file, with its name, record kind and full text.

    ``location`` is a ``.parquet`` table of such rows, or a directory or glob of JSON files whose names
    begin with ``events`` or ``matches``. JSON files are identified by full path and may be up to 2 GB each.
    """
    if _is_parquet_path(location):
        return read_table(spark, "archive_files", location)
    files = spark.read.format("binaryFile").load(location)
    non_empty_files = files.selectExpr(
        _normalize_uri_sql("_metadata.file_path"), "string(content) AS file_text"
    )
    # The scan skips zero-byte files, but inputFiles() still lists them.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    empty_files = uris.selectExpr(_normalize_uri_sql("uri"), "'' AS file_text").join(
        non_empty_files, "file_name", "left_anti"
    )
    record_kind_sql = "regexp_extract(substring_index(file_name, '/', -1), '^[a-z]*', 0) AS record_kind"
    return non_empty_files.union(empty_files).selectExpr(
        "file_name", record_kind_sql, "file_text"
    )


def read_register_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered player register lines from a ``.parquet`` table or from the raw CSV files."""
    if _is_parquet_path(location):
        return read_table(spark, "player_csv_lines", location)
    lines = number_lines(with_file_position(spark.read.text(location)))
    return lines.selectExpr("line_no", "origin AS file_name", "value AS line_text")


def read_players(spark: SparkSession, location: str) -> DataFrame:
    """Read player register CSV files with a header and the fixed nine-column schema. Assumes clean input."""
    players = spark.read.csv(
        location, wire_schema(PLAYER_FIELDS), header=True, escape='"'
    )
    return players.toDF(*(field.column for field in PLAYER_FIELDS))


def with_file_position(lines: DataFrame) -> DataFrame:
    """Add each line's file path (``origin``), file modification time (``written_at``) and split byte offset."""
    return lines.selectExpr(
        "*",
        "_metadata.file_path AS origin",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_block_start AS split_start",
    )


def number_lines(lines: DataFrame, first: int = 1) -> DataFrame:
    """Add ``line_no``, ordered by origin and then by position within it. The input must still be in scan order.

    Lines are numbered within each split. Only the per-split counts pass through a single task.
    """
    split_keys = ["origin", "split_start"]
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = lines.groupBy(*split_keys).count()
    offsets = counts.select(
        *split_keys,
        F.coalesce(F.sum("count").over(preceding_splits), F.lit(0)).alias(
            "lines_before"
        ),
    )
    index_in_split = (
        F.row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")) - 1
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .join(offsets, split_keys)
        .withColumn("line_no", F.col("lines_before") + index_in_split + first)
        .drop("read_order", "lines_before")
    )


def _normalize_uri_sql(uri_column: str) -> str:
    """Return SQL that normalises a file URI, since an empty host can appear as either ``:///`` or ``:/``."""
    return f"replace({uri_column}, ':///', ':/') AS file_name"


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
