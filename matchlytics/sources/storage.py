"""Storage helpers for the cluster's shared file system. None of them deletes or overwrites files."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from matchlytics.sources.schemas import BIGINT

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_root:
        file_system, path = _resolve_hadoop_path(spark, checkpoint_root)
        if not (sc.getCheckpointDir() or "").startswith(
            f"{file_system.makeQualified(path)}/"
        ):
            sc.setCheckpointDir(checkpoint_root)
    elif sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlytics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, giving Spark accurate size statistics for join planning.

    Use this instead of :func:`materialize` for iterative self-joins. A checkpoint retains the size
    estimate, whose number of digits multiplies with each iteration until query planning stalls.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so it resolves identically in every process."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path, for use in Python workers."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the columns missing from the first file of a Parquet scan, reading its footer without a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    schema = footer.getFileMetaData().getSchema()
    return sorted(column for column in columns if not schema.containsField(column))


def read_footer_ranges(df: DataFrame, column: str) -> DataFrame | None:
    """Read an ID column's min (``low``) and max (``high``) per ``file_name`` from Parquet footer statistics.

    Return None if the column is not BIGINT or any row group lacks min/max statistics for it.
    """
    if df.schema[column].dataType != BIGINT:
        return None
    spark, ranges = df.sparkSession, []
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    read_footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for file in df.inputFiles():
        column_stats = [
            next(
                c
                for c in _iter_java_list(group.getColumns())
                if c.getPath().toDotString() == column
            ).getStatistics()
            for group in _iter_java_list(
                read_footer(hadoop_conf, hadoop_path(java_uri(file))).getBlocks()
            )
        ]
        if not all(stats.hasNonNullValue() for stats in column_stats):
            return None
        if column_stats:
            low = min(stats.getMin() for stats in column_stats)
            high = max(stats.getMax() for stats in column_stats)
            ranges.append(
                {"file_name": file.rpartition("/")[2], "low": low, "high": high}
            )
    schema = pa.schema(
        {"file_name": pa.string(), "low": pa.int64(), "high": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(ranges, schema)).coalesce(1)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the ``with`` block succeeds.

    Readers never see partial output. Like Spark's streaming checkpoints, this requires
    a file system with atomic renames.
    """
    staging = f"{target.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
    yield staging
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"another writer has committed {target}")
    if not file_system.rename(_resolve_hadoop_path(spark, staging)[1], target_path):
        raise OSError(f"could not rename {staging} to {target}")


def _iter_java_list(java_list) -> Iterator:
    """Iterate over a Java list by index, avoiding the end-of-iteration exception that PySpark is slow to convert."""
    return map(java_list.get, range(java_list.size()))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
