"""Compute document lengths in flat token files: raw ids delimited by an end-of-document id, with no index."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.sources.storage import resolve_arrow_path, stored

BLOCK_TOKENS = 1 << 21


def count_tokens(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: int,
    dtype: np.typing.DTypeLike = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document with ``path``, ``number``, ``start``, ``n_tokens`` and ``terminated``.

    ``paths`` are files, directories or glob patterns, and ``number`` is the document's zero-based index
    in its file. Tasks scan file blocks for the separator, so a large file is read in parallel. A prefix
    scan over per-block summaries then gives each block the number of preceding documents and the start
    offset of the document that continues into it.

    Counts exclude the separator, so two consecutive separators produce an empty document. Tokens after
    a file's last separator form a document that is not ``terminated``, and trailing bytes shorter than
    one id are ignored. Empty files and directories have no documents, and a file listed twice counts once.
    """
    dtype = np.dtype(dtype)
    if not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is not an id of type {dtype}")

    def find_separators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                ids = _read_ids(block["path"], block["first"], block["stop"], dtype)
                ends = block["first"] + np.flatnonzero(ids == separator)
                yield batch.slice(index, 1).append_column(
                    "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
                )

    blocks = _plan_blocks(spark, paths, dtype.itemsize, block_tokens).repartition(
        get_shuffle_partitions(spark), "path", "first"
    )
    scanned = blocks.mapInArrow(
        find_separators, f"{blocks.schema.toNullable().toDDL()}, ends ARRAY<BIGINT>"
    )
    # Treat end of file as a document boundary when there is no trailing separator.
    is_unterminated = "stop = file_tokens AND NOT try_element_at(ends, -1) <=> stop - 1"
    scanned = scanned.withColumn(
        "ends", F.expr(f"IF({is_unterminated}, array_append(ends, stop), ends)")
    )
    return _merge_block_boundaries(
        stored(
            scanned.selectExpr(
                "*", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
            )
        )
    )


def _read_ids(uri: str, start: int, stop: int, dtype: np.dtype) -> np.ndarray:
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_file(path) as file:
        return np.frombuffer(
            file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize), dtype
        )


def _plan_blocks(
    spark: SparkSession, paths: str | Sequence[str], token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split the files into token ranges using only file metadata."""
    files = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    files = files.selectExpr(
        "_metadata.file_path AS path", f"length DIV {token_bytes} AS file_tokens"
    )
    return (
        files.filter("file_tokens > 0")
        .distinct()
        .withColumn(
            "first", F.expr(f"explode(sequence(0, file_tokens - 1, {block_tokens}))")
        )
        .withColumn("stop", F.expr(f"least(first + {block_tokens}, file_tokens)"))
    )


def _merge_block_boundaries(scanned: DataFrame) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "earlier_documents"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "earlier_end"
        ),
    )
    return (
        scanned.join(block_offsets, ["path", "first"])
        .selectExpr("*", "posexplode(ends) AS (place, end)")
        .withColumn("start", F.expr("coalesce(get(ends, place - 1), earlier_end) + 1"))
        .selectExpr(
            "path",
            "earlier_documents + place AS number",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )
