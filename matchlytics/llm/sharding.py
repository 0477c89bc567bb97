"""Stratified sharding: shuffled shards that each preserve the source distribution of the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.corpus import deduplicate_by_id, nest_input_columns
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.sources.storage import stored

ROWS_PER_SLICE = 250_000


def assign_shards(
    docs: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Each source's rows are randomly ordered and spaced evenly over [0, 1). That range is then split
    into shards whose row counts differ by at most one, so every shard and every contiguous range of
    slots is stratified by source. The result depends only on ids, sources and the seed, with ties
    broken by id.

    Null sources form their own stratum, and text is not used for assignment. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns pass through unless an output column
    overwrites them. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_id(
        docs, content="text" if "text" in docs.columns else source_col
    )
    n_rows = max(docs.count(), 1)
    n_slices = max(
        8 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_rows / ROWS_PER_SLICE),
    )

    randomized = docs.select(
        "doc_id",
        F.to_json(F.array(source_col)).alias("stratum"),
        _seeded_uniform(seed, F.col("doc_id")).alias("point"),
    )
    # A random offset per stratum prevents many small sources from colliding on the same fractional ranks.
    fractional_rank = (F.col("rank") + _seeded_uniform(seed, F.col("stratum"))) / F.col(
        "peers"
    )
    stratified = stored(
        _with_group_rank(randomized, ["stratum"], n_slices).select(
            "doc_id", fractional_rank.alias("point")
        )
    )
    assignments = (
        _with_group_rank(stratified, [], n_slices)
        .withColumn("shard", F.expr(f"rank * {n_shards} DIV {n_rows}"))
        .selectExpr(
            "doc_id",
            "int(shard) AS shard",
            f"rank - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards} AS slot",
        )
    )
    return (
        nest_input_columns(docs, "shard", "slot")
        .join(assignments, "doc_id")
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _seeded_uniform(seed: int, key: Column) -> Column:
    """Hash the seed and key to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key.cast("string")), 11
    ) / float(1 << 53)


def _with_group_rank(
    df: DataFrame, group_cols: Sequence[str], n_slices: int
) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``point`` within its group, and the group size as ``peers``.

    ``point`` is uniformly distributed, so bucketing it by range splits a group of any size into small
    slices. Rows are numbered within each slice, and the group-wide window only sums the slice counts.
    """
    slice_keys = [*group_cols, "slice"]
    sliced = df.withColumn("slice", F.floor(F.col("point") * n_slices))
    group_window = Window.partitionBy(*group_cols)
    slice_counts = sliced.groupBy(*slice_keys).count()
    offsets = slice_counts.select(
        *slice_keys,
        (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(group_window).alias("peers"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy("point", "doc_id")
    )
    return sliced.join(offsets, slice_keys).withColumn(
        "rank", F.col("earlier") + row_number - 1
    )
