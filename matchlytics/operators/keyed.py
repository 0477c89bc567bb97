"""Per-key ranking, join and partitioning helpers that handle data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.sources.storage import materialize

Columns = Sequence[Column | str]

TASK_ROWS_SETTING = "spark.matchlytics.taskRows"
DEFAULT_TASK_ROWS = 262_144

# Rows are counted per hash bucket, which detects hot keys without a count for every key.
KEY_BUCKETS = 1024


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row for each key, keeping all columns."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table that grows with the data, letting Spark choose the join strategy.

    Spark broadcasts the lookup only if it is small. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only when both sides come directly from a shuffle, and a lookup that was just
    grouped by the join keys would not be shuffled again. Wrapping its keys in an identity
    expression hides that partitioning, so the skew join optimization still applies.
    """
    return facts.join(
        lookup.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys}),
        list(keys),
        how,
    )


def with_rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``peers``, the number of rows with the same key, and ``ahead``, how many of them sort strictly earlier.

    The window runs over a histogram of ``sort_cols`` rather than over the rows, so this suits
    low-cardinality columns, such as points or rounded ratios, in groups of any size.
    """
    df = materialize(df)
    key_window = Window.partitionBy(*keys)
    order_by = [F.desc(name) if descending else F.asc(name) for name in sort_cols]
    preceding_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(*keys, *sort_cols).count()
    rank_counts = histogram.select(
        *keys,
        *sort_cols,
        F.sum("count").over(key_window).alias("peers"),
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("ahead"),
    )
    return lookup_join(df, rank_counts, [*keys, *sort_cols])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows: one per core, or more to meet the rows-per-task target."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


def repartition_by_keys(
    df: DataFrame, keys: Columns, row_count: int, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count``, an upper bound on the input size.

    A subsequent window or aggregation over these keys needs no extra shuffle. That shuffle would size its
    partitions by compressed bytes, a poor estimate of the memory needed to sort the rows. Set ``by_range``
    to use range partitioning instead of hash partitioning.
    """
    if row_count <= get_rows_per_task(df.sparkSession):
        return df.repartitionByRange(*keys) if by_range else df
    repartition = df.repartitionByRange if by_range else df.repartition
    return repartition(estimate_partition_count(df.sparkSession, row_count), *keys)


def apply_per_key(
    df: DataFrame,
    keys: Columns,
    func: Callable[[DataFrame], DataFrame],
    census: DataFrame | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Apply the per-key transformation ``func`` in partitions of bounded size, assuming most keys have few rows.

    By default, Spark sorts or partially aggregates each input split before the shuffle, spilling for little gain.
    That only benefits hot keys, so only their hash buckets skip the up-front repartition.

    If given, ``census`` is used for row counts instead of ``df`` and must have at least as many rows for every key.
    """
    bucket = F.pmod(F.xxhash64(*keys), KEY_BUCKETS)
    sizes = dict((df if census is None else census).groupBy(bucket).count().collect())
    total = sum(sizes.values())
    hot_buckets = [
        i
        for i, size in sizes.items()
        if size > total / KEY_BUCKETS + get_rows_per_task(df.sparkSession)
    ]
    if not hot_buckets:
        return func(repartition_by_keys(df, keys, total, by_range))
    is_hot = bucket.isin(hot_buckets)
    return func(repartition_by_keys(df.filter(~is_hot), keys, total, by_range)).union(
        func(df.filter(is_hot))
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a plain scan has fewer partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing; return a large scan unchanged."""
    if is_underpartitioned(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, unique_key
        )
    return df
