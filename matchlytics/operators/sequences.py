"""Skew-resistant running aggregates over ordered groups of any size.

A window function sorts each group in a single task. This module range-partitions oversized groups
into consecutive slices instead. One window runs within each slice, a second window over one summary
row per slice computes the value carried over from the other slices, and the two are combined. The
result is identical to that of a plain window function.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.operators.keyed import repartition_by_keys, lookup_join
from matchlytics.sources.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.matchlytics.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 32_768

# Beyond this many slices, task scheduling overhead outweighs the benefit of splitting.
MAX_RANGE_SLICES = 100_000

# SQL templates that combine a carry-over value with a slice-local value; either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({inherited}, 0) + {local}",
    "min": "least({inherited}, {local})",
    "max": "greatest({inherited}, {local})",
    "nearest": "coalesce({local}, {inherited})",
}


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over all rows strictly before or after the current row.

    Nulls are ignored, and ``nearest`` returns the closest non-null value. Over an empty window frame,
    ``sum`` returns 0 and the other aggregates return null.
    """

    aggregate: Literal["sum", "min", "max", "nearest"]
    value: str
    looking: Literal["back", "ahead"] = "back"

    def _over(
        self, value: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        direction = "ASC" if self.looking == "back" else "DESC"
        agg_sql = (
            f"last({value}, true)"
            if self.aggregate == "nearest"
            else f"{self.aggregate}({value})"
        )
        order_sql = ", ".join(f"{column} {direction}" for column in order_cols)
        frame_sql = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_sql = f"{agg_sql} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_sql} {frame_sql})"
        return F.expr(
            f"coalesce({window_sql}, 0)" if self.aggregate == "sum" else window_sql
        )

    def _summary(self, order_cols: Sequence[str]) -> Column:
        if self.aggregate != "nearest":
            return F.expr(f"{self.aggregate}({self.value})")
        agg_func = "max_by" if self.looking == "back" else "min_by"
        return F.expr(
            f"{agg_func}({self.value}, struct({', '.join(order_cols)})) FILTER (WHERE ({self.value}) IS NOT NULL)"
        )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``keys`` and totally ordered by the ``order`` columns."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> Self:
        """Count the rows per group and range-partition oversized groups into evenly sized slices.

        If given, ``census`` is used instead of ``df`` to estimate group sizes. It should be cheaper
        to compute and must have at least as many rows for every key.
        """
        keys = tuple(keys)
        order = tuple(order)
        max_rows = get_max_group_rows(df.sparkSession)
        group_sizes = (df if census is None else census).groupBy(*keys).count().dropna()
        total_count, skewed_count = group_sizes.selectExpr(
            "nvl(sum(count), 0)", f"sum(count) FILTER (WHERE count > {max_rows})"
        ).first()
        if not skewed_count:
            return cls(
                repartition_by_keys(df, keys, total_count), keys, order, sliced=False
            )
        skewed_keys = materialize(
            group_sizes.filter(f"count > {max_rows}").select(*keys)
        )
        num_slices = min(2 * math.ceil(skewed_count / max_rows), MAX_RANGE_SLICES)
        partitioned = lookup_join(
            df, skewed_keys, keys, "left_semi"
        ).repartitionByRange(num_slices, *keys, *order)
        # Range bounds are sampled, so materialize the slices to keep them consistent across the two downstream plans.
        skewed = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        non_skewed = lookup_join(df, skewed_keys, keys, "left_anti")
        combined = skewed.unionByName(non_skewed, allowMissingColumns=True)
        return cls(
            repartition_by_keys(combined, [*keys, "_slice"], total_count),
            keys,
            order,
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice ID."""
        return self.frame.drop("_slice")

    def with_columns(self, **columns: Column) -> Self:
        """Add non-window columns."""
        return replace(self, frame=self.frame.withColumns(columns))

    def with_running(self, **aggregates: RunningAggregate) -> Self:
        """Add one new column per running aggregate."""
        partition_cols = [*self.keys, "_slice"] if self.sliced else self.keys
        local = self.with_columns(
            **{
                name: agg._over(agg.value, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        if not self.sliced:
            return local
        slice_summaries = (
            self.frame.filter("_slice IS NOT NULL")
            .groupBy(*partition_cols)
            .agg(
                *(
                    agg._summary(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_over = slice_summaries.select(
            *partition_cols,
            *(
                agg._over(name, self.keys, ["_slice"]).alias(f"_{name}_before")
                for name, agg in aggregates.items()
            ),
        )
        combined_cols = {
            name: F.expr(
                _COMBINE_TEMPLATES[agg.aggregate].format(
                    inherited=f"_{name}_before", local=name
                )
            )
            for name, agg in aggregates.items()
        }
        joined = local.frame.join(carry_over, partition_cols, "left")
        return replace(
            self, frame=joined.withColumns(combined_cols).select(*local.frame.columns)
        )

    def with_segments(
        self, name: str, compare_cols: Sequence[str], start_condition: str
    ) -> Self:
        """Split each group into segments and add the 1-based segment number as column ``name``.

        ``start_condition`` is a SQL predicate that marks the start of a segment and must not evaluate
        to null. It can reference ``previous``, a struct of the preceding row's ``compare_cols``.
        """
        numbered = (
            self.with_running(
                previous=RunningAggregate(
                    "nearest", f"struct({', '.join(compare_cols)})"
                )
            )
            .with_columns(
                _starts=F.expr(f"int(previous IS NULL OR ({start_condition}))")
            )
            .with_running(_started=RunningAggregate("sum", "_starts"))
            .with_columns(**{name: F.expr("_started + _starts")})
        )
        return replace(
            self, frame=numbered.frame.drop("previous", "_starts", "_started")
        )

    def trailing(
        self, lookback: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Return the DataFrame with added window columns that read at most ``lookback`` preceding rows.

        The ``columns`` callback builds them from a window spec that is already partitioned and ordered.
        """
        if not self.sliced:
            return self.frame.withColumns(
                columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        block_size = max(lookback, get_max_group_rows(self.frame.sparkSession))
        # Overlap the blocks: copy each block's last rows into the next, then drop the copies after windowing.
        block_ids = F.expr(
            f"explode(sequence(_row DIV {block_size}, (_row + {lookback}) DIV {block_size}))"
        )
        padded = self.with_running(_row=RunningAggregate("sum", "1")).rows.withColumn(
            "_block", block_ids
        )
        windowed = padded.withColumns(
            columns(Window.partitionBy(*self.keys, "_block").orderBy("_row"))
        )
        return windowed.filter(f"_block = _row DIV {block_size}").drop("_row", "_block")
