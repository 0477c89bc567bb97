"""Key lookups, summarised as ranges for file and row-group pruning."""

import bisect
import heapq
import itertools
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# A lookup collects individual key values. If there are too many, it falls back to ranges of nearby IDs,
# so that a single old ID does not widen the scan, using the narrowest bucket width that fits the limit.
MAX_LISTED_KEYS = 256
MAX_RANGES = 4096
MAX_PUSHED_RANGES = 64
ID_RANGE_WIDTHS = (2**12, 2**22, 2**32, 2**42, 2**53)

Key = int | str


class KeyLookup:
    """Lookup values for one or more leading key columns of a keyed table. Its ranges are reusable across tables.

    Pass ``values`` if the first column's values are already known. Set ``many`` to skip collecting
    individual values when they are expected to exceed ``MAX_LISTED_KEYS``.
    """

    def __init__(
        self, rows: DataFrame, values: Collection[Key] | None = None, many: bool = False
    ):
        self.rows = rows
        self.key = rows.columns[0]
        self._values = values
        self.many = many

    @cached_property
    def ranges(self) -> list[tuple[Key, Key]]:
        """Sorted, disjoint, inclusive ranges covering every value of the first column."""
        if self._values is not None:
            return sorted((value, value) for value in self._values)
        keys_df = self.rows.select(self.key).dropna()
        if not self.many:
            distinct_keys = keys_df.distinct().take(MAX_LISTED_KEYS + 1)
            if len(distinct_keys) <= MAX_LISTED_KEYS:
                return sorted((value, value) for (value,) in distinct_keys)
        is_integral = isinstance(keys_df.schema[0].dataType, IntegralType)
        for width in ID_RANGE_WIDTHS:
            buckets = keys_df.groupBy(
                F.expr(f"{self.key} DIV {width}" if is_integral else "true").alias(
                    "_near"
                )
            )
            bucket_ranges = buckets.agg(F.min(self.key), F.max(self.key)).take(
                MAX_RANGES + 1
            )
            if len(bucket_ranges) <= MAX_RANGES:
                break
        return sorted((low, high) for _, low, high in bucket_ranges)

    def may_lie_in(self, low: Key, high: Key) -> bool:
        """Return whether a file with this min and max in its first key column could contain a lookup value."""
        range_index = bisect.bisect_left(self.ranges, low, key=lambda bounds: bounds[1])
        return range_index < len(self.ranges) and self.ranges[range_index][0] <= high

    def select_from(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the lookup keys, using a predicate that supports row-group pruning."""
        if len(self.ranges) <= MAX_LISTED_KEYS and all(
            low == high for low, high in self.ranges
        ):
            values_sql = ", ".join(_to_sql_literal(value) for value, _ in self.ranges)
            candidates = df.filter(
                f"{self.key} IN ({values_sql})" if values_sql else "false"
            )
            if len(self.rows.columns) == 1:
                return candidates
        else:
            sql_bounds = (
                map(_to_sql_literal, bounds) for bounds in _merge_ranges(self.ranges)
            )
            candidates = df.filter(
                " OR ".join(
                    f"({self.key} >= {low} AND {self.key} <= {high})"
                    for low, high in sql_bounds
                )
            )
        return join_on_keys(candidates, self.rows.distinct(), "left_semi")


def join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of ``keys_df``."""
    join_condition = " AND ".join(
        f"stored.{key} <=> wanted.{key}" for key in keys_df.columns
    )
    return df.alias("stored").join(keys_df.alias("wanted"), F.expr(join_condition), how)


def _merge_ranges(ranges: list[tuple[Key, Key]]) -> list[tuple[Key, Key]]:
    """Merge neighbouring ranges into at most ``MAX_PUSHED_RANGES``, preserving the widest gaps."""
    gaps = {
        index: ranges[index][0] - ranges[index - 1][1]
        for index in range(1, len(ranges))
    }
    split_points = [
        0,
        *sorted(heapq.nlargest(MAX_PUSHED_RANGES - 1, gaps, key=gaps.get)),
        len(ranges),
    ]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in itertools.pairwise(split_points)
    ]


def _to_sql_literal(value: Key) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"{value}L" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
    )
