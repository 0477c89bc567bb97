"""Exact k-nearest-neighbour (kNN) search over players' four ratios, without a cross join.

The search follows Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in MapReduce"
(2012). A point's neighbours along a Z-order curve give a radius guaranteed to contain its true nearest
neighbours. A grid join with cells sized to that radius then finds all points within it, so dense regions
are searched on fine grids and sparse regions on coarse ones.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.operators.keyed import lookup_join, top_per_key
from matchlytics.operators.scores import RATIOS
from matchlytics.operators.sequences import get_max_group_rows
from matchlytics.rules import SCORE_DECIMALS
from matchlytics.sources.storage import materialize

# Ratios range from 0 to 2 in steps of 0.00001. Scaled to integers they fit in 18 bits, and distances are exact.
_STEPS_PER_UNIT = 10**SCORE_DECIMALS
_AXIS_BITS = 18
_AXES = [f"axis{index}" for index in range(len(RATIOS))]

# Nearby points can be far apart on one Z-order curve, but rarely on several curves with different offsets.
_CURVE_SHIFTS = [index * 2**_AXIS_BITS // 5 for index in range(3)]
_CURVE_BITS = 15


def similar_players(ratios: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by Euclidean distance, treating null ratios as 0."""
    coordinate_exprs = (
        f"bigint(rint(coalesce({ratio}, 0) * {_STEPS_PER_UNIT}))" for ratio in RATIOS
    )
    players = materialize(
        ratios.selectExpr("player_id", *coordinate_exprs).toDF("player_id", *_AXES)
    )
    # Players with identical coordinates share one search, which needs an extra result to allow for a self-match.
    # For the same reason, at most k players per point are needed as candidates.
    k = num_neighbours + 1
    candidates = materialize(top_per_key(players, _AXES, ["player_id"], k, "copy"))
    pairs = _join_within_radius(
        materialize(_compute_search_radii(candidates, k)), candidates
    )
    closest = F.expr(
        "sort_array(collect_list(struct(squared_distance, neighbour_id))) AS closest"
    )
    nearest_by_point = (
        top_per_key(pairs, _AXES, ["squared_distance", "neighbour_id"], k)
        .groupBy(*_AXES)
        .agg(closest)
    )
    neighbours_sql = f"slice(filter(closest, other -> other.neighbour_id != player_id), 1, {num_neighbours})"
    return (
        lookup_join(players, nearest_by_point, _AXES, "inner")
        .selectExpr("player_id", f"posexplode({neighbours_sql}) AS (position, other)")
        .selectExpr(
            "player_id",
            "position + 1 AS place",
            "other.neighbour_id",
            f"sqrt(other.squared_distance) / {_STEPS_PER_UNIT} AS distance",
        )
    )


def _squared_distance_sql(point_col: str) -> str:
    return " + ".join(
        f"({axis} - {point_col}.{axis}) * ({axis} - {point_col}.{axis})"
        for axis in _AXES
    )


def _compute_search_radii(candidates: DataFrame, k: int) -> DataFrame:
    """For each distinct point, compute a ``squared_radius`` covering ``k`` candidates and its grid ``level``."""
    lowest_bit = _AXIS_BITS + 1 - _CURVE_BITS
    z_order = " + ".join(
        f"shiftleft(bigint(getbit({axis} + shift, {lowest_bit + bit})), {bit * len(_AXES) + index})"
        for index, axis in enumerate(_AXES)
        for bit in range(_CURVE_BITS)
    )
    curves = candidates.withColumn("shift", F.explode(F.lit(_CURVE_SHIFTS))).withColumn(
        "z_order", F.expr(z_order)
    )
    # Any k candidates give a valid radius, so the curves can be split into independent partitions at any boundary.
    num_partitions = len(_CURVE_SHIFTS) * max(
        1, math.ceil(candidates.count() / get_max_group_rows(candidates.sparkSession))
    )
    curves = curves.repartitionByRange(num_partitions, "shift", "z_order").withColumn(
        "stretch", F.spark_partition_id()
    )
    window = (
        Window.partitionBy("stretch", "shift")
        .orderBy("z_order")
        .rowsBetween(-2 * k, 2 * k)
    )
    distances_sql = (
        f"sort_array(transform(nearby, other -> {_squared_distance_sql('other')}))"
    )
    max_squared_radius = len(_AXES) * 4**_AXIS_BITS
    return (
        curves.withColumn("nearby", F.collect_list(F.struct(*_AXES)).over(window))
        .filter("copy = 1")
        .groupBy(*_AXES)
        .agg(
            F.expr(
                f"coalesce(min(get({distances_sql}, {k - 1})), {max_squared_radius}) AS squared_radius"
            )
        )
        .withColumn("radius", F.expr("ceil(sqrt(squared_radius))"))
        .withColumn("level", F.expr("int(ceil(log2(greatest(radius, 1))))"))
    )


def _join_within_radius(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each point to every candidate within its radius, using grid cells 2**level steps wide."""
    # Safe to collect: there is at most one level per coordinate bit.
    levels = [row.level for row in points.select("level").distinct().collect()]
    cell_cols = [f"cell_{axis}" for axis in _AXES]
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("ARRAY<INT>"))
    ).selectExpr(
        "level",
        *(f"shiftright({axis}, level) AS cell_{axis}" for axis in _AXES),
        "player_id AS neighbour_id",
        f"struct({', '.join(_AXES)}) AS site",
    )
    probes, axis_distances = points, []
    for axis, cell in zip(_AXES, cell_cols, strict=True):
        cell_range = f"sequence(shiftright(greatest({axis} - radius, 0), level), shiftright({axis} + radius, level))"
        probes = probes.withColumn(cell, F.expr(f"explode({cell_range})"))
        axis_distances.append(
            f"greatest(shiftleft({cell}, level) - {axis}, {axis} + 1 - shiftleft({cell} + 1, level), 0)"
        )
    return (
        probes.filter(
            f"{' + '.join(f'{distance} * {distance}' for distance in axis_distances)} <= squared_radius"
        )
        .join(grid_index, ["level", *cell_cols])
        .withColumn("squared_distance", F.expr(_squared_distance_sql("site")))
        .filter("squared_distance <= squared_radius")
        .select(*_AXES, "neighbour_id", "squared_distance")
    )
