"""Approximate statistics with known error: quantiles, distinct counts and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.events import filter_known_players
from matchlytics.operators.keyed import lookup_join, get_shuffle_partitions
from matchlytics.operators.matches import with_match_details
from matchlytics.operators.players import with_player_attributes
from matchlytics.sources.storage import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches use 2**14 registers, which gives a standard error of 0.8 percent.
SKETCH_BITS = 14

RESAMPLES = 2000
INTERVAL = {"interval_low": 0.05, "interval_high": 0.95}
_INTERVAL_RANKS = [round(level * (RESAMPLES - 1)) for level in INTERVAL.values()]

# Match histories are resampled in strata of about this many matches to bound memory use per player.
# Each resample's draws are allocated randomly across the strata, so its distribution is unaffected.
STRATUM_MATCHES = 1000


def performance_quantiles(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Compute approximate quantiles of single-match performance for each role."""
    quantiles = F.percentile_approx(
        "performance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_player_attributes(filter_known_players(scores), players, "player_role")
        .where("player_role IS NOT NULL")
        .groupBy("player_role")
        .agg(F.expr("count(*) AS appearances"), quantiles.alias("quantiles"))
        .selectExpr(
            "player_role",
            "appearances",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def active_players(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count events and estimate distinct players per competition and month, with subtotals and a grand total.

    HyperLogLog sketches are mergeable, so totals are built from the finest grain and events are scanned once.
    """
    appearances = (
        filter_known_players(events)
        .groupBy("match_id", "player_id")
        .agg(F.expr("count(*) AS events"))
    )
    monthly_sketches = (
        with_match_details(appearances, records, "competition_id", "kickoff")
        .groupBy(
            "competition_id",
            F.expr("date_format(date(kickoff), 'yyyy-MM') AS play_month"),
        )
        .agg(
            F.expr("sum(events) AS events"),
            F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        )
    )
    return (
        monthly_sketches.cube("competition_id", "play_month")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("hll_sketch_estimate(hll_union_agg(players)) AS active_players"),
        )
        .where("events > 0")
        .fillna("all", ["play_month"])
    )


def performance_intervals(scores: DataFrame) -> DataFrame:
    """Compute a deterministic 90 percent bootstrap confidence interval for each player's mean performance."""
    performances = materialize(
        filter_known_players(scores).select("player_id", "match_id", "performance")
    )
    # Performances have eight decimal places, so a decimal sum is exact and independent of row order.
    summary = performances.groupBy("player_id").agg(
        F.expr("count(*) AS matches_played"),
        F.expr(
            "double(sum(CAST(performance AS DECIMAL(28, 12)))) / count(*) AS mean_performance"
        ),
        F.expr("min(performance) AS worst"),
        F.expr("max(performance) AS best"),
    )
    stratum = F.expr(
        f"pmod(xxhash64(match_id), ceil(matches_played / {STRATUM_MATCHES})) AS stratum"
    )
    strata = (
        lookup_join(performances, summary, ["player_id"])
        .groupBy(*summary.columns, stratum)
        .agg(F.expr("sort_array(collect_list(performance)) AS performances"))
    )
    layout = F.expr(
        "sort_array(collect_list(struct(stratum, size(performances) AS size))) AS layout"
    )
    strata = lookup_join(strata, strata.groupBy("player_id").agg(layout), ["player_id"])
    # These rows are few but expensive to process. An explicit partition count stops AQE from coalescing them.
    strata = strata.repartition(
        get_shuffle_partitions(scores.sparkSession), "player_id", "stratum"
    )
    single_stratum = strata.where(f"matches_played <= {STRATUM_MATCHES}").select(
        *summary.columns, _resampled_totals(_INTERVAL_RANKS).alias("bounds")
    )
    bounds_sql = ", ".join(
        f"sort_array(collect_list(total))[{rank}]" for rank in _INTERVAL_RANKS
    )
    multi_stratum = (
        strata.where(f"matches_played > {STRATUM_MATCHES}")
        .select(
            *summary.columns,
            F.posexplode(_resampled_totals()).alias("resample", "total"),
        )
        .groupBy(*summary.columns, "resample")
        .agg(F.expr("double(sum(CAST(total AS DECIMAL(28, 12)))) AS total"))
        .groupBy(*summary.columns)
        .agg(F.expr(f"array({bounds_sql}) AS bounds"))
    )
    mean_exprs = {
        "mean_performance": "mean_performance",
        **{
            name: f"bounds[{index}] / matches_played"
            for index, name in enumerate(INTERVAL)
        },
    }
    clamped_exprs = (
        f"least(greatest({expr}, worst), best) AS {name}"
        for name, expr in mean_exprs.items()
    )
    return single_stratum.unionByName(multi_stratum).selectExpr(
        "player_id", "matches_played", *clamped_exprs
    )


def _resampled_totals(ranks: list[int] | None = None) -> Column:
    """Return a stratum's bootstrap totals in resample order, or only the order statistics at ``ranks``."""

    @F.pandas_udf("ARRAY<DOUBLE>")
    def resample(
        samples: pd.Series, player_ids: pd.Series, sizes: pd.Series, strata: pd.Series
    ) -> pd.Series:
        results = []
        for sample, player_id, stratum_sizes, stratum in zip(
            samples, player_ids, sizes, strata, strict=True
        ):
            draw_counts = draws_from_stratum(player_id, stratum_sizes, stratum)
            values = _seeded_rng(player_id, stratum, stratum + 1).choice(
                sample, draw_counts.sum()
            )
            totals = np.bincount(
                np.repeat(np.arange(RESAMPLES), draw_counts), values, RESAMPLES
            )
            results.append(
                totals if ranks is None else np.partition(totals, ranks)[ranks]
            )
        return pd.Series(results)

    return resample(
        "performances",
        "player_id",
        "layout.size",
        F.expr("array_position(layout.stratum, stratum) - 1"),
    )


def draws_from_stratum(player_id: int, sizes: np.ndarray, stratum: int) -> np.ndarray:
    """Return the number of draws each resample takes from a stratum when a player's matches are sampled uniformly.

    The strata are bisected repeatedly and the draws are split binomially between the halves. Each
    split has its own seed, so all tasks for a player compute the same multinomial counts.
    """
    low = 0
    high = len(sizes)
    draws = np.full(RESAMPLES, sizes.sum())
    while high - low > 1:
        mid = (low + high) // 2
        left_draws = _seeded_rng(player_id, low, high).binomial(
            draws, sizes[low:mid].sum() / sizes[low:high].sum()
        )
        low, high, draws = (
            (low, mid, left_draws) if stratum < mid else (mid, high, draws - left_draws)
        )
    return draws


def _seeded_rng(
    player_id: int, start_stratum: int, stop_stratum: int
) -> np.random.Generator:
    return np.random.default_rng([start_stratum, stop_stratum, player_id % 2**64])
