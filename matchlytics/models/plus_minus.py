"""Adjusted plus-minus: each player's effect on goal difference, controlling for teammates and opponents.

This is a ridge regression with one coefficient per player. MLlib would collect and broadcast the
coefficient vector in every iteration, and it grows with the data, so the normal equations are
solved with the conjugate gradient method on DataFrames instead.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.rules import MATCH_MINUTES
from matchlytics.sources.storage import cached, materialize

MAX_ITERATIONS = 1000


def adjusted_plus_minus(
    results: DataFrame,
    minutes: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate each player's ``rating`` in goals per 90 minutes, within ``tolerance`` of the exact solution.

    Home advantage is an unregularized intercept, so centring the margins and playing-time shares
    eliminates it. Every eigenvalue of the remaining system is at least ``penalty``, so the residual
    norm divided by ``penalty`` is an upper bound on the error of every rating.
    """
    margins = materialize(
        results.selectExpr("match_id", "home_team", "home_goals - away_goals AS margin")
    )
    num_matches, mean_margin = margins.selectExpr(
        "count(*)", "coalesce(avg(margin), 0)"
    ).first()
    shares = materialize(
        filter_known_players(minutes)
        .filter("minutes > 0")
        .join(margins, "match_id")
        .selectExpr(
            *MATCH_PLAYER,
            "minutes",
            "margin",
            f"IF(team_id = home_team, minutes, -minutes) / {MATCH_MINUTES} AS share",
        )
    )
    players = shares.groupBy("player_id").agg(
        F.expr("sum(minutes) AS minutes"),
        F.expr("sum(share) AS total_share"),
        F.expr(f"sum(share * share) + {penalty}D AS diagonal"),
        F.expr(f"sum(share * (margin - {mean_margin}D)) AS residual"),
    )
    # Every iteration joins the shares on player_id, so partition and sort by that key once up front.
    partitioned_shares = shares.repartition(
        get_shuffle_partitions(shares.sparkSession), "player_id"
    ).sortWithinPartitions("player_id")
    with cached(partitioned_shares.select(*MATCH_PLAYER, "share")) as cached_shares:
        return _solve_conjugate_gradient(
            players, cached_shares, num_matches, penalty, tolerance
        ).select("player_id", "minutes", "rating")


def _solve_conjugate_gradient(
    players: DataFrame,
    shares: DataFrame,
    num_matches: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Run preconditioned conjugate gradient (Chronopoulos-Gear variant), with one reduction per iteration."""
    state = players.selectExpr(
        "*", "0D AS rating", "0D AS direction", "0D AS direction_image"
    )
    prev_gamma = prev_alpha = math.inf
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            _with_gram_product(
                state.withColumn("trial", F.expr("residual / diagonal")), shares
            )
        )
        sums = state.selectExpr(
            "coalesce(sqrt(sum(residual * residual)), 0) AS residual_norm",
            "sum(residual * trial) AS gamma",
            f"sum((product + {penalty}D * trial) * trial) AS uncentred_curvature",
            "sum(total_share * trial) AS total_effect",
        ).first()
        if sums.residual_norm / penalty < tolerance:
            return state
        mean_effect = sums.total_effect / num_matches
        beta = sums.gamma / prev_gamma
        curvature = sums.uncentred_curvature - sums.total_effect * mean_effect
        alpha = sums.gamma / (curvature - beta * sums.gamma / prev_alpha)
        matvec_expr = f"product - total_share * {mean_effect}D + {penalty}D * trial"
        direction_updates = {
            "direction": F.expr(f"trial + {beta}D * direction"),
            "direction_image": F.expr(f"{matvec_expr} + {beta}D * direction_image"),
        }
        solution_updates = {
            "rating": F.expr(f"rating + {alpha}D * direction"),
            "residual": F.expr(f"residual - {alpha}D * direction_image"),
        }
        state = (
            state.withColumns(direction_updates)
            .withColumns(solution_updates)
            .drop("product")
        )
        prev_gamma, prev_alpha = sums.gamma, alpha
    raise ArithmeticError(
        f"the ratings did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_gram_product(state: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``product``, computed as ``X.T @ X @ trial``, where ``X`` is the match-by-player matrix of shares."""
    contributions = shares.join(
        state.select("player_id", "trial"), "player_id"
    ).selectExpr(
        "player_id",
        "share * sum(share * trial) OVER (PARTITION BY match_id) AS product",
    )
    # Union and sum to avoid a second join. This is safe as all other columns have one non-null value per player.
    combined = state.unionByName(contributions, allowMissingColumns=True)
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in combined.columns
        if name != "player_id"
    )
    return combined.groupBy("player_id").agg(*sum_exprs)
