"""Monte Carlo projections of end-of-season league standings."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.keyed import lookup_join, get_shuffle_partitions
from matchlytics.operators.matches import POINTS_FOR_WIN, unpivot_team_results
from matchlytics.operators.ratings import (
    ELO_SCALE,
    ELO_INITIAL_RATING,
    compute_elo_ratings,
)
from matchlytics.sources.storage import stored

# Enough simulated seasons to keep the standard error of every probability below 0.0035.
SEASONS_PER_TASK, TASKS_PER_LEAGUE = 3000, 8

_TEAM_COLUMNS = ["competition_id", "team_id", "points"]
_PROJECTION_SCHEMA = """competition_id BIGINT, team_id STRING, points BIGINT,
                 remaining BIGINT, expected_points DOUBLE, p_first DOUBLE, p_last DOUBLE"""


def estimate_finish_probabilities(results: DataFrame) -> DataFrame:
    """Return each league team's remaining fixture count, expected final points and first/last-place probabilities.

    Assumes a double round-robin schedule. A competition counts as a league if at least half of those
    fixtures have been played. Remaining fixtures use the overall draw rate, with win probabilities
    derived from the teams' latest Elo ratings. Expected points are exact; finish probabilities come
    from simulations in which tied teams split a position equally. Simulations are seeded, so the
    output is deterministic.
    """
    results = stored(results)
    draw_rate = results.agg(F.expr("avg(int(home_goals = away_goals))")).first()[0]
    ratings = (
        compute_elo_ratings(results)
        .groupBy("team_id")
        .agg(F.expr("max_by(rating_after, match_day) AS rating"))
    )
    teams = _get_league_teams(results).join(ratings, "team_id", "left")
    # Round for determinism: a rating's last digits depend on floating-point summation order.
    teams = teams.withColumn(
        "rating", F.expr(f"round(coalesce(rating, {ELO_INITIAL_RATING}), 9)")
    )

    def simulate_league(league_pdf: pd.DataFrame) -> pd.DataFrame:
        return _simulate_season(league_pdf.sort_values("team_id"), draw_rate)

    partial_estimates = (
        teams.withColumn("part", F.expr(f"explode(sequence(1, {TASKS_PER_LEAGUE}))"))
        .repartition(
            get_shuffle_partitions(results.sparkSession), "competition_id", "part"
        )
        .groupBy("competition_id", "part")
        .applyInPandas(simulate_league, _PROJECTION_SCHEMA)
    )
    avg_exprs = (
        F.expr(f"double(avg(CAST({name} AS DECIMAL(18, 15)))) AS {name}")
        for name in ("p_first", "p_last")
    )
    return partial_estimates.groupBy(*_TEAM_COLUMNS, "remaining").agg(
        F.expr("min(expected_points) AS expected_points"), *avg_exprs
    )


def _get_league_teams(results: DataFrame) -> DataFrame:
    """Return the teams in league competitions, with their ``points`` and the opponents they have ``hosted``."""
    points_sql = f"CASE WHEN goals_for > goals_against THEN {POINTS_FOR_WIN} ELSE int(goals_for = goals_against) END"
    teams = (
        unpivot_team_results(results.where("competition_id IS NOT NULL"))
        .groupBy("competition_id", "team_id")
        .agg(
            F.expr(f"sum({points_sql}) AS points"),
            F.expr("collect_set(IF(side = 'home', opponent_id, NULL)) AS hosted"),
        )
    )
    is_league = F.expr(
        "2 * sum(size(hosted)) >= count(*) * (count(*) - 1) AS is_league"
    )
    leagues = teams.groupBy("competition_id").agg(is_league).where("is_league")
    return lookup_join(teams, leagues, ["competition_id"], "left_semi")


def _simulate_season(league_pdf: pd.DataFrame, draw_rate: float) -> pd.DataFrame:
    rng = np.random.default_rng(
        [int(league_pdf["competition_id"].iloc[0]) % 2**64, league_pdf["part"].iloc[0]]
    )
    ratings = league_pdf["rating"].to_numpy()
    expected_points = league_pdf["points"].to_numpy().astype(float)
    remaining = np.zeros(len(league_pdf), np.int64)
    sim_points = np.tile(league_pdf["points"], (SEASONS_PER_TASK, 1))
    for home_idx, (team_id, hosted) in enumerate(
        zip(league_pdf["team_id"], league_pdf["hosted"], strict=True)
    ):
        away_indices = np.flatnonzero(~league_pdf["team_id"].isin([team_id, *hosted]))
        p_home_win = (1 - draw_rate) / (
            1 + 10 ** ((ratings[away_indices] - ratings[home_idx]) / ELO_SCALE)
        )
        remaining[home_idx] += len(away_indices)
        remaining[away_indices] += 1
        expected_points[home_idx] += (POINTS_FOR_WIN * p_home_win + draw_rate).sum()
        expected_points[away_indices] += (
            POINTS_FOR_WIN * (1 - draw_rate - p_home_win) + draw_rate
        )

        samples = rng.random((SEASONS_PER_TASK, len(away_indices)))
        is_home_win = samples < p_home_win
        is_away_win = samples >= p_home_win + draw_rate
        is_draw = ~(is_home_win | is_away_win)
        sim_points[:, home_idx] += (POINTS_FOR_WIN * is_home_win + is_draw).sum(axis=1)
        sim_points[:, away_indices] += POINTS_FOR_WIN * is_away_win + is_draw

    def estimate_probability(target_points: np.ndarray) -> np.ndarray:
        is_at_target = sim_points == target_points[:, None]
        return (is_at_target / is_at_target.sum(axis=1, keepdims=True)).mean(axis=0)

    probabilities = {
        "p_first": estimate_probability(sim_points.max(axis=1)),
        "p_last": estimate_probability(sim_points.min(axis=1)),
    }
    return league_pdf[_TEAM_COLUMNS].assign(
        remaining=remaining, expected_points=expected_points, **probabilities
    )
