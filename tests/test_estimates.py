"""Tests comparing estimates with exact results and nearest-neighbour search with brute force."""

from collections import defaultdict

import numpy as np
import pytest

from matchlytics.operators import estimates
from matchlytics.operators.neighbours import similar_players
from matchlytics.operators.scores import RATIOS
from matchlytics.plans import reference_sql
from matchlytics.plans.players import queries
from tests.support import run_sql


def test_approx_quantiles_are_within_rank_error_tolerance(spark, season_dir):
    scores_by_role = defaultdict(list)
    scores_sql = reference_sql.render_statement("player_performance")
    for row in run_sql(
        f"FROM ({scores_sql}) JOIN (SELECT DISTINCT * FROM players) USING (player_id)",
        season_dir,
    ):
        scores_by_role[row["player_role"]].append(row["performance"])
    rows = queries.performance_quantiles_approx(spark, season_dir).collect()
    assert {row.player_role for row in rows} == set(scores_by_role) - {None}
    for row in rows:
        assert row.appearances == len(scores_by_role[row.player_role])
        for name, level in estimates.QUANTILES.items():
            low, high = np.quantile(
                scores_by_role[row.player_role], [level - 0.001, level + 0.001]
            )
            assert low - 1e-9 <= row[name] <= high + 1e-9


@pytest.mark.parametrize("data", ["season_dir", "messy_dir"])
def test_approx_active_player_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = reference_sql.render_statement("first_records")
    exact_sql = f"""SELECT competition_id, coalesce(month, 'all') AS play_month,
                       count(*) AS n, count(DISTINCT player_id) AS d
                FROM match_events JOIN (SELECT *, strftime(kickoff, '%Y-%m') AS month FROM ({records})) USING (match_id)
                WHERE player_id != 0 AND competition_id IS NOT NULL AND kickoff IS NOT NULL
                GROUP BY CUBE (competition_id, month)"""
    expected = {
        (row["competition_id"], row["play_month"]): row
        for row in run_sql(exact_sql, data_dir)
    }
    rows = queries.active_players_approx(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        expected_row = expected[row.competition_id, row.play_month]
        assert (row.events, row.active_players) == (
            expected_row["n"],
            pytest.approx(expected_row["d"], rel=0.05),
        )


def test_confidence_intervals_match_larger_bootstrap_and_are_deterministic(spark):
    rng = np.random.default_rng(1)
    lengths = [1, 2, 3, 5, 8, 14, 40, 3 * estimates.STRATUM_MATCHES]
    histories = {
        player: rng.beta(2, 5, length).round(8)
        for player, length in enumerate(lengths, start=1)
    }
    histories[-1] = np.array([0.1, 0.1, 0.1])
    rows = [
        (p, match, float(value))
        for p, values in histories.items()
        for match, value in enumerate(values)
    ]
    scores_df = spark.createDataFrame(
        [*rows, (0, 1, 0.5)], ["player_id", "match_id", "performance"]
    )

    intervals = sorted(estimates.performance_intervals(scores_df).collect())
    assert [row.player_id for row in intervals] == sorted(histories)
    for row in intervals:
        values = histories[row.player_id]
        bounds = np.quantile(
            rng.choice(values, (10_000, len(values))).mean(axis=1),
            [0.02, 0.08, 0.92, 0.98],
        )
        assert (row.matches_played, row.mean_performance) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert bounds[0] - 1e-9 <= row.interval_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= row.interval_high <= bounds[3] + 1e-9
        assert values.min() <= row.interval_low <= row.interval_high <= values.max()
    assert (
        sorted(estimates.performance_intervals(scores_df.repartition(3)).collect())
        == intervals
    )


def test_stratum_draw_counts_follow_multinomial_distribution():
    sizes = np.array([1000, 10, 700, 990, 300])
    draws = np.array(
        [
            estimates.draws_from_stratum(-7, sizes, stratum)
            for stratum in range(len(sizes))
        ]
    )
    assert (draws.sum(axis=0) == sizes.sum()).all()
    assert draws.mean(axis=1) == pytest.approx(sizes, rel=0.03)
    assert draws.var(axis=1) == pytest.approx(
        sizes * (1 - sizes / sizes.sum()), rel=0.12
    )


@pytest.mark.parametrize("players", [1, 4, 600])
def test_nearest_neighbours_match_brute_force(spark, either_group_limit, players):
    """A third of the players share one point, a third form a tight cluster, and the rest are uniformly distributed."""
    rng = np.random.default_rng(players)
    points = rng.uniform(0, [1, 1.5, 1, 2], (players, 4))
    points[1::3] = 0
    points[2::3] = 0.5 + points[2::3] / 5000
    points = points.round(5)
    rows = [
        (player, *(float(value) or None for value in point))
        for player, point in enumerate(points)
    ]
    ratios_df = spark.createDataFrame(
        rows, "player_id BIGINT, " + ", ".join(f"{name} DOUBLE" for name in RATIOS)
    )

    neighbours = defaultdict(list)
    for row in sorted(similar_players(ratios_df).collect()):
        neighbours[row.player_id].append(row)
    for player, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        expected_distances = np.sort(np.delete(distances, player))[:5]
        neighbour_ids = [row.neighbour_id for row in neighbours[player]]
        assert [row.place for row in neighbours[player]] == list(
            range(1, len(expected_distances) + 1)
        )
        assert len(set(neighbour_ids) - {player}) == len(expected_distances)
        assert [row.distance for row in neighbours[player]] == pytest.approx(
            list(expected_distances), abs=1e-9
        )
        assert list(distances[neighbour_ids]) == pytest.approx(
            list(expected_distances), abs=1e-9
        )
