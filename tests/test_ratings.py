"""Test iterative ratings and graph metrics against pure Python reference implementations."""

import datetime
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from matchlytics.operators import graphs, ratings
from matchlytics.operators.threat import compute_expected_threat
from matchlytics.sources.tables import Tables
from tests.builders import NOON
from tests.support import assert_same_rows, get_expected_rows


def test_elo_updates_use_start_of_day_ratings(spark):
    rng = Random(1)
    kickoffs = [
        None,
        *(NOON + datetime.timedelta(hours=rng.randrange(170)) for _ in range(40)),
    ]
    results = [
        (
            match_id,
            1,
            kickoff,
            *rng.sample("abcdefg", 2),
            rng.randrange(3),
            rng.randrange(3),
        )
        for match_id, kickoff in enumerate(kickoffs)
    ]
    elo, expected = defaultdict(lambda: 1500.0), []
    for day in sorted({kickoff.date() for kickoff in kickoffs if kickoff}):
        deltas_by_team = defaultdict(list)
        for _, _, kickoff, home, away, home_goals, away_goals in results:
            if kickoff and kickoff.date() == day:
                home_result = (
                    0.5 if home_goals == away_goals else float(home_goals > away_goals)
                )
                delta = 20 * (
                    home_result - 1 / (1 + 10 ** ((elo[away] - elo[home]) / 400))
                )
                deltas_by_team[home].append(delta)
                deltas_by_team[away].append(-delta)
        for team, deltas in deltas_by_team.items():
            row = {
                "team_id": team,
                "match_day": day,
                "played": len(deltas),
                "rating_before": elo[team],
            }
            elo[team] += sum(deltas)
            expected.append({**row, "rating_after": elo[team]})

    schema = """match_id BIGINT, competition_id BIGINT, kickoff TIMESTAMP_NTZ,
                home_team STRING, away_team STRING, home_goals BIGINT, away_goals BIGINT"""
    assert_same_rows(
        ratings.compute_elo_ratings(spark.createDataFrame(results, schema)), expected
    )


def test_duel_strengths_including_unbeaten_and_winless_players(spark):
    records = [
        (1, 2, 5, 5, 0, 0),
        (1, 3, 2, 2, 0, 0),
        (2, 3, 7, 2, 3, 2),
        (3, 4, 3, 3, 0, 0),
        (8, 9, 1, 0, 0, 1),
    ]
    points, duel_counts = Counter(), defaultdict(dict)
    for a, b, duels, a_wins, b_wins, undecided in records:
        points.update({a: a_wins + undecided / 2, b: b_wins + undecided / 2})
        duel_counts[a][b] = duel_counts[b][a] = duels
    strength = dict.fromkeys(duel_counts, 1.0)
    for _ in range(20):
        exposure = {
            p: sum(n / (strength[p] + strength[q]) for q, n in duel_counts[p].items())
            for p in duel_counts
        }
        strength = {
            p: (points[p] + 1) / (2 / (strength[p] + 1) + exposure[p])
            for p in duel_counts
        }

    duels_df = spark.createDataFrame(
        records, ["player_a", "player_b", "duels", "a_wins", "b_wins", "undecided"]
    )
    expected = [
        {
            "player_id": player,
            "duels": sum(duel_counts[player].values()),
            "duel_points": points[player],
            "strength": value,
        }
        for player, value in strength.items()
    ]
    assert_same_rows(ratings.fit_duel_strengths(duels_df), expected)


def test_pass_centrality_handles_source_and_sink_nodes(spark, either_group_limit):
    rng, iterations = Random(2), 4
    all_edges = [
        (1, a, b, rng.randrange(1, 9)) for a in range(7) for b in range(1, 9) if a != b
    ]
    all_edges += [(2, 3, 2**60 + 1, 4), (2, 2**60, 3, 1)]
    expected = []
    for team in (1, 2):
        edges = [edge[1:] for edge in all_edges if edge[0] == team]
        players = {player for edge in edges for player in edge[:2]}
        out_weight = {
            player: sum(n for a, _, n in edges if a == player) for player in players
        }
        rank = dict.fromkeys(players, 1 / len(players))
        for _ in range(iterations):
            base_rank = (
                0.15
                + 0.85
                * sum(rank[player] for player in players if not out_weight[player])
            ) / len(players)
            rank = {
                p: base_rank
                + 0.85 * sum(rank[a] * n / out_weight[a] for a, b, n in edges if b == p)
                for p in players
            }
        expected += [
            {"team_id": team, "player_id": player, "centrality": value}
            for player, value in rank.items()
        ]

    network_df = spark.createDataFrame(
        all_edges, ["team_id", "passer_id", "receiver_id", "passes"]
    )
    assert_same_rows(graphs.pass_centrality(network_df, iterations), expected)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((9, leaf) for leaf in range(-3, 9)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    roots = graphs.connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect()
    assert sorted(roots) == [
        *((n, -3) for n in range(-2, 10)),
        (61, 60),
        *((n, 100) for n in range(101, 160)),
    ]


def test_connected_components_with_many_iterations_does_not_stall_planner(spark):
    edges_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    min_node_id = edges_df.selectExpr("min(least(a, b))").first()[0]
    assert graphs.connected_components(edges_df).groupBy("root").count().collect() == [
        (min_node_id, 50_000)
    ]


def test_squads_are_linked_by_shared_players_except_player_id_zero(spark):
    squads = {
        "a": [5, 6],
        "b": [6, 7, 7],
        "c": [7, 2, 0],
        "d": [0, 3, 4],
        "D": [9],
        "e": [0],
    }
    roster_rows = [
        (team, player) for team, players in squads.items() for player in players
    ]
    entries_df = spark.createDataFrame(roster_rows, ["team_id", "player_id"])
    expected = [
        (2, 2, 4, 3),
        (3, 3, 2, 1),
        (4, 3, 2, 1),
        (5, 2, 4, 3),
        (6, 2, 4, 3),
        (7, 2, 4, 3),
        (9, 9, 1, 1),
    ]
    assert sorted(graphs.linked_squad_groups(entries_df).collect()) == expected


def test_expected_threat(spark, messy_dir):
    def get_grid_cell(event, index):
        position = [*(event["positions"] or []), None, None][index]
        if position and all(
            value is not None and 0 <= value <= 100 for value in position.values()
        ):
            return min(position["x"] // 10, 9), min(position["y"] // 10, 9)
        return None

    actions = Counter()
    goals = Counter()
    targets = defaultdict(list)
    for event in get_expected_rows("current_events", messy_dir):
        if event["event_code"] in (8, 10) and (origin := get_grid_cell(event, 0)):
            actions[origin] += 1
            goals[origin] += event["scored"]
            if event["event_code"] == 8 and 1801 in event["tag_ids"]:
                targets[origin].append(get_grid_cell(event, 1))
    threat = {}
    for _ in range(10):
        threat = {
            cell: (goals[cell] + sum(threat.get(dst, 0) for dst in targets[cell]))
            / actions[cell]
            for cell in actions
        }

    expected = [
        {
            "cell_x": cell[0],
            "cell_y": cell[1],
            "actions": actions[cell],
            "goals": goals[cell],
            "threat": threat[cell],
        }
        for cell in actions
    ]
    assert_same_rows(compute_expected_threat(Tables(spark, messy_dir).events), expected)
