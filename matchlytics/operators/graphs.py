"""Graph algorithms: PageRank on passing networks and connected components of squads linked by transfers."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.events import filter_known_players
from matchlytics.operators.keyed import lookup_join
from matchlytics.operators.sequences import get_max_group_rows
from matchlytics.sources.storage import materialize, stored

DAMPING = 0.85

_TEAM_PLAYER = ["team_id", "player_id"]


def pass_centrality(network: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each player's PageRank in their team's passing network. Values sum to 1 per team.

    A typical team has a few hundred edges and is ranked within one task, so all iterations need only a
    single shuffle. Teams with too many edges for one task fall back to iterative joins.
    """
    edges = materialize(network.select("team_id", "passer_id", "receiver_id", "passes"))
    large_teams = (
        edges.groupBy("team_id")
        .count()
        .where(f"count > {get_max_group_rows(network.sparkSession)}")
    )
    if large_teams.isEmpty():
        return _pagerank_in_pandas(edges, iterations)
    small_team_ranks = _pagerank_in_pandas(
        lookup_join(edges, large_teams, ["team_id"], "left_anti"), iterations
    )
    return small_team_ranks.unionByName(
        _pagerank_with_joins(
            lookup_join(edges, large_teams, ["team_id"], "left_semi"), iterations
        )
    )


def _pagerank_in_pandas(edges: DataFrame, iterations: int) -> DataFrame:
    def rank_players(team_pdf: pd.DataFrame) -> pd.DataFrame:
        players, endpoints = np.unique(
            team_pdf[["passer_id", "receiver_id"]].to_numpy(), return_inverse=True
        )
        src, dst = endpoints.reshape(-1, 2).T
        passes = team_pdf["passes"].to_numpy()
        num_nodes = len(players)
        out_weight = np.bincount(src, passes, num_nodes)
        ranks = np.full(num_nodes, 1 / num_nodes)
        for _ in range(iterations):
            contributions = np.bincount(
                dst, ranks[src] * passes / out_weight[src], num_nodes
            )
            ranks = (1 - DAMPING) / num_nodes + DAMPING * (
                contributions + ranks[out_weight == 0].sum() / num_nodes
            )
        return pd.DataFrame(
            {
                "team_id": team_pdf["team_id"].iloc[0],
                "player_id": players,
                "centrality": ranks,
            }
        )

    return edges.groupBy("team_id").applyInPandas(
        rank_players, "team_id BIGINT, player_id BIGINT, centrality DOUBLE"
    )


def _pagerank_with_joins(edges: DataFrame, iterations: int) -> DataFrame:
    out_edges = stored(edges.withColumnRenamed("passer_id", "player_id"))
    nodes = (
        out_edges.selectExpr(
            "team_id",
            "stack(2, player_id, passes, receiver_id, 0L) AS (player_id, passes)",
        )
        .groupBy(*_TEAM_PLAYER)
        .agg(F.expr("sum(passes) AS made"))
    )
    team_sizes = nodes.groupBy("team_id").agg(F.expr("count(*) AS size"))
    nodes = stored(lookup_join(nodes, team_sizes, ["team_id"]))
    ranks = nodes.withColumn("centrality", F.expr("1 / size"))
    new_rank_sql = f"(1 - {DAMPING}D) / size + {DAMPING}D * (coalesce(handed, 0) + coalesce(unplaced, 0) / size)"
    for _ in range(iterations):
        contributions = (
            out_edges.join(ranks, _TEAM_PLAYER)
            .groupBy("team_id", F.expr("receiver_id AS player_id"))
            .agg(F.expr("sum(centrality * passes / made) AS handed"))
        )
        dangling_mass = (
            ranks.where("made = 0")
            .groupBy("team_id")
            .agg(F.expr("sum(centrality) AS unplaced"))
        )
        rank_inputs = lookup_join(
            nodes.join(contributions, _TEAM_PLAYER, "left"), dangling_mass, ["team_id"]
        )
        ranks = stored(
            rank_inputs.selectExpr(*nodes.columns, f"{new_rank_sql} AS centrality")
        )
    return ranks.select(*_TEAM_PLAYER, "centrality")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each non-root ``node`` to its ``root``, the component's lowest node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and long chains converge in logarithmically many iterations.
    """
    stars = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        stars = stored(stars.distinct())
        neighbours = stars.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        if _is_star_forest(neighbours):
            return stars
        # Large-star step: connect each node's higher neighbours to the minimum node in its neighbourhood.
        min_nodes = neighbours.groupBy("centre").agg(
            F.expr("least(centre, min(neighbour)) AS root")
        )
        large_star_edges = lookup_join(
            neighbours.where("neighbour > centre"), min_nodes, ["centre"], "inner"
        )
        large_star_edges = large_star_edges.selectExpr("neighbour AS node", "root")
        # Small-star step: connect each node and its lower neighbours to the minimum among them.
        min_nodes = large_star_edges.groupBy("node").agg(F.expr("min(root) AS lowest"))
        stars = lookup_join(large_star_edges, min_nodes, ["node"], "inner").selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )


def _is_star_forest(neighbours: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    not_converged = F.expr("count(*) > 1 AND min(neighbour) < centre AS unsettled")
    return neighbours.groupBy("centre").agg(not_converged).where("unsettled").isEmpty()


def linked_squad_groups(roster_entries: DataFrame) -> DataFrame:
    """Group players transitively connected by shared teams, using the lowest player id as ``group_id``.

    Each team is represented by its lowest player id (``anchor``). Only players with several teams
    connect anchors, so the graph has one edge per transfer rather than one per pair of teammates.
    """
    memberships = filter_known_players(roster_entries).select(*_TEAM_PLAYER).distinct()
    anchors = memberships.groupBy("team_id").agg(F.expr("min(player_id) AS anchor"))
    memberships = materialize(lookup_join(memberships, anchors, ["team_id"]))
    players = memberships.groupBy("player_id").agg(
        F.expr("min(anchor) AS node"),
        F.expr("count_if(anchor = player_id) AS anchored_teams"),
    )
    transfer_edges = lookup_join(memberships, players, ["player_id"]).selectExpr(
        "anchor AS a", "node AS b"
    )
    grouped = lookup_join(players, connected_components(transfer_edges), ["node"])
    grouped = grouped.selectExpr(
        "player_id", "coalesce(root, node) AS group_id", "anchored_teams"
    )
    sizes = grouped.groupBy("group_id").agg(
        F.expr("count(*) AS group_players"),
        F.expr("sum(anchored_teams) AS group_teams"),
    )
    return lookup_join(grouped, sizes, ["group_id"]).select(
        "player_id", "group_id", "group_players", "group_teams"
    )
