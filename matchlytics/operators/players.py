"""Season-level player statistics, built on the per-match ``scores`` of :mod:`matchlytics.operators.scores`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import UNKNOWN_PLAYER
from matchlytics.functions.rounding import rounded_sort_key
from matchlytics.operators.counters import MATCH_PLAYER, count_events, total_columns
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.keyed import (
    first_per_key,
    lookup_join,
    top_per_key,
    with_rank_counts,
)
from matchlytics.operators.matches import with_match_details
from matchlytics.operators.rosters import compute_player_minutes, with_playing_time
from matchlytics.operators.scores import RATIOS, with_ratios
from matchlytics.operators.versions import first_records, get_registered_players
from matchlytics.rules import MATCH_MINUTES

PER_90_COUNTERS = ("passes", "key_passes", "duels_won", "shots", "goals", "fouls")


def aggregate_season_counters(events: DataFrame) -> DataFrame:
    """Aggregate each known player's event counters across all matches."""
    return count_events(
        filter_known_players(events).filter("match_id IS NOT NULL"), ["player_id"]
    )


def with_player_attributes(
    df: DataFrame, players: DataFrame, *attributes: str
) -> DataFrame:
    """Add player attributes with a many-to-one left join. Attributes are null for unregistered players."""
    return lookup_join(df, get_registered_players(players, *attributes), ["player_id"])


def build_season_profiles(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Build one row per player with name, role, season totals, pooled ratios and mean match performance."""
    totals = (
        filter_known_players(scores)
        .groupBy("player_id")
        .agg(
            *total_columns(),
            F.expr("count(*) AS matches_played"),
            F.expr("avg(performance) AS mean_performance"),
        )
    )
    attributes = ("player_name", "player_role")
    profiles = with_ratios(totals).join(
        get_registered_players(players, *attributes), "player_id", "left"
    )
    return profiles.select(
        "player_id",
        *attributes,
        "matches_played",
        "goals",
        "fouls",
        "own_goals",
        *RATIOS,
        "mean_performance",
    )


def role_percentiles(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the percent rank of each player's season ratios among players with the same role."""
    ratios = (
        with_ratios(aggregate_season_counters(events))
        .join(get_registered_players(players, "player_role"), "player_id")
        .filter("player_role IS NOT NULL")
        .unpivot(["player_id", "player_role"], list(RATIOS), "metric", "ratio")
        .filter("ratio IS NOT NULL")
    )
    return with_rank_counts(ratios, ["player_role", "metric"], ["ratio"]).selectExpr(
        "player_id",
        "metric",
        "player_role",
        "ratio",
        "peers",
        "ahead / greatest(peers - 1, 1) AS percentile",
    )


def role_leaderboard(
    scores: DataFrame, records: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` players by total performance for each competition and role."""
    totals = (
        with_match_details(filter_known_players(scores), records, "competition_id")
        .groupBy("competition_id", "player_id")
        .agg(
            F.expr("count(*) AS matches_played"),
            F.expr("sum(performance) AS total_performance"),
        )
    )
    candidates = with_player_attributes(
        totals, players, "player_name", "player_role"
    ).filter("player_role IS NOT NULL")
    order_by = [rounded_sort_key("total_performance", 8).desc(), "player_id"]
    return top_per_key(
        candidates, ["competition_id", "player_role"], order_by, limit
    ).select(
        "competition_id",
        "player_role",
        "place",
        "player_id",
        "player_name",
        "matches_played",
        "total_performance",
    )


def player_of_the_match(
    scores: DataFrame, records: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the player on each match's roster with the highest contribution weighted by playing time."""
    candidates = with_playing_time(
        filter_known_players(scores), first_records(records), "inner"
    ).filter("weight > 0")
    best = first_per_key(
        candidates,
        ["match_id"],
        [rounded_sort_key("normalized_contribution", 9).desc(), "player_id"],
    )
    return with_player_attributes(best, players, "player_name").select(
        *MATCH_PLAYER, "player_name", "team_id", "normalized_contribution"
    )


def per_90_rates(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each player's rates per 90 minutes over the matches they played, excluding matches with no events."""
    appearances = (
        filter_known_players(compute_player_minutes(first_records(records)))
        .filter("minutes > 0")
        .groupBy(*MATCH_PLAYER)
        .agg(F.expr("sum(minutes) AS minutes"))
    )
    # Events with a null player_id are not credited to any player, but still count towards the match's event total.
    counters = count_events(events.fillna({"player_id": UNKNOWN_PLAYER}))
    rate_exprs = (
        F.expr(
            f"{MATCH_MINUTES} * coalesce(sum({name}), 0) / sum(minutes) AS {name}_per_90"
        )
        for name in PER_90_COUNTERS
    )
    return (
        appearances.join(counters, list(MATCH_PLAYER), "full")
        .withColumn("match_events", F.expr("sum(events) OVER (PARTITION BY match_id)"))
        .filter("minutes > 0 AND match_events > 0")
        .groupBy("player_id")
        .agg(F.expr("sum(minutes) AS minutes"), *rate_exprs)
    )
