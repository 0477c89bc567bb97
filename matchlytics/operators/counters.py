"""Event counters from which all scores are derived, computed in a single aggregation.

Counts are additive, so they can be summed across matches, teams or micro-batches. Ratios are never summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.events import with_event_flags

MATCH_PLAYER = ("match_id", "player_id")

# Maps each counter to the SQL predicate that an event must satisfy to be counted.
SCORE_COUNTERS = {
    "accurate_normal_passes": "is_pass AND accurate AND NOT key_pass",
    "accurate_key_passes": "is_pass AND accurate AND key_pass",
    "normal_passes": "is_pass AND NOT key_pass",
    "key_passes": "is_pass AND key_pass",
    "duels_neutral": "duel_neutral",
    "duels_won": "duel_won",
    "duels": "is_duel",
    "shots_on_target": "is_shot AND accurate",
    "shots_off_target": "is_shot AND inaccurate",
    "shot_goals": "is_shot AND accurate AND goal",
    "shots": "is_shot",
    "inaccurate_free_kicks": "is_free_kick AND inaccurate",
    "accurate_free_kicks": "is_free_kick AND accurate",
    "penalty_goals": "penalty_goal",
    "fouls": "is_foul",
    "own_goals": "own_goal",
}

COUNTERS = {
    **SCORE_COUNTERS,
    "duels_neutral_by_first_tag": "duel_neutral_by_first_tag",
    "duels_won_by_first_tag": "duel_won_by_first_tag",
    "passes": "is_pass",
    "free_kicks": "is_free_kick",
    "goals": "scored",
    "events": "true",
}


def count_columns() -> list[Column]:
    """Return aggregate expressions that compute each counter from flagged events."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in COUNTERS.items()
    ]


def total_columns() -> list[Column]:
    """Return aggregate expressions that sum each counter column."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNTERS]


def count_events(events: DataFrame, keys: Sequence[str] = MATCH_PLAYER) -> DataFrame:
    """Compute all counters by ``keys`` for a batch or streaming DataFrame. Events with a null key are ignored."""
    return _flag_keyed_events(events, keys).groupBy(*keys).agg(*count_columns())


def add_events(
    counters: DataFrame, events: DataFrame, keys: Sequence[str] = MATCH_PLAYER
) -> DataFrame:
    """Increment the counters with new events in a single shuffle. Events with a null key are ignored."""
    increment_exprs = (
        f"IF({condition}, 1L, 0L) AS {name}" for name, condition in COUNTERS.items()
    )
    return merge_counters(
        keys,
        _flag_keyed_events(events, keys).selectExpr(*keys, *increment_exprs),
        counters,
    )


def merge_counters(
    keys: Sequence[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Union one or more counter DataFrames and sum them by ``keys``."""
    combined = first.selectExpr(*keys, *COUNTERS)
    for other in others:
        combined = combined.unionByName(other.selectExpr(*keys, *COUNTERS))
    return combined.groupBy(*keys).agg(*total_columns())


def negate_counters(counters: DataFrame) -> DataFrame:
    """Negate all counters, so that merging the result retracts the corresponding events."""
    return counters.withColumns({name: F.expr(f"-{name}") for name in COUNTERS})


def _flag_keyed_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_event_flags(
        events.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    )
