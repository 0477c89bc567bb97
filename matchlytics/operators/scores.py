"""Player scores from counters: four ratios, their mean (contribution) and the penalty-adjusted mean (performance).

Scores are row-level projections of the counters, so they need no joins and also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics import rules
from matchlytics.codes import EventCode
from matchlytics.functions.rounding import rounded_sort_key, round_score, sum_scores
from matchlytics.operators.counters import MATCH_PLAYER, count_events, merge_counters
from matchlytics.operators.events import events_of_type
from matchlytics.operators.keyed import lookup_join
from matchlytics.rules import Profile
from matchlytics.sources.storage import stored

RATIOS = (
    "pass_accuracy",
    "duel_effectiveness",
    "shot_effectiveness",
    "free_kick_effectiveness",
)

_SCORABLE_AS_WRITTEN = "passes > 0 AND duels > 0 AND shots_on_target > 0"


def pass_accuracy() -> Column:
    """Return the fraction of accurate passes, with key passes weighted double."""
    successes = (
        f"accurate_normal_passes + {rules.KEY_PASS_WEIGHT} * accurate_key_passes"
    )
    return _safe_ratio(
        successes, f"normal_passes + {rules.KEY_PASS_WEIGHT} * key_passes"
    )


def duel_effectiveness(profile: Profile = Profile.INTENDED) -> Column:
    """Return the fraction of duels won, counting a neutral duel as half a win."""
    suffix = "_by_first_tag" if profile == Profile.AS_WRITTEN else ""
    return _safe_ratio(
        f"duels_won{suffix} + {rules.NEUTRAL_DUEL_WEIGHT}D * duels_neutral{suffix}",
        "duels",
    )


def shot_effectiveness(profile: Profile = Profile.INTENDED) -> Column:
    """Return the fraction of shots scored, counting any other shot on target as half a goal."""
    attempts = (
        "IF(shots_on_target > 0, shots, 0)"
        if profile == Profile.AS_WRITTEN
        else "shots"
    )
    return _safe_ratio(
        f"shot_goals + {rules.SAVED_SHOT_WEIGHT}D * (shots_on_target - shot_goals)",
        attempts,
    )


def free_kick_effectiveness(profile: Profile = Profile.INTENDED) -> Column:
    """Return the ratio of accurate free kicks to attempts. A scored penalty counts twice, so the range is 0 to 2."""
    attempts = "accurate_free_kicks + inaccurate_free_kicks"
    if profile == Profile.AS_WRITTEN:
        attempts = f"IF(accurate_free_kicks > 0, {attempts}, 0)"
    return _safe_ratio("accurate_free_kicks + penalty_goals", attempts)


def with_ratios(counters: DataFrame, profile: Profile = Profile.INTENDED) -> DataFrame:
    """Add the four ratio columns. A ratio is null when there are no attempts.

    Under ``AS_WRITTEN``, the shot and free-kick ratios are also null when no attempt is accurate.
    """
    ratios = (
        pass_accuracy(),
        duel_effectiveness(profile),
        shot_effectiveness(profile),
        free_kick_effectiveness(profile),
    )
    return counters.withColumns(dict(zip(RATIOS, ratios, strict=True)))


def compute_player_metrics(
    counters: DataFrame, profile: Profile = Profile.INTENDED
) -> DataFrame:
    """Compute the four ratios. Under ``AS_WRITTEN``, players missing any ratio are dropped."""
    if profile == Profile.AS_WRITTEN:
        counters = counters.filter(
            f"{_SCORABLE_AS_WRITTEN} AND accurate_free_kicks > 0"
        )
    return with_ratios(counters, profile)


def with_scores(counters: DataFrame, profile: Profile = Profile.INTENDED) -> DataFrame:
    """Add the ratios, ``contribution`` and ``performance``. Under ``AS_WRITTEN``, unscorable players get nulls."""
    if profile == Profile.AS_WRITTEN:
        terms, penalty_factor = RATIOS[:3], "1"
    else:
        terms = [f"coalesce({ratio}, 0)" for ratio in RATIOS]
        penalty_factor = (
            f"1 - {rules.FOUL_PENALTY}D * fouls - {rules.OWN_GOAL_PENALTY}D * own_goals"
        )
    # Subtotals are rounded, but the final sum is not: its least significant bit determines how
    # near-ties round after dividing by four.
    return (
        with_ratios(counters, profile)
        .withColumn("ratio_sum", sum_scores(terms[:-1]) + F.expr(terms[-1]))
        .withColumn("contribution", round_score(f"ratio_sum / {len(RATIOS)}"))
        .withColumn("performance", F.expr(f"contribution * ({penalty_factor})"))
        .drop("ratio_sum")
    )


def score_counters(
    counters: DataFrame, profile: Profile = Profile.INTENDED
) -> DataFrame:
    """Filter to the rows that can be scored under the profile and add their scores."""
    if profile == Profile.AS_WRITTEN:
        counters = counters.filter(_SCORABLE_AS_WRITTEN)
    return with_scores(counters, profile)


def compute_match_scores(
    events: DataFrame, profile: Profile = Profile.INTENDED
) -> DataFrame:
    """Compute counters and scores per match and player, using one scan and one shuffle of partial counts."""
    return score_counters(count_events(events), profile)


def build_passing_report(events: DataFrame) -> DataFrame:
    """Return pass counts and accuracy per match for each player with at least one pass."""
    counters = count_events(events_of_type(events, EventCode.PASS))
    return counters.select(
        *MATCH_PLAYER,
        "normal_passes",
        "key_passes",
        pass_accuracy().alias("pass_accuracy"),
    )


def build_duel_report(events: DataFrame) -> DataFrame:
    """Return duel counts and effectiveness under both profiles, per match for each player with at least one duel."""
    return count_events(events_of_type(events, EventCode.DUEL)).select(
        *MATCH_PLAYER,
        "duels",
        "duels_won",
        "duels_neutral",
        duel_effectiveness().alias("duel_effectiveness"),
        duel_effectiveness(Profile.AS_WRITTEN).alias("duel_effectiveness_as_written"),
    )


def build_shooting_report(
    events: DataFrame, profile: Profile = Profile.INTENDED
) -> DataFrame:
    """Return shot counts and effectiveness per match and player, dropping rows with a null ratio."""
    report = count_events(events_of_type(events, EventCode.SHOT)).select(
        *MATCH_PLAYER,
        "shots",
        "shots_on_target",
        "shots_off_target",
        "shot_goals",
        F.expr("shots_on_target - shot_goals AS on_target_non_goals"),
        shot_effectiveness(profile).alias("shot_effectiveness"),
    )
    return report.filter("shot_effectiveness IS NOT NULL")


def build_free_kick_report(
    events: DataFrame, profile: Profile = Profile.INTENDED
) -> DataFrame:
    """Return free-kick counts and effectiveness per match and player, dropping rows with a null ratio."""
    report = count_events(events_of_type(events, EventCode.FREE_KICK)).select(
        *MATCH_PLAYER,
        "accurate_free_kicks",
        "inaccurate_free_kicks",
        "penalty_goals",
        free_kick_effectiveness(profile).alias("free_kick_effectiveness"),
    )
    return report.filter("free_kick_effectiveness IS NOT NULL")


def compare_profiles(counters: DataFrame) -> DataFrame:
    """Compute scores under both profiles and add a ``verdict`` comparing ``INTENDED`` to ``AS_WRITTEN`` performance."""
    legacy_scores = with_scores(counters, Profile.AS_WRITTEN).withColumnsRenamed(
        {
            "contribution": "contribution_as_written",
            "performance": "performance_as_written",
        }
    )
    delta = rounded_sort_key("performance", 8) - rounded_sort_key(
        "performance_as_written", 8
    )
    verdict = (
        F.when(delta > 0, "higher")
        .when(delta < 0, "lower")
        .when(delta == 0, "same")
        .otherwise("dropped")
    )
    return with_scores(legacy_scores, Profile.INTENDED).withColumn("verdict", verdict)


def compute_contribution_by_match(events: DataFrame) -> DataFrame:
    """Compute each player's contribution pooled across all matches and join it to their per-match event counts."""
    counters = stored(count_events(events))
    overall_scores = score_counters(merge_counters(["player_id"], counters)).select(
        "player_id", "contribution"
    )
    return lookup_join(
        counters.select("player_id", "match_id", "events"),
        overall_scores,
        ["player_id"],
    )


def _safe_ratio(successes: str, attempts: str) -> Column:
    return round_score(f"try_divide({successes}, {attempts})")
