"""Player scores from the event archive.

Unless stated otherwise, each query returns one row per match and player, ignores events where either
ID is null, and includes duplicate events and the unidentified player (ID 0).
"""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs.scores import backfill_scores
from matchlytics.operators import scores
from matchlytics.operators.counters import MATCH_PLAYER, SCORE_COUNTERS, count_events
from matchlytics.operators.events import label_events
from matchlytics.operators.rosters import with_playing_time
from matchlytics.operators.scores import RATIOS
from matchlytics.operators.versions import first_records
from matchlytics.rules import Profile
from matchlytics.sources.storage import new_scratch_path
from matchlytics.sources.tables import Tables


def event_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's kind and outcome flags, for selecting passes, duels, shots on target or scored penalties."""
    tag_columns = ("accurate", "inaccurate", "key_pass", "goal", "own_goal")
    outcome_columns = ("pass_class", "duel_won", "duel_neutral", "penalty_goal")
    return label_events(Tables(spark, data_dir).events).select(
        "seq", "event_kind", *tag_columns, *outcome_columns
    )


def player_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen event counts from which all scores are derived."""
    return count_events(Tables(spark, data_dir).events).select(
        *MATCH_PLAYER, *SCORE_COUNTERS
    )


def pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass accuracy for players with at least one pass. Key passes count double."""
    return scores.build_passing_report(Tables(spark, data_dir).events)


def duel_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duel effectiveness for players with a duel, under both the all-tags and legacy first-tag rules."""
    return scores.build_duel_report(Tables(spark, data_dir).events)


def shot_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shot counts and effectiveness for players with at least one shot."""
    return scores.build_shooting_report(Tables(spark, data_dir).events)


def shot_effectiveness_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shot counts and effectiveness under the legacy rule, which requires a shot on target."""
    return scores.build_shooting_report(
        Tables(spark, data_dir).events, Profile.AS_WRITTEN
    )


def free_kick_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's effectiveness on free kicks and penalties with a known outcome."""
    return scores.build_free_kick_report(Tables(spark, data_dir).events)


def free_kick_effectiveness_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free-kick effectiveness under the legacy rule, which requires an accurate free kick."""
    return scores.build_free_kick_report(
        Tables(spark, data_dir).events, Profile.AS_WRITTEN
    )


def player_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foul and own-goal counts for players with at least one event, including zero counts."""
    return count_events(Tables(spark, data_dir).events).select(
        *MATCH_PLAYER, "fouls", "own_goals"
    )


def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main scores: four ratios, contribution (their mean) and performance (contribution less deductions)."""
    scores_df = scores.compute_match_scores(Tables(spark, data_dir).events)
    return scores_df.select(
        *MATCH_PLAYER, *RATIOS, "contribution", "fouls", "own_goals", "performance"
    )


def player_performance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy contribution and performance for players with a pass, a duel and a shot on target."""
    scores_df = scores.compute_match_scores(
        Tables(spark, data_dir).events, Profile.AS_WRITTEN
    )
    return scores_df.select(*MATCH_PLAYER, *RATIOS[:3], "contribution", "performance")


def player_metrics_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four legacy ratios for players who have all four."""
    counters = count_events(Tables(spark, data_dir).events)
    return scores.compute_player_metrics(counters, Profile.AS_WRITTEN).select(
        *MATCH_PLAYER, *RATIOS
    )


def score_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores under the legacy and intended formulas, for review before switching profiles."""
    score_columns = (
        "contribution",
        "performance",
        "contribution_as_written",
        "performance_as_written",
    )
    return scores.compare_profiles(count_events(Tables(spark, data_dir).events)).select(
        *MATCH_PLAYER, *score_columns, "verdict"
    )


def contribution_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's overall contribution, repeated for every match they appeared in."""
    return scores.compute_contribution_by_match(Tables(spark, data_dir).events)


def contribution_with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's match contribution with their team and playing-time weight."""
    tables = Tables(spark, data_dir)
    weighted_df = with_playing_time(
        scores.compute_match_scores(tables.events),
        first_records(tables.records),
        "inner",
    )
    return weighted_df.select(*MATCH_PLAYER, "team_id", "weight", "contribution")


def archive_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for the whole archive into a table partitioned by competition, and return that table."""
    location = Tables(spark, data_dir).location
    return backfill_scores(
        spark,
        location("match_events"),
        location("match_records"),
        new_scratch_path(spark, "scores"),
    )
