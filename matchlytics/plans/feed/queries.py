"""Queries that parse the captured feed or run a streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.functions.strict_json import allow_duplicate_keys
from matchlytics.jobs.recovery import recover_quarantine
from matchlytics.operators import records
from matchlytics.operators.keyed import repartition_small_scan
from matchlytics.plans.models.queries import TRAIN_CUTOFF_DATE
from matchlytics.sources.schemas import EVENT_COLUMNS
from matchlytics.sources.storage import new_scratch_path
from matchlytics.sources.tables import Tables
from matchlytics.streaming import (
    chances,
    ingest,
    live,
    monitoring,
    rosters,
    scoring,
    upserts,
)
from matchlytics.streaming.job import FeedJob


def feed_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's event lines into flat, typed rows."""
    events = records.extract_events(_load_parsed_feed(spark, data_dir))
    return records.flatten_events(events.select("line_no", *EVENT_COLUMNS))


def feed_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection reasons for each feed's invalid lines, for follow-up with the provider."""
    return records.build_rejection_report(_load_parsed_feed(spark, data_dir))


def feed_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events and match records from invalid lines and report where each was found."""
    feed_path = Tables(spark, data_dir).location("feed_lines")
    return recover_quarantine(
        spark, feed_path, new_scratch_path(spark, "recovery")
    ).inventory()


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events and matches into typed tables, quarantine the rest, and report each line's destination."""
    return _run_until_caught_up(ingest.FeedIngest, spark, data_dir)


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events, dropping redelivered copies but keeping corrections."""
    return _run_until_caught_up(ingest.EventDedup, spark, data_dir)


def per_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's ratios, discipline, contribution and performance per two-second window."""
    return _run_until_caught_up(scoring.PerBatchScores, spark, data_dir)


def contribution_stream_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's legacy contribution per two-second window."""
    return _run_until_caught_up(scoring.ContributionAsWritten, spark, data_dir)


def normalized_stream_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each window's legacy contributions by the playing time known as of that window."""
    return _run_until_caught_up(scoring.NormalizedAsWritten, spark, data_dir)


def per_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's match scores from the feed, weighted using the match's latest roster."""
    return _run_until_caught_up(scoring.PerMatchScores, spark, data_dir)


def roster_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one CSV roster per match from the feed's match records, and read the files back."""
    return _run_until_caught_up(rosters.RosterCsv, spark, data_dir)


def roster_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every match record's roster as JSON lines, and parse them back."""
    return _run_until_caught_up(rosters.RosterJson, spark, data_dir)


def event_roster_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its player's team and starter status, whether the match record arrives before or after it."""
    return _run_until_caught_up(rosters.EventRosterJoin, spark, data_dir)


def feed_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event archive with the feed's new and corrected events upserted."""
    return _run_until_caught_up(
        upserts.FeedEventsUpsert,
        spark,
        data_dir,
        archive=Tables(spark, data_dir).events,
    )


def incremental_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the archive's match scores, recomputing only the matches affected by the feed."""
    return _run_until_caught_up(
        upserts.IncrementalScoreRefresh,
        spark,
        data_dir,
        archive=Tables(spark, data_dir).events,
    )


def player_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running score over the feed, starting from the register's initial score of 0."""
    return _run_until_caught_up(
        live.PlayerTotals, spark, data_dir, players=Tables(spark, data_dir).players
    )


def live_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten single-match performances per feed."""
    return _run_until_caught_up(live.LiveLeaderboard, spark, data_dir)


def live_win_probability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive and predict live home win, draw and away win probabilities every 15 match minutes."""
    tables = Tables(spark, data_dir)
    training_kwargs = {
        "archive": tables.events,
        "records": tables.records,
        "train_before": TRAIN_CUTOFF_DATE,
    }
    return _run_until_caught_up(
        chances.LiveWinProbability, spark, data_dir, **training_kwargs
    )


def team_momentum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's activity over 15-minute sliding windows of match time."""
    return _run_until_caught_up(live.TeamMomentum, spark, data_dir)


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, match records and invalid lines per feed and two-second window."""
    return _run_until_caught_up(monitoring.FeedHealth, spark, data_dir)


def match_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match's delivery into bursts, using the feed's five-second pause as the session gap."""
    return _run_until_caught_up(monitoring.MatchBursts, spark, data_dir)


def late_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order events within each match period, with the latest event time seen before they arrived."""
    return _run_until_caught_up(monitoring.LateEvents, spark, data_dir)


def _load_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return records.parse_feed(
        repartition_small_scan(Tables(spark, data_dir).feed, "line_no")
    )


def _run_until_caught_up(
    job_cls: type[FeedJob], spark: SparkSession, data_dir: str, **job_kwargs
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, job_cls.__name__)
    feed_path = Tables(spark, data_dir).location("feed_lines")
    return job_cls(spark, f"{scratch_dir}/output", **job_kwargs).catch_up(
        feed_path, f"{scratch_dir}/checkpoint"
    )
