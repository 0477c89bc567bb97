"""Ingestion, compaction, replay and validation of the archives and the player register."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.functions.strict_json import allow_duplicate_keys
from matchlytics.functions.tags import tag_ids
from matchlytics.jobs.archives import build_feed, compact_archive, load_archive
from matchlytics.jobs.register import load_register, upsert_register
from matchlytics.jobs.replay import replay_archive
from matchlytics.operators import matches, quality, replay
from matchlytics.operators.archives import list_elements
from matchlytics.operators.events import FLAG_SOURCES
from matchlytics.operators.keyed import repartition_small_scan
from matchlytics.operators.records import extract_events, parse_feed
from matchlytics.sources.storage import new_scratch_path
from matchlytics.sources.tables import Tables


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON archive files into typed tables and list every ingested element."""
    archive = load_archive(
        spark,
        Tables(spark, data_dir).location("archive_files"),
        new_scratch_path(spark, "archive"),
    )
    return list_elements(archive.events(), archive.matches())


def archive_feed_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives as a mixed feed and return its lines. A match's record precedes each run of its events."""
    table_path = Tables(spark, data_dir).location
    output_dir = new_scratch_path(spark, "feed")
    return build_feed(
        spark,
        table_path("match_events"),
        table_path("match_records"),
        output_dir,
        compression="gzip",
    )


def archive_replay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON archives, replay them as a mixed feed, and compute scores per player and match."""
    scratch_dir = new_scratch_path(spark, "replay")
    archive_path = Tables(spark, data_dir).location("archive_files")
    return replay_archive(
        spark, archive_path, f"{scratch_dir}/checkpoint", f"{scratch_dir}/output"
    )


def event_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event archive, keeping the latest version of each event and flagging corrections."""
    deduped = compact_archive(
        spark,
        Tables(spark, data_dir).location("match_events"),
        new_scratch_path(spark, "compacted"),
    )
    return deduped.select(
        "seq",
        "event_uid",
        "match_id",
        "player_id",
        "event_code",
        tag_ids().alias("tag_ids"),
        "versions",
        "corrected",
    )


def events_with_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every event with its match details, where available."""
    tables = Tables(spark, data_dir)
    match_cols = (
        "record_seq",
        "competition_id",
        "gameweek",
        "kickoff",
        "venue",
        "side",
    )
    return matches.events_with_match(tables.events, tables.records).select(
        "seq", "match_id", "player_id", *match_cols
    )


def match_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous runs of same-match events in each archive file, to identify fragmented matches."""
    return replay.find_match_runs(Tables(spark, data_dir).events)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with data quality issues that affect scores, by archive file and issue type."""
    tables = Tables(spark, data_dir)
    return quality.event_quality_report(tables.events, tables.records, tables.players)


def roster_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roster errors that cause incorrect playing-time weights."""
    return quality.roster_validation(Tables(spark, data_dir).records)


def roster_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted players and unused substitutes that have events, and players with mismatched goal counts."""
    tables = Tables(spark, data_dir)
    return quality.roster_event_reconciliation(tables.events, tables.records)


def feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the archive per match, reporting events that differ or are missing from either."""
    tables = Tables(spark, data_dir)
    allow_duplicate_keys(spark)
    feed_events = extract_events(
        parse_feed(repartition_small_scan(tables.feed, "line_no")),
        ["event_uid", "player_id", *FLAG_SOURCES],
    )
    return quality.feed_archive_reconciliation(tables.events, feed_events)


def player_register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player register CSV and assign every valid row an initial score of 0."""
    return load_register(
        spark,
        Tables(spark, data_dir).location("player_csv_lines"),
        new_scratch_path(spark, "register"),
    )


def player_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming CSV into the player register and report the outcome for each player."""
    table_path = Tables(spark, data_dir).location
    return upsert_register(
        spark,
        table_path("players"),
        table_path("player_csv_lines"),
        new_scratch_path(spark, "register"),
    )
