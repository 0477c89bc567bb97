"""Jobs that score the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators.careers import team_spells
from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.keyed import lookup_join
from matchlytics.operators.players import build_season_profiles
from matchlytics.operators.rosters import with_playing_time
from matchlytics.operators.scores import compute_match_scores
from matchlytics.operators.versions import first_records
from matchlytics.sources.outputs import SnapshotTable
from matchlytics.sources.tables import read_table


def backfill_scores(
    spark: SparkSession, events: str, records: str, output: str
) -> DataFrame:
    """Write player match scores partitioned by competition, and quarantine events missing a match or player id."""
    events_df = read_table(spark, "match_events", events)
    matches = first_records(read_table(spark, "match_records", records))
    SnapshotTable(spark, f"{output}/unscored_events").publish(
        events_df.filter("match_id IS NULL OR player_id IS NULL")
    )

    match_info = matches.select("match_id", "competition_id", "kickoff")
    scores = lookup_join(
        with_playing_time(compute_match_scores(events_df), matches),
        match_info,
        ["match_id"],
    ).select(
        *MATCH_PLAYER,
        "competition_id",
        "kickoff",
        "team_id",
        "contribution",
        "weight",
        "normalized_contribution",
        "performance",
    )
    return SnapshotTable(spark, f"{output}/scores").publish(
        scores, partition_by=["competition_id"]
    )


def publish_profiles(
    spark: SparkSession, events: str, players: str, output: str
) -> DataFrame:
    """Write one season profile per player."""
    scores = compute_match_scores(read_table(spark, "match_events", events))
    profiles = build_season_profiles(scores, read_table(spark, "players", players))
    return SnapshotTable(spark, f"{output}/profiles").publish(profiles)


def publish_team_spells(
    spark: SparkSession, events: str, records: str, output: str
) -> DataFrame:
    """Write each player's team history (one row per spell), which the register does not track."""
    scores = compute_match_scores(read_table(spark, "match_events", events))
    spells = team_spells(scores, read_table(spark, "match_records", records))
    return SnapshotTable(spark, f"{output}/spells").publish(spells)
