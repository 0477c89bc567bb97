"""Roster and playing-time queries. Match records are deduplicated by keeping the first one loaded."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators import rosters
from matchlytics.operators.versions import first_records
from matchlytics.sources.tables import Tables

_ROSTER_ENTRY_COLUMNS = ("match_id", "roster_pos", "team_id", "player_id")


def match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested rosters to one row per roster entry."""
    return rosters.explode_rosters(_load_match_records(spark, data_dir)).select(
        *_ROSTER_ENTRY_COLUMNS, "is_starter", "goals"
    )


def playing_time_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's playing-time weight under the intended and legacy rules."""
    return rosters.explode_rosters(_load_match_records(spark, data_dir)).select(
        *_ROSTER_ENTRY_COLUMNS, "weight", "weight_as_written"
    )


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's start minute, end minute and minutes played."""
    return rosters.compute_player_minutes(_load_match_records(spark, data_dir))


def roster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's map of player to weight and team, flattened to one row per player."""
    lookups = rosters.build_roster_lookup(_load_match_records(spark, data_dir))
    entries = lookups.selectExpr(
        "match_id", "inline(map_entries(lookup)) AS (player_id, entry)"
    )
    return entries.select("match_id", "player_id", "entry.*")


def roster_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's distinct player IDs as a comma-separated string."""
    return rosters.build_roster_id_list(_load_match_records(spark, data_dir))


def roster_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two entries of each roster as a preview."""
    return rosters.preview_rosters(_load_match_records(spark, data_dir))


def _load_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_records(Tables(spark, data_dir).records)
