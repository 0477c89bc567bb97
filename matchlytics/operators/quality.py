"""Data quality reports for issues in events and rosters that would distort scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import UNKNOWN_PLAYER, Tag
from matchlytics.functions.tags import has_tag, tag_set
from matchlytics.operators import rosters
from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.events import filter_known_players, with_event_flags
from matchlytics.operators.keyed import first_per_key, lookup_join
from matchlytics.operators.versions import (
    current_events,
    first_records,
    latest_by_id,
    get_registered_players,
)
from matchlytics.rules import LINEUP_SIZE, MATCH_MINUTES
from matchlytics.sources.storage import materialize

_TAG_CHECKS = {
    "no_accuracy_tag": "(is_free_kick OR is_pass OR is_shot) AND NOT (accurate OR inaccurate)",
    "both_accuracy_tags": "accurate AND inaccurate",
    "no_duel_outcome": "is_duel AND NOT (duel_lost OR duel_neutral OR duel_won)",
}

_ID_CHECKS = {
    "missing_ids": "match_id IS NULL OR player_id IS NULL",
    "placeholder_player": f"player_id = {UNKNOWN_PLAYER}",
    "unregistered_player": f"player_id != {UNKNOWN_PLAYER} AND in_register IS NULL",
    "unknown_match": "match_id IS NOT NULL AND has_record IS NULL",
}

_TEAM_SHEET_CHECKS = {
    "lineup_size": f"size(array_distinct(array_compact(starters))) != {LINEUP_SIZE}",
    "null_player": "exists(squad, id -> id IS NULL)",
    "listed_twice": "exists(squad, id -> size(filter(everyone, other -> other = id)) > 1)",
    "unlisted_substitute": "exists(subs.player_in || subs.player_out, id -> array_contains(squad, id) IS NOT TRUE)",
    "bad_minute": "exists(subs, sub -> sub.minute IS NULL OR sub.minute < 0)",
    "past_90": f"exists(subs, sub -> sub.minute > {MATCH_MINUTES})",
}


def event_quality_report(
    events: DataFrame, records: DataFrame, players: DataFrame
) -> DataFrame:
    """Count the rows that fail each quality check, per archive file. A row may fail several checks."""
    # Pre-aggregate so that ids are checked once per match and player, not once per event.
    counts = (
        with_event_flags(events)
        .withColumn("duel_lost", has_tag(Tag.DUEL_LOST))
        .groupBy("archive_file", *MATCH_PLAYER)
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(event_uid) AS with_id"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _TAG_CHECKS.items()
            ),
        )
    )
    counts = lookup_join(
        counts,
        get_registered_players(players).withColumn("in_register", F.lit(True)),
        ["player_id"],
    )
    counts = lookup_join(
        counts,
        records.selectExpr("match_id", "true AS has_record").distinct(),
        ["match_id"],
    )
    file_counts = counts.groupBy("archive_file").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("events", "with_id", *_TAG_CHECKS)
        ),
        *(
            F.expr(f"sum(IF({condition}, events, 0)) AS {name}")
            for name, condition in _ID_CHECKS.items()
        ),
    )
    deduplicated = first_per_key(
        events.filter("event_uid IS NOT NULL"), ["event_uid"], ["seq"]
    )
    deduplicated_counts = deduplicated.groupBy("archive_file").agg(
        F.expr("count(*) AS originals")
    )
    return file_counts.join(deduplicated_counts, "archive_file", "left").selectExpr(
        "archive_file",
        "events",
        *_ID_CHECKS,
        "with_id - coalesce(originals, 0) AS repeated",
        *_TAG_CHECKS,
    )


def roster_validation(records: DataFrame) -> DataFrame:
    """Validate rosters and return one row per input record, team and failed check."""
    squad_ids = f"{rosters.SQUAD_SQL}.player_id"
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _TEAM_SHEET_CHECKS.items()
    )
    return (
        records.withColumn("everyone", F.expr(rosters.flat_map_teams_sql(squad_ids)))
        .selectExpr(
            "seq",
            "match_id",
            "everyone",
            "explode_outer(map_entries(teams_data)) AS team",
        )
        .selectExpr(
            "*",
            f"{squad_ids} AS squad",
            f"{rosters.LINEUP_SQL}.player_id AS starters",
            f"{rosters.SUBSTITUTIONS_SQL} AS subs",
        )
        .selectExpr(
            "seq",
            "coalesce(team.key, '') AS team_id",
            f"explode(IF(team IS NULL, array('no_teams'), array_compact(array({checks_sql})))) AS problem",
            "match_id",
        )
    )


def roster_event_reconciliation(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return players whose events are inconsistent with the roster, for matches that have both."""
    event_stats = (
        current_events(events)
        .filter("match_id IS NOT NULL")
        .groupBy(*MATCH_PLAYER)
        .agg(F.expr("count(*) AS events"), F.expr("count_if(scored) AS event_goals"))
    )
    roster_goals_sql = r"CASE WHEN goals RLIKE r'\A[0-9]{1,9}\z' THEN int(goals) WHEN goals = 'null' THEN 0 END"
    roster_stats = (
        rosters.explode_rosters(first_records(records))
        .groupBy(*MATCH_PLAYER)
        .agg(
            F.expr(f"min_by({roster_goals_sql}, roster_pos) AS roster_goals"),
            F.expr("bool_or(is_starter OR on_minute IS NOT NULL) AS played"),
        )
    )
    players = materialize(event_stats.join(roster_stats, list(MATCH_PLAYER), "full"))
    match_coverage = players.groupBy("match_id").agg(
        F.expr("count(events) > 0 AND count(played) > 0 AS has_both")
    )
    problem_sql = """CASE WHEN played IS NULL THEN 'unlisted'
                      WHEN events > 0 AND NOT played THEN 'not_on_pitch'
                      WHEN roster_goals != event_goals THEN 'goals_differ' END"""
    mismatches = (
        filter_known_players(players)
        .fillna(0, ["events", "event_goals"])
        .selectExpr(
            *MATCH_PLAYER,
            f"{problem_sql} AS problem",
            "events",
            "event_goals",
            "roster_goals",
        )
        .filter("problem IS NOT NULL")
    )
    return lookup_join(
        mismatches, match_coverage.filter("has_both"), ["match_id"], "left_semi"
    )


def feed_archive_reconciliation(
    archive_events: DataFrame, feed_events: DataFrame
) -> DataFrame:
    """Count the archive-only, feed-only, equal and differing events in each match."""
    payload = F.struct(
        "player_id", "event_code", "sub_event_code", tag_set().alias("tag_set")
    )

    def get_latest_versions(
        events: DataFrame, order_column: str, payload_alias: str
    ) -> DataFrame:
        versions = events.select(
            "event_uid", "match_id", order_column, payload.alias(payload_alias)
        )
        return latest_by_id(versions, order_column).filter("match_id IS NOT NULL")

    archive = get_latest_versions(archive_events, "seq", "archived").alias("archive")
    feed = get_latest_versions(feed_events, "line_no", "fed").alias("feed")
    # Using only the event id as the join key reuses the deduplication shuffles. An event whose
    # match id differs between the two sources is then split back into two unmatched rows.
    findings_sql = """IF(archive.match_id = feed.match_id,
        array(struct(archive.match_id, IF(archived = fed, 'equal_events', 'differing_events') AS finding)),
        array(struct(archive.match_id, 'archive_only' AS finding), struct(feed.match_id, 'feed_only' AS finding)))"""
    findings = ("archive_only", "feed_only", "equal_events", "differing_events")
    return (
        archive.join(feed, "event_uid", "full")
        .selectExpr(f"inline({findings_sql})")
        .filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*(F.expr(f"count_if(finding = '{name}') AS {name}") for name in findings))
    )
