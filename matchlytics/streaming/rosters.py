"""Streaming jobs that publish rosters from match records and join them to live events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.clock import epoch_micros
from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.keyed import first_per_key
from matchlytics.operators.records import match_count, match_records
from matchlytics.operators.rosters import (
    get_first_roster_entries,
    explode_rosters,
    rosters_from_json,
    rosters_to_json,
)
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.sources.roster_csv import RosterTable
from matchlytics.sources.schemas import TEAMS_DATA_DDL
from matchlytics.streaming.job import FeedJob, MixedBatch, MixedFeedJob, decode_matches

JOIN_TOLERANCE_MICROS = 3600 * 1_000_000


class RosterCsv(FeedJob):
    """Maintain one CSV roster per match with as-written weights. A newer record supersedes the match's file."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rosters = RosterTable(spark, f"{output}/rosters")
        self.sources = self.keyed_table(
            "roster_sources", "match_id BIGINT, line_no BIGINT", ["match_id"]
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return match_records(feed).select("match_id", "line_no", "teams_data")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        published = self.sources.read(batch_id, matching=batch_df.select("match_id"))
        newer_records = (
            first_per_key(batch_df, ["match_id"], [F.desc("line_no")])
            .join(
                published.withColumnRenamed("line_no", "published_line"),
                "match_id",
                "left",
            )
            .filter("published_line IS NULL OR line_no > published_line")
        )
        entries = explode_rosters(newer_records).withColumnRenamed(
            "weight_as_written", "contri"
        )
        self.rosters.upsert(entries, batch_id, cleared=newer_records)
        self.sources.upsert(newer_records, batch_id)

    def result(self) -> DataFrame:
        return self.rosters.read().select(
            "match_id", "roster_pos", "player_id", "contri", "team_id", "goals"
        )


class RosterJson(FeedJob):
    """Publish each match record's roster as newline-delimited JSON and count the records per batch."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.texts = self.append_table(
            "roster_texts", "line_no BIGINT, match_id BIGINT, roster_text STRING"
        )
        self.counts = self.append_table(
            "match_counts", "batch_id BIGINT, matches BIGINT"
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return rosters_to_json(match_records(feed), ["line_no", "match_id"])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.texts.append(batch_df, batch_id)
        self.counts.append(
            match_count(batch_df).selectExpr(f"{batch_id}L AS batch_id", "matches"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Parse the published JSON back into roster entries."""
        entries = rosters_from_json(self.texts.read(), ["line_no", "match_id"])
        return entries.select(
            "line_no", "roster_pos", *MATCH_PLAYER, "contri", "team_id"
        )


class EventRosterJoin(MixedFeedJob):
    """Enrich each event with its player's team, side and starter status from the first match record within an hour.

    Events are written immediately, even if unmatched, and updated when a record for their match
    arrives later. Unlike a watermarked join, this never delays or drops events.
    """

    event_columns = ("player_id",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        line_ddl = "match_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ"
        keys = ["match_id", "line_no"]
        entry_ddl = "player_id BIGINT, record_line_no BIGINT, team_id STRING, side STRING, is_starter BOOLEAN"
        self.records = self.keyed_table(
            "records", f"{line_ddl}, {TEAMS_DATA_DDL}", keys
        )
        self.events = self.keyed_table("events", f"{line_ddl}, {entry_ddl}", keys)

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        self.records.upsert(decode_matches(batch.match_lines), batch_id)
        records = self.records.read(batch_id + 1, matching=batch.matches)
        existing_events = self.events.read(
            batch_id, matching=batch.match_lines.select("match_id")
        )
        columns = ("line_no", "received_at", *MATCH_PLAYER)
        affected_events = batch.events.select(*columns).union(
            existing_events.select(*columns)
        )
        entries = get_first_roster_entries(
            records.withColumnRenamed("line_no", "record_line_no"),
            ["match_id", "record_line_no"],
        )
        enriched = _with_record_line_no(affected_events, records).join(
            entries, ["record_line_no", *MATCH_PLAYER], "left"
        )
        self.events.upsert(enriched, batch_id)

    def result(self) -> DataFrame:
        return self.events.read().select(
            "line_no", *MATCH_PLAYER, "record_line_no", "team_id", "side", "is_starter"
        )


def _with_record_line_no(events: DataFrame, records: DataFrame) -> DataFrame:
    """Add the lowest ``record_line_no`` within the join tolerance, avoiding a many-to-many range join.

    Time is bucketed into blocks of twice the tolerance, so each record's tolerance interval starts in
    one block and ends in the next. An event matches the records whose interval starts before it or
    ends after it within its own block, and two running minimums find the first of those records.
    """
    arrival_micros = epoch_micros("received_at")
    interval_bounds = records.withColumn("arrival", arrival_micros).selectExpr(
        "match_id",
        "line_no",
        f"stack(2, arrival - {JOIN_TOLERANCE_MICROS}, -1, arrival + {JOIN_TOLERANCE_MICROS}, 1) AS (instant, edge)",
    )
    timeline = (
        events.withColumns({"instant": arrival_micros, "edge": F.lit(0)})
        .unionByName(interval_bounds, allowMissingColumns=True)
        .withColumn(
            "block", F.expr(f"instant - pmod(instant, {2 * JOIN_TOLERANCE_MICROS})")
        )
    )
    running_mins = Sequences.of(
        timeline, ["match_id", "block"], ["instant", "edge", "line_no"]
    ).with_running(
        opened=RunningAggregate("min", "IF(edge = -1, line_no, NULL)"),
        closing=RunningAggregate("min", "IF(edge = 1, line_no, NULL)", looking="ahead"),
    )
    return running_mins.rows.filter("edge = 0").selectExpr(
        *events.columns, "least(opened, closing) AS record_line_no"
    )
