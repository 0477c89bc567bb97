"""Streaming jobs for feed ingestion and event deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.tags import tag_set
from matchlytics.operators.events import FLAG_SOURCES
from matchlytics.operators.records import EVENT, INVALID, MATCH, extract_events
from matchlytics.sources.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    MATCH_FIELDS,
    columns_ddl,
)
from matchlytics.streaming.job import FeedJob, MixedBatch, MixedFeedJob, decode_matches

_ARRIVAL_SCHEMA = "line_no BIGINT, feed_name STRING, received_at TIMESTAMP_NTZ"


class FeedIngest(MixedFeedJob):
    """Append every line to exactly one of three tables: typed events, typed matches or quarantine."""

    event_columns = tuple(column for column in EVENT_COLUMNS if column != "match_id")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.events = self.append_table(
            "events", f"{_ARRIVAL_SCHEMA}, {columns_ddl(EVENT_FIELDS)}"
        )
        self.matches = self.append_table(
            "matches", f"{_ARRIVAL_SCHEMA}, {columns_ddl(MATCH_FIELDS)}"
        )

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        self.events.append(batch.events, batch_id)
        self.matches.append(decode_matches(batch.match_lines), batch_id)

    def result(self) -> DataFrame:
        """Return the kind and IDs of each ingested line, plus the raw text of invalid lines."""
        events = self.events.read().selectExpr(
            "line_no", f"'{EVENT}' AS kind", "match_id", "player_id"
        )
        matches = self.matches.read().selectExpr(
            "line_no", f"'{MATCH}' AS kind", "match_id"
        )
        invalid = self.quarantine.read().selectExpr(
            "line_no", f"'{INVALID}' AS kind", "line_text AS raw_text"
        )
        return events.unionByName(matches, allowMissingColumns=True).unionByName(
            invalid, allowMissingColumns=True
        )


class EventDedup(FeedJob):
    """Deduplicate events, however late the duplicates arrive. Corrections are written as new rows.

    Duplicates are detected against the output table, which avoids unbounded streaming state.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "event_uid BIGINT, match_id BIGINT, player_id BIGINT, event_code INT, sub_event_code INT, tag_set STRING"
        self.events = self.keyed_table(
            "events", schema, keys=[field.split()[0] for field in schema.split(",")]
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        tags_as_text = F.array_join(tag_set().cast("ARRAY<STRING>"), ",")
        events = extract_events(feed, ["event_uid", "player_id", *FLAG_SOURCES])
        return events.withColumn("tag_set", tags_as_text).select(*self.events.columns)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        events_with_id = batch_df.filter("event_uid IS NOT NULL")
        existing = self.events.read(
            batch_id, matching=events_with_id.select("event_uid")
        )
        self.events.upsert(events_with_id.distinct().subtract(existing), batch_id)

    def result(self) -> DataFrame:
        return self.events.read()
