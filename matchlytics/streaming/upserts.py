"""Streaming jobs that upsert new and corrected feed events into the archive and refresh scores incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.tags import tag_ids
from matchlytics.operators.counters import (
    MATCH_PLAYER,
    count_events,
    negate_counters,
    merge_counters,
)
from matchlytics.operators.keyed import apply_per_key
from matchlytics.operators.scores import compute_match_scores, with_scores
from matchlytics.operators.versions import latest_by_id
from matchlytics.sources.lookups import MAX_LISTED_KEYS, KeyLookup
from matchlytics.sources.schemas import EVENT_COLUMNS, EVENT_FIELDS, columns_ddl
from matchlytics.sources.storage import cached
from matchlytics.streaming.job import MixedBatch, MixedFeedJob
from matchlytics.streaming.scoring import SCORED_COUNTERS_SCHEMA


class FeedEventsUpsert(MixedFeedJob):
    """Maintain the latest version per event id, with feed versions taking precedence over archived ones."""

    event_columns = tuple(column for column in EVENT_COLUMNS if column != "match_id")

    def __init__(self, spark: SparkSession, output: str, archive: DataFrame):
        super().__init__(spark, output)
        self.archive = archive
        event_ddl = columns_ddl(
            field
            for field in EVENT_FIELDS
            if field.column in ("match_id", *self.event_columns)
        )
        self.events = self.keyed_table(
            "events", f"{event_ddl}, line_no BIGINT, status STRING", ["event_uid"]
        )
        self.unidentified = self.append_table(
            "events_without_id", f"{event_ddl}, line_no BIGINT"
        )

    def prepare(self) -> None:
        if self.events.is_seeded():
            return
        metadata_columns = {
            "line_no": F.lit(None).cast("BIGINT"),
            "status": F.lit("kept"),
        }
        # Range-partition by id so a single shuffle both co-locates each event's versions and sets the table layout.
        latest = apply_per_key(
            self.archive.filter("event_uid IS NOT NULL"),
            self.events.keys,
            latest_by_id,
            by_range=True,
        )
        self.events.seed(latest.withColumns(metadata_columns), in_ranges=True)

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        self.unidentified.append(batch.events.filter("event_uid IS NULL"), batch_id)
        incoming = batch.events.filter("event_uid IS NOT NULL")
        id_lookup = KeyLookup(
            incoming.select("event_uid"), many=batch.event_count > MAX_LISTED_KEYS
        )
        self.merge(
            batch._replace(events=incoming),
            self.events.read(batch_id, matching=id_lookup),
            batch_id,
        )

    def merge(self, batch: MixedBatch, stored: DataFrame, batch_id: int) -> None:
        """Upsert the events in ``batch`` that are new or newer than their ``stored`` versions. All must have an id."""
        stored_versions = stored.selectExpr(
            "event_uid", "line_no AS stored_line", "status != 'inserted' AS archived"
        )
        updates = (
            latest_by_id(batch.events, "line_no")
            .join(stored_versions, "event_uid", "left")
            .filter("stored_line IS NULL OR line_no > stored_line")
            .withColumn("status", F.expr("IF(archived, 'replaced', 'inserted')"))
        )
        self.events.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.events.read().select(
            "event_uid",
            *MATCH_PLAYER,
            "event_code",
            tag_ids().alias("tag_ids"),
            "status",
        )


class IncrementalScoreRefresh(FeedEventsUpsert):
    """Rescore only the affected matches, with the same result as a full recomputation over the merged events.

    An affected match's events are not rescanned. Counts for replaced versions are subtracted from its
    stored counters and counts for new versions are added, so the cost scales with the batch size. A row
    is deleted once all of its events have been reassigned.
    """

    event_columns = ("event_uid", *MixedFeedJob.event_columns)

    def __init__(self, spark: SparkSession, output: str, archive: DataFrame):
        super().__init__(spark, output, archive)
        schema = f"match_id BIGINT, player_id BIGINT, {SCORED_COUNTERS_SCHEMA}, refreshed BOOLEAN"
        self.scores = self.keyed_table("scores", schema, MATCH_PLAYER)

    def prepare(self) -> None:
        super().prepare()
        self.scores.seed(
            compute_match_scores(self.events.read(before_batch=0)).withColumn(
                "refreshed", F.lit(False)
            )
        )

    def merge(self, batch: MixedBatch, stored: DataFrame, batch_id: int) -> None:
        with cached(stored):
            super().merge(batch, stored, batch_id)
            added = self.events.changes(batch_id)
            removed = (
                stored
                if _all_newer_than_stored(batch.events, stored)
                else stored.join(added, "event_uid", "left_semi")
            )
            affected_matches = (
                batch.events.select("match_id")
                .union(stored.select("match_id"))
                .dropna()
            )
            totals = merge_counters(
                MATCH_PLAYER,
                self.scores.read(
                    batch_id,
                    matching=KeyLookup(affected_matches, many=batch.matches.many),
                ),
                count_events(added),
                negate_counters(count_events(removed)),
            )
            scores = with_scores(totals).withColumn("refreshed", F.lit(True))
            self.scores.upsert(scores, batch_id, cleared=F.expr("events <= 0"))

    def result(self) -> DataFrame:
        return self.scores.read().select(
            *MATCH_PLAYER, "contribution", "performance", "refreshed"
        )


def _all_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> bool:
    """Return whether every incoming event is newer than every stored one, so all stored versions are replaced.

    This always holds when the feed is read in order. Archived versions have a null ``line_no`` and count as oldest.
    """
    stored_lines = stored.filter("line_no IS NOT NULL").selectExpr(
        "line_no", "false AS is_sent"
    )
    lines = incoming.selectExpr("line_no", "true AS is_sent").union(stored_lines)
    all_newer_expr = (
        "min(line_no) FILTER (WHERE is_sent) > max(line_no) FILTER (WHERE NOT is_sent)"
    )
    return lines.selectExpr(
        f"count_if(NOT is_sent) = 0 OR (count(line_no) = count(*) AND {all_newer_expr})"
    ).first()[0]
