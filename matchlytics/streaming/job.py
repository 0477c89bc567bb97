"""Base classes and helpers for feed jobs: sources, triggers, checkpointing and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlytics.functions.clock import window_index, window_start
from matchlytics.functions.strict_json import allow_duplicate_keys
from matchlytics.operators import records
from matchlytics.operators.events import FLAG_SOURCES
from matchlytics.operators.keyed import first_per_key, is_underpartitioned
from matchlytics.rules import BATCH_SECONDS
from matchlytics.sources import storage
from matchlytics.sources.feed import (
    is_captured_log,
    stream_captured_log,
    stream_feed_log,
)
from matchlytics.sources.lookups import MAX_LISTED_KEYS, KeyLookup
from matchlytics.sources.outputs import AppendTable, KeyedTable
from matchlytics.sources.schemas import TABLE_SCHEMAS
from matchlytics.sources.tables import read_table

PREVIEW_ROWS = 10

LINE_COLUMNS = TABLE_SCHEMAS["feed_lines"].names


def trigger(until_caught_up: bool) -> dict[str, bool | str]:
    """Return trigger options to either process available data and stop, or run a micro-batch every two seconds."""
    return (
        {"availableNow": True}
        if until_caught_up
        else {"processingTime": f"{BATCH_SECONDS} seconds"}
    )


def require_resumable(
    spark: SparkSession, checkpoint: str, existing_output: str
) -> None:
    """Reject a new checkpoint: its batch IDs restart at 0, which the existing output would treat as replays."""
    if not storage.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{existing_output} was written with another checkpoint than {checkpoint}"
        )


def with_arrival_window(lines: DataFrame) -> DataFrame:
    """Add the ``window_no`` and ``batch_start`` of the two-second window in which each line arrived."""
    window_args = ("received_at", BATCH_SECONDS)
    return lines.withColumns(
        {
            "window_no": window_index(*window_args),
            "batch_start": window_start(*window_args),
        }
    )


def print_batch(
    batch_df: DataFrame, batch_id: int, num_rows: int = PREVIEW_ROWS
) -> None:
    """Print up to ``num_rows`` rows of a micro-batch, in no particular order."""
    print(f"Batch {batch_id}")
    batch_df.show(num_rows, truncate=False)


class FeedJob(ABC):
    """Base class for streaming jobs that consume a feed log and write tables under ``output``.

    Spark replays the last micro-batch after a failure, and table writes are idempotent per batch.
    Restarting with the same output and checkpoint therefore neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._used_marker = f"{output}/_started"

    def prepare(self) -> None:
        """Initialize tables before the stream starts. No-op by default."""

    @abstractmethod
    def plan(self, feed: DataFrame) -> DataFrame:
        """Define the streaming transformation of the parsed feed."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self,
        feed_path: str,
        checkpoint: str,
        *,
        until_caught_up: bool = False,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from the feed log at ``feed_path``, resuming from ``checkpoint``.

        A captured log is read by version number unless ``files_per_batch`` is set. A checkpoint
        must be resumed with the same read mode that created it.
        """
        if storage.exists(self.spark, self._used_marker):
            require_resumable(self.spark, checkpoint, self.output)
        allow_duplicate_keys(self.spark)
        self.prepare()
        read_by_version = not files_per_batch and is_captured_log(self.spark, feed_path)
        if read_by_version:
            lines = stream_captured_log(self.spark, feed_path)
        else:
            lines = stream_feed_log(self.spark, feed_path, files_per_batch)
        is_single_batch = until_caught_up and not (files_per_batch or read_by_version)
        if not is_single_batch or is_underpartitioned(
            read_table(self.spark, "feed_lines", feed_path)
        ):
            # Parsing costs far more than shuffling, and a small number of input files would limit parallelism.
            lines = lines.repartition(
                self.spark.sparkContext.defaultParallelism, "line_no"
            )
        query = (
            self.plan(records.parse_feed(lines))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger(until_caught_up and not read_by_version))
            .start()
        )
        if until_caught_up and read_by_version:
            # availableNow runs a Python source for one batch, so after a crash it would only replay the unfinished one.
            query.processAllAvailable()
            query.stop()
        return query

    def catch_up(
        self, feed_path: str, checkpoint: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available lines, stop the query and return the result."""
        self.start(
            feed_path, checkpoint, until_caught_up=True, files_per_batch=files_per_batch
        ).awaitTermination()
        return self.result()

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table under this job's output directory."""
        return AppendTable(self.spark, f"{self.output}/{name}", schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table under this job's output directory."""
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, keys)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            storage.make_folder(self.spark, self._used_marker)
        elif not storage.exists(self.spark, self._used_marker):
            raise ValueError(
                f"the checkpoint is at batch {batch_id}, but {self.output} lacks the earlier batches"
            )
        with storage.cached(batch_df):
            if self.output_mode == "update":
                # Force evaluation so the state store commits, even when a replayed batch has nothing to write.
                batch_df.count()
            self.write(batch_df, batch_id)


class MixedBatch(NamedTuple):
    """A micro-batch's valid lines and their match IDs. Parse ``match_lines`` with :func:`decode_matches`."""

    events: DataFrame
    match_lines: DataFrame
    has_match_lines: bool
    matches: KeyLookup
    event_count: int


class MixedFeedJob(FeedJob):
    """A job that parses each micro-batch once and splits it into events, match records and quarantined lines."""

    event_columns: Sequence[str] = ("player_id", *FLAG_SOURCES)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = self.append_table(
            "quarantine", TABLE_SCHEMAS["feed_lines"].toDDL()
        )

    @abstractmethod
    def update(self, batch: MixedBatch, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def plan(self, feed: DataFrame) -> DataFrame:
        return records.decode_events(feed, self.event_columns).selectExpr(
            "line_no",
            "feed_name",
            "received_at",
            f"IF(kind = '{records.EVENT}', NULL, line_text) AS line_text",
            "kind",
            "match_id",
            *self.event_columns,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # A single small aggregation yields both the line counts by kind and the match IDs to look up.
        summary = batch_df.rollup("match_id").agg(
            F.grouping("match_id").alias("is_total"), *records.kind_count_exprs()
        )
        summary_rows = summary.orderBy(F.desc("is_total")).take(MAX_LISTED_KEYS + 2)
        grand_total = summary_rows[:1]
        match_totals = summary_rows[1:]
        within_key_limit = len(match_totals) <= MAX_LISTED_KEYS
        counts = {
            kind: sum(row[f"{kind}_lines"] for row in grand_total)
            for kind in records.KINDS
        }
        match_ids = (
            {row.match_id for row in match_totals} - {None}
            if within_key_limit
            else None
        )

        def filter_by_kind(kind: str) -> DataFrame:
            """Filter by kind, letting Spark optimize away absent kinds. Most live batches contain only events."""
            return batch_df.filter(f"kind = '{kind}'" if counts[kind] else "false")

        if counts[records.INVALID]:
            self.quarantine.append(
                filter_by_kind(records.INVALID), batch_id, has_rows=True
            )
        events = filter_by_kind(records.EVENT).drop("line_text", "kind")
        match_lines = filter_by_kind(records.MATCH).selectExpr(
            *LINE_COLUMNS, "match_id"
        )
        match_keys = KeyLookup(
            batch_df.select("match_id"), match_ids, many=not within_key_limit
        )
        mixed_batch = MixedBatch(
            events,
            match_lines,
            counts[records.MATCH] > 0,
            match_keys,
            counts[records.EVENT],
        )
        self.update(mixed_batch, batch_id)


def decode_matches(match_lines: DataFrame) -> DataFrame:
    """Parse a micro-batch's match lines, typically few, into typed records."""
    parsed = records.with_record(records.with_record_text(match_lines))
    return records.with_match_columns(parsed).drop("line_text", "record_text", "record")


def upsert_latest_records(
    table: KeyedTable, batch: MixedBatch, match_keys: KeyLookup, batch_id: int
) -> DataFrame:
    """Upsert and return the latest record per match in ``match_keys``, which must cover the batch's matches."""
    existing = table.read(batch_id, matching=match_keys)
    if not batch.has_match_lines:
        table.skip(batch_id)
        return existing
    incoming = decode_matches(batch.match_lines).selectExpr(*table.columns)
    table.upsert(
        first_per_key(incoming.union(existing), ["match_id"], [F.desc("line_no")]),
        batch_id,
    )
    return table.changes(batch_id)
