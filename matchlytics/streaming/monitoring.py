"""Streaming jobs that monitor feed volume, delivery bursts and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.functions.clock import window_index
from matchlytics.operators.records import INVALID, extract_events, kind_count_exprs
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.sources.storage import cached
from matchlytics.streaming.job import FeedJob, with_arrival_window

# A feed pauses this long between two matches.
SESSION_GAP_SECONDS = 5


class FeedHealth(FeedJob):
    """Count each feed's events, match records and invalid lines per two-second arrival window.

    Each micro-batch increments the stored counts, so late data is always included.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = """window_no BIGINT, feed_name STRING, batch_start TIMESTAMP_NTZ,
                    event_lines BIGINT, match_lines BIGINT, invalid_lines BIGINT"""
        self.windows = self.keyed_table(
            "health", schema, ["window_no", "feed_name", "batch_start"]
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return with_arrival_window(feed).select(*self.windows.keys, "kind")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.add(
            batch_df.groupBy(*self.windows.keys).agg(*kind_count_exprs()), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("window_no")


class MatchBursts(FeedJob):
    """Sessionize each match's lines into delivery bursts, split at gaps longer than ``SESSION_GAP_SECONDS``.

    Spark's session windows are finalized at the watermark. This job instead merges a match's stored
    bursts with its new lines, so late data can still extend a burst or merge two.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = """feed_name STRING, match_id BIGINT, burst_start TIMESTAMP_NTZ, burst_end TIMESTAMP_NTZ,
                    event_lines BIGINT, match_lines BIGINT"""
        self.bursts = self.keyed_table("bursts", schema, ["match_id", "feed_name"])

    def plan(self, feed: DataFrame) -> DataFrame:
        return feed.filter(f"kind != '{INVALID}'").select(
            *self.bursts.keys, "received_at", "kind"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.bursts.keys
        # Pre-aggregate before sorting: lines in the same gap-sized window always belong to the same burst.
        partial_bursts = (
            batch_df.groupBy(*keys, window_index("received_at", SESSION_GAP_SECONDS))
            .agg(
                F.expr("min(received_at) AS burst_start"),
                F.expr("max(received_at) AS burst_end"),
                *kind_count_exprs(),
            )
            .select(*self.bursts.columns)
            .union(self.bursts.read(batch_id, matching=batch_df.select(*keys)))
        )
        ordered_window = Window.partitionBy(*keys).orderBy("burst_start")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        bursts = (
            partial_bursts.withColumn(
                "quiet_since", F.max("burst_end").over(preceding_window)
            )
            .withColumn(
                "after_pause",
                F.expr(
                    f"burst_start > quiet_since + INTERVAL '{SESSION_GAP_SECONDS}' SECOND"
                ),
            )
            .withColumn("burst", F.count_if("after_pause").over(ordered_window))
            .groupBy(*keys, "burst")
            .agg(
                F.expr("min(burst_start) AS burst_start"),
                F.expr("max(burst_end) AS burst_end"),
                F.expr("sum(event_lines) AS event_lines"),
                F.expr("sum(match_lines) AS match_lines"),
            )
        )
        self.bursts.upsert(bursts, batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read()


class LateEvents(FeedJob):
    """Flag out-of-order events in each match period, along with the maximum event time seen before them.

    Batches must arrive in log order, which holds for an append-only log. Otherwise the job fails
    rather than compare an event against a high-water mark set by later lines.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_ddl = "feed_name STRING, match_id BIGINT, match_period STRING"
        self.late = self.append_table(
            "late_events",
            f"line_no BIGINT, {key_ddl}, event_sec DOUBLE, clock_sec DOUBLE",
        )
        self.clocks = self.keyed_table(
            "clocks",
            f"{key_ddl}, reached DOUBLE, last_line BIGINT",
            ["match_id", "feed_name", "match_period"],
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return extract_events(feed, ["match_period", "event_sec"]).select(
            "line_no", *self.clocks.keys, "event_sec"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.clocks.keys
        timed_events = batch_df.filter(
            "match_period IS NOT NULL AND event_sec IS NOT NULL"
        )
        events = timed_events.join(
            self.clocks.read(batch_id, matching=timed_events.select(*keys)),
            keys,
            "left",
        )
        order_check = F.assert_true(
            F.expr("last_line IS NULL OR line_no > last_line"),
            "the log was read out of order",
        )
        events = events.filter(order_check.isNull())
        periods = Sequences.of(
            events, keys, ["line_no"], census=timed_events
        ).with_running(seen=RunningAggregate("max", "event_sec"))
        events_with_clock = periods.rows.withColumn(
            "clock_sec", F.greatest("reached", "seen")
        )
        with cached(events_with_clock.filter("event_sec < clock_sec")) as late_events:
            self.late.append(late_events, batch_id)
        progress_exprs = (
            F.expr("max(greatest(reached, event_sec)) AS reached"),
            F.expr("max(line_no) AS last_line"),
        )
        self.clocks.upsert(events.groupBy(*keys).agg(*progress_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.late.read()
