"""Rebuilding the interleaved feed from the archives, with each match record preceding its events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.operators.keyed import repartition_by_keys, lookup_join
from matchlytics.operators.records import (
    EVENT,
    MATCH,
    encode_event_json,
    encode_match_json,
)
from matchlytics.operators.sequences import (
    RunningAggregate,
    Sequences,
    get_max_group_rows,
)
from matchlytics.operators.versions import first_records
from matchlytics.sources.storage import materialize, stored


class FeedPlan(NamedTuple):
    """Feed layout: run header rows (``headings``) and each range's line count and partition (``ranges``)."""

    headings: DataFrame
    ranges: DataFrame
    event_count: int


def find_match_runs(events: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Find runs of consecutive events with the same match id in each archive file. Null ids compare equal.

    Events are first aggregated into run segments within bounded ``seq`` ranges, which distributes a
    large file across many tasks. Only the segments are then merged and numbered across the whole file.
    Pass ``segments`` to reuse segments already computed for these events.
    """
    if segments is None:
        segments = _find_run_segments(events, events.count())
    return (
        Sequences.of(segments, ["archive_file"], ["first_seq"])
        .with_segments("run_id", ["match_id"], "NOT match_id <=> previous.match_id")
        .rows.groupBy("archive_file", "run_id", "match_id")
        .agg(
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
            F.expr("sum(events) AS events"),
        )
    )


def plan_feed(events: DataFrame, records: DataFrame) -> FeedPlan:
    """Plan the feed layout, deriving both the header rows and the range sizes from the run segments."""
    event_count = events.count()
    segments = _find_run_segments(events, event_count)
    match_json = first_records(records).select(
        "match_id",
        F.expr("seq AS source_seq"),
        encode_match_json().alias("record_text"),
    )
    headers = materialize(
        lookup_join(
            find_match_runs(events, segments), match_json, ["match_id"]
        ).selectExpr(
            "archive_file",
            "first_seq AS seq",
            "false AS is_event",
            "match_id",
            "source_seq",
            "record_text",
        )
    )
    return FeedPlan(headers, stored(_plan_partitions(segments, headers)), event_count)


def interleave_feed(
    events: DataFrame, records: DataFrame, plan: FeedPlan | None = None
) -> DataFrame:
    """Build the numbered feed lines of each archive file, in partitions that start at ``first_line``.

    A header row is inserted before each run's first event. The running count of headers gives the run
    id, and a header is emitted only if its match has a record. Events are encoded after the shuffle.
    Pass ``plan`` to reuse the result of :func:`plan_feed`.
    """
    plan = plan or plan_feed(events, records)
    rows = events.selectExpr("*", "true AS is_event", "seq AS source_seq")
    rows = _with_range_id(rows.unionByName(plan.headings, allowMissingColumns=True))
    running_window = "OVER (PARTITION BY archive_file, first_line ORDER BY seq, is_event ROWS UNBOUNDED PRECEDING)"
    rows_with_offsets = rows.join(plan.ranges, ["archive_file", "range"])
    return (
        repartition_by_keys(
            rows_with_offsets, ["archive_file", "first_line"], plan.event_count
        )
        .selectExpr(
            "*",
            f"first_line - 1 + count(source_seq) {running_window} AS line_pos",
            f"runs_before + count_if(NOT is_event) {running_window} AS run_id",
        )
        .filter("source_seq IS NOT NULL")
        .select(
            "archive_file",
            "line_pos",
            "run_id",
            F.expr(f"IF(is_event, '{EVENT}', '{MATCH}') AS kind"),
            "match_id",
            "source_seq",
            F.when(F.col("is_event"), encode_event_json())
            .otherwise(F.col("record_text"))
            .alias("line_text"),
            "first_line",
        )
    )


def _with_range_id(df: DataFrame) -> DataFrame:
    """Bucket ``seq`` into a ``range`` id. Because ``seq`` is unique, each range fits in one task."""
    return df.withColumn(
        "range", F.expr(f"seq DIV {get_max_group_rows(df.sparkSession)}")
    )


def _find_run_segments(events: DataFrame, event_count: int) -> DataFrame:
    """Find segments of consecutive events with the same match id within each range of a file."""
    range_window = (
        Window.partitionBy("archive_file", "range")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match_changed = "NOT match_id <=> lag(match_id) OVER (PARTITION BY archive_file, range ORDER BY seq)"
    return materialize(
        repartition_by_keys(
            _with_range_id(events), ["archive_file", "range"], event_count
        )
        .withColumn("changes", F.expr(match_changed))
        .withColumn("piece", F.count_if("changes").over(range_window))
        .groupBy("archive_file", "range", "piece", "match_id")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count(*) AS events"),
        )
    )


def _plan_partitions(segments: DataFrame, headers: DataFrame) -> DataFrame:
    """Assign each file's ranges to similarly sized partitions and add the partition's line and run offsets.

    Events with a null ``archive_file`` or ``seq`` are excluded from the feed.
    """
    event_counts = segments.filter("range IS NOT NULL").selectExpr(
        "archive_file", "range", "events AS lines", "0 AS runs"
    )
    header_counts = _with_range_id(headers).selectExpr(
        "archive_file", "range", "int(source_seq IS NOT NULL) AS lines", "1 AS runs"
    )
    totals = (F.expr("sum(lines) AS lines"), F.expr("sum(runs) AS runs"))
    range_sizes = materialize(
        event_counts.unionByName(header_counts)
        .groupBy("archive_file", "range")
        .agg(*totals)
    )
    ranges = Sequences.of(range_sizes, ["archive_file"], ["range"])
    offsets = ranges.with_running(
        lines_before=RunningAggregate("sum", "lines"),
        runs_before=RunningAggregate("sum", "runs"),
    )
    partition_window = f"OVER (PARTITION BY archive_file, lines_before DIV {get_max_group_rows(segments.sparkSession)})"
    return offsets.rows.selectExpr(
        "archive_file",
        "range",
        "lines",
        f"min(lines_before) {partition_window} + 1 AS first_line",
        f"min(runs_before) {partition_window} AS runs_before",
    ).filter("archive_file IS NOT NULL AND range IS NOT NULL")
