"""Capture raw lines from a TCP connection or text files into a feed log.

The log durably stores each line with a line number and an arrival timestamp. This lets multiple
jobs consume data from one connection, and each can be stopped and replayed independently.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlytics.functions.clock import to_utc_ntz
from matchlytics.sources import storage
from matchlytics.sources.feed import RawLineStream, create_captured_log
from matchlytics.sources.files import number_lines
from matchlytics.sources.outputs import VersionedFolder
from matchlytics.sources.tables import read_table
from matchlytics.streaming.job import FeedJob, require_resumable, trigger


def start_capture(
    lines: RawLineStream, log: str, checkpoint: str, *, until_caught_up: bool = False
) -> StreamingQuery:
    """Start a query that appends raw ``lines`` to the feed log at ``log``, continuing its line numbering."""
    spark = lines.rows.sparkSession
    versioned_log = VersionedFolder(spark, log)
    create_captured_log(spark, log)
    if not lines.replayable:
        # Offsets reset with each connection, so the previous checkpoint cannot be reused.
        checkpoint = f"{checkpoint}/connection-{uuid.uuid4().hex}"
    elif versioned_log.exists():
        require_resumable(spark, checkpoint, log)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lines.replayable and batch_id < versioned_log.last_version():
            return
        with storage.cached(batch_df), versioned_log.new_version() as path:
            columns = (
                "line_no",
                "feed_name",
                to_utc_ntz("timestamp").alias("received_at"),
                F.expr("value AS line_text"),
            )
            number_lines(batch_df, first=_get_last_line_no(versioned_log) + 1).select(
                *columns
            ).write.parquet(path)

    writer = lines.rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger(until_caught_up)).start()


def run_on_raw_lines(
    job: FeedJob,
    lines: RawLineStream,
    log: str,
    checkpoint: str,
    *,
    until_caught_up: bool = False,
) -> None:
    """Capture raw ``lines`` into ``log`` and run ``job`` on them until it catches up or either query terminates."""
    capture_query = start_capture(
        lines, log, f"{checkpoint}/capture", until_caught_up=until_caught_up
    )
    if until_caught_up:
        capture_query.awaitTermination()
        job.catch_up(log, checkpoint)
        return
    queries = [capture_query]
    try:
        queries.append(job.start(log, checkpoint))
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _get_last_line_no(log: VersionedFolder) -> int:
    for version in range(log.last_version(), 0, -1):
        line_no = (
            read_table(log.spark, "feed_lines", log.folder(version))
            .agg(F.max("line_no"))
            .first()[0]
        )
        if line_no is not None:
            return line_no
    return 0
