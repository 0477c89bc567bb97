"""Tests for capturing raw lines into a feed log and scoring from it."""

import datetime
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from matchlytics.sources.feed import RawLineStream, stream_socket, stream_text_files
from matchlytics.sources.tables import read_table
from matchlytics.streaming.capture import run_on_raw_lines, start_capture
from matchlytics.streaming.ingest import FeedIngest
from matchlytics.streaming.scoring import PerBatchScores
from tests.builders import event, line, write_table


def test_lines_are_numbered_in_order_across_splits_files_and_restarts(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    input_dir = tmp_path / "league"
    log_path = str(tmp_path / "log")
    input_dir.mkdir()
    texts = {
        name: [f"{name}{number}" if number % 7 else "" for number in range(200)]
        for name in "abc"
    }
    for names in ("ab", "c"):
        for name in names:
            (input_dir / name).write_text("\n".join(texts[name]) + "\n")
            os.utime(input_dir / name, (1_725_192_000, 1_725_192_000))
        lines = stream_text_files(spark, str(input_dir))
        start_capture(
            lines, log_path, str(tmp_path / "checkpoint"), until_caught_up=True
        ).awaitTermination()

    captured = read_table(spark, "feed_lines", log_path).orderBy("line_no").collect()
    assert [(row.line_no, row.line_text) for row in captured] == list(
        enumerate(sum(texts.values(), []), start=1)
    )
    assert {(row.feed_name, row.received_at) for row in captured} == {
        ("league", datetime.datetime(2024, 9, 1, 12))
    }


def test_capture_appends_on_reconnect_but_rejects_different_checkpoint(spark, tmp_path):
    log_path = str(tmp_path / "log")
    for connection, text in enumerate(["a\nb\n", "", "c\n"]):
        (tmp_path / str(connection)).mkdir()
        (tmp_path / str(connection) / "lines").write_text(text)
        file_stream = stream_text_files(spark, str(tmp_path / str(connection)))
        lines = RawLineStream(file_stream.rows, replayable=False)
        start_capture(
            lines, log_path, str(tmp_path / "checkpoint"), until_caught_up=True
        ).awaitTermination()

    captured_df = read_table(spark, "feed_lines", log_path).select(
        "line_no", "line_text"
    )
    assert sorted(captured_df.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError, match="another checkpoint"):
        start_capture(file_stream, log_path, str(tmp_path / "other"))


def test_replayed_batch_is_not_captured_twice(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines").write_text("a\n")
    log_path = str(tmp_path / "log")
    checkpoint = tmp_path / "checkpoint"
    lines = stream_text_files(spark, str(tmp_path / "inbox"))
    start_capture(
        lines, log_path, str(checkpoint), until_caught_up=True
    ).awaitTermination()
    # Simulate a crash right after the write by copying the checkpoint without its commit log.
    crashed_checkpoint = shutil.copytree(
        checkpoint, tmp_path / "crashed", ignore=shutil.ignore_patterns("commits")
    )
    start_capture(
        lines, log_path, str(crashed_checkpoint), until_caught_up=True
    ).awaitTermination()
    assert read_table(spark, "feed_lines", log_path).count() == 1


def test_streaming_job_scores_incoming_lines_and_stops_with_capture_query(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = PerBatchScores(spark, str(tmp_path / "scores"))
    lines = stream_text_files(spark, str(input_dir))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_on_raw_lines,
            job,
            lines,
            str(tmp_path / "log"),
            str(tmp_path / "checkpoint"),
        )
        try:
            (tmp_path / "lines").write_text(
                line(event(7, 8, [1801]))["line_text"] + "\n"
            )
            (tmp_path / "lines").rename(input_dir / "lines")
            deadline = time.monotonic() + 180
            while (
                job.result().isEmpty()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result()
    assert not spark.streams.active
    assert job.result().select("player_id", "contribution").collect() == [(7, 0.25)]


def test_job_reads_log_versions_incrementally_and_recovers_after_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    log_path = str(tmp_path / "the log")
    checkpoint = str(tmp_path / "checkpoint")
    input_dir.mkdir()

    def write_and_ingest_event(player_id: int) -> list[int]:
        (input_dir / str(player_id)).write_text(line(event(player_id))["line_text"])
        job = FeedIngest(spark, str(tmp_path / "output"))
        run_on_raw_lines(
            job,
            stream_text_files(spark, str(input_dir)),
            log_path,
            checkpoint,
            until_caught_up=True,
        )
        return sorted(row.player_id for row in job.result().collect())

    def simulate_crash(*args):
        raise RuntimeError("crash made up for the test")

    assert write_and_ingest_event(1) == [1]
    # This file would be ingested if the job re-listed versions it had already processed.
    write_table(
        tmp_path / "the log" / "v000001" / "stray.parquet",
        "feed_lines",
        [line(event(9))],
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patched.setattr(FeedIngest, "update", simulate_crash)
        write_and_ingest_event(2)
    assert write_and_ingest_event(3) == [1, 2, 3]


def test_socket_source_schema_matches_file_source(spark, tmp_path):
    """No server is needed because defining the stream does not open a connection."""
    lines = stream_socket(spark)
    assert (lines.rows.isStreaming, lines.replayable) == (True, False)
    assert lines.rows.dtypes == stream_text_files(spark, str(tmp_path)).rows.dtypes
