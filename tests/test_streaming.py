"""Streaming jobs must produce the same result regardless of batch boundaries, input order, restarts and replays."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from matchlytics.operators.sequences import MAX_GROUP_ROWS_SETTING
from matchlytics.sources.outputs import KeyedTable
from matchlytics.sources.roster_csv import read_rosters
from matchlytics.sources.tables import Tables
from matchlytics.streaming import ingest, live, monitoring, rosters, scoring, upserts
from tests.builders import event, frame, line, record, team, write_table
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    collect_rows,
    count_stage_input_rows,
)

JOBS = {
    "feed_ingest": ingest.FeedIngest,
    "event_dedup_stream": ingest.EventDedup,
    "per_batch_scores": scoring.PerBatchScores,
    "contribution_stream_as_written": scoring.ContributionAsWritten,
    "normalized_stream_as_written": scoring.NormalizedAsWritten,
    "per_match_scores": scoring.PerMatchScores,
    "roster_csv_stream": rosters.RosterCsv,
    "roster_json_stream": rosters.RosterJson,
    "event_roster_join_stream": rosters.EventRosterJoin,
    "feed_events_upsert": upserts.FeedEventsUpsert,
    "incremental_score_refresh": upserts.IncrementalScoreRefresh,
    "player_totals_stream": live.PlayerTotals,
    "live_leaderboard_stream": live.LiveLeaderboard,
    "team_momentum_stream": live.TeamMomentum,
    "feed_health_stream": monitoring.FeedHealth,
    "match_bursts_stream": monitoring.MatchBursts,
    "late_events_stream": monitoring.LateEvents,
}


class StreamingJobHarness:
    """Append files to a feed log and restart the job from the same checkpoint for each new file."""

    def __init__(self, spark, folder, job_type, **job_kwargs):
        self.log = folder / "log"
        self.checkpoint = str(folder / "checkpoint")
        self.new_job = lambda: job_type(spark, str(folder / "output"), **job_kwargs)
        self.sent = 0

    def arrive(self, *lines):
        numbered_lines = [
            {"line_no": self.sent + index, **row}
            for index, row in enumerate(lines, start=1)
        ]
        self.sent += len(lines)
        write_table(self.log / f"{self.sent}.parquet", "feed_lines", numbered_lines)

    def send(self, *lines):
        self.arrive(*lines)
        return self.new_job().catch_up(str(self.log), self.checkpoint)

    def send_and_crash(self, *lines):
        """Fail after the tables are written but before Spark commits the batch to the checkpoint."""
        self.arrive(*lines)
        job = self.new_job()
        original_write = job.write

        def write_and_crash(batch_df, batch_id):
            original_write(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        job.write = write_and_crash
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            job.catch_up(str(self.log), self.checkpoint)


def get_static_inputs(job_type, tables):
    if issubclass(job_type, upserts.FeedEventsUpsert):
        return {"archive": tables.events}
    return {"players": tables.players} if job_type is live.PlayerTotals else {}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_reordering_and_crash(
    spark, configure, messy_dir, tmp_path, name
):
    configure(
        {MAX_GROUP_ROWS_SETTING: 50, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    tables = Tables(spark, messy_dir)
    job_type = JOBS[name]
    lines = collect_rows(tables.feed.orderBy("line_no"))
    if job_type is not monitoring.LateEvents:
        Random(4).shuffle(lines)

    harness = StreamingJobHarness(
        spark, tmp_path, job_type, **get_static_inputs(job_type, tables)
    )
    harness.send(*lines[:400])
    harness.send_and_crash(*lines[400:800])
    assert_same_rows(harness.send(*lines[800:]), get_expected_rows(name, messy_dir))


def test_late_or_updated_roster_reweights_stored_scores(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, scoring.PerMatchScores)

    def send_and_collect(*lines):
        return (
            harness.send(*lines)
            .select("team_id", "weight", "normalized_contribution")
            .collect()
        )

    assert send_and_collect(line(event(1, 8, [1801])), line("not JSON")) == [
        (None, None, 0.25)
    ]
    assert send_and_collect(
        line(record(1, {"10": team(lineup=[1], substitutions=[(2, 1, 45)])}))
    ) == [("10", 0.5, 0.125)]
    assert send_and_collect(line(record(1, {}))) == [(None, None, 0.25)]
    assert harness.new_job().quarantine.read().select(
        "line_no", "line_text"
    ).collect() == [(2, "not JSON")]


def test_empty_match_record_clears_only_its_own_roster(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, rosters.RosterCsv)
    harness.send(
        *(
            line(record(match_id, {"10": team(lineup=[match_id], goals="2")}))
            for match_id in (1, 2)
        )
    )
    assert [
        path.read_text() for path in tmp_path.glob("output/rosters/*/match_id=1/*.csv")
    ] == ["1,1.05,10,2,0\n"]
    assert harness.send(line(record(1, {}))).select("match_id").collect() == [(2,)]
    harness.send(line(record(2, {"10": team(lineup=[9], goals="3")})))
    assert read_rosters(spark, f"{tmp_path}/output/rosters").select(
        "match_id", "player_id"
    ).collect() == [(2, 9)]
    assert not any(
        ",,,," in path.read_text() for path in tmp_path.glob("output/rosters/**/*.csv")
    )


def test_match_records_are_counted_per_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, rosters.RosterJson)
    harness.send(
        line(record(1, {"10": team(lineup=[1, 2, 3])})),
        line(record(2, {})),
        line(event()),
    )
    harness.send(line(event()))
    assert dict(harness.new_job().counts.read().collect()) == {0: 2, 1: 0}


def test_leaderboard_promotes_entries_and_runs_full_scan_only_when_reserve_is_exhausted(
    spark, tmp_path, monkeypatch
):
    full_scans, original_read = [], KeyedTable.read

    def spy_read(table, before_batch=None, matching=None):
        if matching is None and table.path.endswith("/scores"):
            full_scans.append(before_batch)
        return original_read(table, before_batch, matching)

    def build_passes(player_id: int, accurate: int, failed: int) -> list[dict]:
        return [line(event(player_id, 8, [1801]))] * accurate + [
            line(event(player_id, 8))
        ] * failed

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    harness = StreamingJobHarness(
        spark, tmp_path, live.LiveLeaderboard, places=1, reserve=1
    )
    first_batch = [
        *build_passes(1, 1, 0),
        *build_passes(2, 1, 1),
        *build_passes(3, 1, 2),
        *build_passes(4, 1, 3),
    ]
    assert harness.send(*first_batch).select("place", "player_id").collect() == [(1, 1)]
    assert (harness.send(*build_passes(1, 0, 9)).first().player_id, full_scans) == (
        2,
        [],
    )
    assert (
        harness.send(*build_passes(2, 0, 9), *build_passes(3, 0, 9)).first().player_id,
        full_scans,
    ) == (4, [3])


def test_late_line_merges_two_bursts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.MatchBursts)
    assert harness.send(line(record(1), 0), line(event(), 10)).count() == 2
    assert harness.send(line(event(), 5)).select(
        "event_lines", "match_lines"
    ).collect() == [(2, 1)]


def test_feed_health_counts_arbitrarily_late_lines(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.FeedHealth)
    harness.send(line(event(), 0), line(event(), 900_000))
    windows = (
        harness.send(line(event(), 1), line(event(), 8000))
        .orderBy("batch_start")
        .collect()
    )
    assert [row.event_lines for row in windows] == [2, 1, 1]


@pytest.mark.parametrize(
    "job_type", [monitoring.FeedHealth, live.TeamMomentum, live.LiveLeaderboard]
)
def test_past_matches_leave_no_streaming_state(spark, tmp_path, job_type):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.arrive(
        *(line(event(match_id=match_id), 10 * match_id) for match_id in range(20))
    )
    query = harness.new_job().start(
        str(harness.log), harness.checkpoint, until_caught_up=True
    )
    query.awaitTermination()
    assert (query.lastProgress.numInputRows, query.lastProgress.stateOperators) == (
        20,
        [],
    )


def test_event_with_out_of_range_time_is_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, live.TeamMomentum)
    assert (
        harness.send(line(event(event_sec=1)), line(event(event_sec=1e19))).count() == 1
    )
    assert harness.new_job().beyond_clock.read().collect() == [(2, 1, 1e19)]


def test_late_event_detection_rejects_out_of_order_log(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.LateEvents)
    harness.send(line(event(event_sec=9), line_no=5))
    with pytest.raises(StreamingQueryException, match="out of order"):
        harness.send(line(event(event_sec=1), line_no=4))
    assert harness.new_job().result().isEmpty()


def create_job_with_correction_backlog(spark, folder, job_type):
    """Return a callable that runs a job with 400 archived events and 300 pending corrections, one per match."""
    archive_df = frame(
        spark,
        "match_events",
        [event(event_uid=uid, match_id=uid) for uid in range(400)],
    )
    harness = StreamingJobHarness(spark, folder, job_type, archive=archive_df)
    harness.arrive(
        *(line(event(2, event_uid=uid, match_id=uid)) for uid in range(300)), line("")
    )
    job = harness.new_job()
    job.prepare()
    return lambda: job.catch_up(str(harness.log), harness.checkpoint)


def test_large_batch_is_aggregated_once_without_collecting_ids(spark, tmp_path):
    assert (
        len(
            count_stage_input_rows(
                spark,
                create_job_with_correction_backlog(
                    spark, tmp_path, upserts.FeedEventsUpsert
                ),
            )
        )
        <= 9
    )


def test_upsert_handles_missing_and_duplicate_ids_and_batches_without_events(
    spark, tmp_path
):
    archived_events = [
        event(1, event_uid=1),
        event(2, event_uid=1),
        event(None, event_uid=2, match_id=None),
        event(3),
    ]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        upserts.FeedEventsUpsert,
        archive=frame(spark, "match_events", archived_events),
    )

    def send_and_collect(*lines):
        return sorted(
            harness.send(*lines).select("event_uid", "player_id", "status").collect()
        )

    assert (
        send_and_collect()
        == send_and_collect(line(""))
        == [(1, 2, "kept"), (2, None, "kept")]
    )
    updates = [
        *[line(event(4, event_uid=1))] * 300,
        line(event(5, event_uid=3)),
        line(event(6)),
    ]
    assert send_and_collect(*updates) == [
        (1, 4, "replaced"),
        (2, None, "kept"),
        (3, 5, "inserted"),
    ]
    job = harness.new_job()
    assert job.quarantine.read().select("line_text").collect() == [("",)]
    assert job.unidentified.read().select("player_id").collect() == [(6,)]


def test_refresh_reads_merged_events_once_per_batch(spark, tmp_path):
    archive_df = frame(
        spark, "match_events", [event(event_uid=uid) for uid in range(40)]
    )
    harness = StreamingJobHarness(
        spark, tmp_path, upserts.IncrementalScoreRefresh, archive=archive_df
    )
    harness.send(line(event(2, event_uid=1)))
    corrections = [line(event(3, event_uid=uid)) for uid in range(97)]
    assert (
        count_stage_input_rows(
            spark, lambda: harness.send(*corrections, line(""))
        ).count(len(corrections))
        == 1
    )


@pytest.mark.parametrize("late_line", [5, 10, None])
def test_refresh_handles_null_keys_duplicates_and_stale_updates(
    spark, tmp_path, late_line
):
    archived_events = [
        *[event(1, event_uid=1)] * 2,
        event(None, event_uid=2),
        event(2, event_uid=3, match_id=None),
        event(9),
    ]
    archive_df = frame(spark, "match_events", archived_events)
    harness = StreamingJobHarness(
        spark, tmp_path, upserts.IncrementalScoreRefresh, archive=archive_df
    )
    assert harness.send(
        line(event(3, 8, [1801], event_uid=1), line_no=10)
    ).collect() == [(1, 3, 0.25, 0.25, True)]
    corrections = [
        line(event(5, event_uid=uid, match_id=2), line_no=11 + index)
        for index, uid in enumerate([2, 3, 3, None])
    ]
    scores_df = harness.send(
        line(event(4, event_uid=1), line_no=late_line), *corrections
    )
    assert sorted(scores_df.collect()) == [
        (1, 3, 0.25, 0.25, True),
        (2, 5, 0.0, 0.0, True),
    ]
    assert dict(
        harness.new_job().scores.read().select("player_id", "events").collect()
    ) == {3: 1, 5: 2}


def test_correction_moves_event_without_updating_other_matches(spark, tmp_path):
    archive_df = frame(
        spark,
        "match_events",
        [event(event_uid=match_id, match_id=match_id) for match_id in (1, 2)],
    )
    harness = StreamingJobHarness(
        spark, tmp_path, upserts.IncrementalScoreRefresh, archive=archive_df
    )
    scores_df = harness.send(line(event(5, 8, [1801], event_uid=1, match_id=3)))
    assert sorted(scores_df.collect()) == [
        (2, 1, 0.0, 0.0, False),
        (3, 5, 0.25, 0.25, True),
    ]
    scores_table = harness.new_job().scores
    assert sorted(row.match_id for row in scores_table.read().collect()) == [2, 3]
    assert [row.match_id for row in scores_table.changes(0).collect()] == [3]


def test_legacy_job_prints_at_most_ten_results(spark, tmp_path, capsys):
    lines = [
        line(event(player_id, code, [703, 1801]))
        for player_id in range(12)
        for code in (1, 8, 10)
    ]
    assert (
        StreamingJobHarness(spark, tmp_path, scoring.ContributionAsWritten)
        .send(*lines)
        .count()
        == 12
    )
    assert capsys.readouterr().out.count("|2024-09-01 12:00:00|") == 10


def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.EventDedup)
    harness.send(line(event(event_uid=1)))
    with pytest.raises(ValueError, match="another checkpoint"):
        harness.new_job().catch_up(str(harness.log), str(tmp_path / "other"))
    with pytest.raises(StreamingQueryException, match="lacks the earlier batches"):
        harness.arrive(line(event(event_uid=2)))
        ingest.EventDedup(spark, str(tmp_path / "elsewhere")).catch_up(
            str(harness.log), harness.checkpoint
        )


@pytest.mark.parametrize(
    "name", ["per_match_scores", "incremental_score_refresh", "roster_csv_stream"]
)
def test_recovers_from_crash_between_table_writes_in_one_batch(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    tables = Tables(spark, messy_dir)
    lines = collect_rows(tables.feed)
    harness = StreamingJobHarness(
        spark, tmp_path, JOBS[name], **get_static_inputs(JOBS[name], tables)
    )
    harness.send(*lines[::2])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, rows, batch_id, cleared=None):
        original_upsert(table, rows, batch_id, cleared)
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        harness.send(*lines[1:-1:2])
    assert_same_rows(harness.send(lines[-1]), get_expected_rows(name, messy_dir))
