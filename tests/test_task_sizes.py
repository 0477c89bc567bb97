"""Tests that larger inputs increase the task count rather than the task size, without changing results."""

import re
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlytics.models.action_values import game_states
from matchlytics.operators.duels import duel_pairs
from matchlytics.operators.keyed import TASK_ROWS_SETTING, apply_per_key
from matchlytics.operators.ratings import fit_duel_strengths
from matchlytics.operators.versions import compact_events, current_events
from matchlytics.streaming.upserts import FeedEventsUpsert
from tests.builders import NOON, event, frame, record
from tests.support import get_executed_plan

ROWS_PER_TASK = 50
NUM_MATCHES = 1000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_ROWS_SETTING: ROWS_PER_TASK})


def get_max_partition_rows(df):
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


def measure_max_stage_tasks(spark, action):
    """Run ``action`` and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


def make_one_duel_per_match(spark):
    sides = [(1, 10, [703]), (2, 20, [701])]
    rows = [
        event(p, 1, tags, team_id=team, match_id=match)
        for match in range(NUM_MATCHES)
        for p, team, tags in sides
    ]
    return frame(
        spark,
        "match_events",
        [{**row, "event_uid": uid} for uid, row in enumerate(rows)],
    )


def make_redelivered_events(spark, resends=0):
    """Build events for player 1, with every tenth corrected to player 2.

    Also includes two events with a null ID and ``resends`` duplicates of event 1.
    """
    rows = [event(1, event_uid=uid) for uid in range(NUM_MATCHES)]
    rows += [event(2, event_uid=uid) for uid in range(0, NUM_MATCHES, 10)]
    return frame(
        spark,
        "match_events",
        [*rows, event(3), event(3), *[event(1, event_uid=1)] * resends],
    )


def test_only_hot_keys_are_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(0, 3000, 1, 4).selectExpr("IF(id < 1000, id, NULL) AS key")
    counts_df = apply_per_key(skewed_df, ["key"], lambda df: df.groupBy("key").count())
    assert sorted(counts_df.collect(), key=lambda row: (row["count"], row.key)) == [
        *((key, 1) for key in range(1000)),
        (None, 2000),
    ]
    plan_steps = re.findall("Exchange|partial_count", get_executed_plan(counts_df))
    assert plan_steps == ["partial_count", "Exchange", "Exchange", "partial_count"]


def test_duel_pairs_bounds_partition_size(spark):
    pairs_df = duel_pairs(make_one_duel_per_match(spark))
    assert sorted(pairs_df.collect()) == [
        (match, "1H", 1, 2, True, False) for match in range(NUM_MATCHES)
    ]
    assert get_max_partition_rows(pairs_df) <= ROWS_PER_TASK


def test_fit_duel_strengths_scales_task_count_with_opponents(spark):
    columns = (
        "2 * id AS player_a",
        "2 * id + 1 AS player_b",
        "1 AS duels",
        "1 AS a_wins",
        "0 AS b_wins",
    )
    head_to_head_df = spark.range(0, NUM_MATCHES, 1, 2).selectExpr(
        *columns, "0 AS undecided"
    )
    ratings, max_tasks = measure_max_stage_tasks(
        spark, lambda: fit_duel_strengths(head_to_head_df, iterations=1).collect()
    )
    expected = {
        player: 2 / 3 if player % 2 else 4 / 3 for player in range(2 * NUM_MATCHES)
    }
    assert {row.player_id: row.strength for row in ratings} == pytest.approx(expected)
    assert max_tasks >= 2 * NUM_MATCHES / ROWS_PER_TASK


def test_initial_event_table_is_range_partitioned_into_bounded_files(spark, tmp_path):
    FeedEventsUpsert(spark, str(tmp_path), make_redelivered_events(spark)).prepare()
    uids_per_file = sorted(
        pq.read_table(file)["event_uid"].to_pylist()
        for file in tmp_path.glob("events/v*/*.parquet")
    )
    assert [uid for uids in uids_per_file for uid in uids] == list(range(NUM_MATCHES))
    assert max(map(len, uids_per_file)) <= 2 * ROWS_PER_TASK


def test_initial_event_table_is_deduplicated_to_latest_versions(spark, tmp_path):
    job = FeedEventsUpsert(
        spark, str(tmp_path), make_redelivered_events(spark, resends=500)
    )
    job.prepare()
    expected = [(uid, 1 if uid % 10 else 2) for uid in range(NUM_MATCHES)]
    assert sorted(job.result().select("event_uid", "player_id").collect()) == expected
    matched_df = job.events.read(matching=spark.range(3).toDF("event_uid"))
    assert sorted(matched_df.select("event_uid", "player_id").collect()) == expected[:3]


@pytest.mark.parametrize(("resends", "shuffles"), [(0, 1), (500, 2)])
def test_compact_events_bounds_partition_size(spark, resends, shuffles):
    compacted_df = compact_events(make_redelivered_events(spark, resends))
    expected = [
        (uid, 1, 1, False) if uid % 10 else (uid, 2, 2, True)
        for uid in range(NUM_MATCHES)
        if uid != 1
    ]
    expected += [(1, 1, 1 + resends, False), (None, 3, 1, False), (None, 3, 1, False)]
    assert Counter(
        compacted_df.select("event_uid", "player_id", "versions", "corrected").collect()
    ) == Counter(expected)
    assert get_executed_plan(compacted_df).count("Exchange") == shuffles
    assert get_max_partition_rows(compacted_df) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("resends", [0, 500])
def test_current_events_bounds_partition_size(spark, resends):
    current_df = current_events(make_redelivered_events(spark, resends))
    expected = [
        *((uid, 1 if uid % 10 else 2) for uid in range(NUM_MATCHES)),
        (None, 3),
        (None, 3),
    ]
    assert Counter(current_df.select("event_uid", "player_id").collect()) == Counter(
        expected
    )
    assert get_max_partition_rows(current_df) <= 2 * ROWS_PER_TASK


def test_game_states_bounds_partition_size(spark, either_group_limit):
    rows = [event(match_id=0, event_sec=0) for _ in range(30)] + [
        event(match_id=match) for match in range(NUM_MATCHES)
    ]
    rows += [
        event(1, 10, [101, 1801], match_id=match, event_sec=9)
        for match in range(1, NUM_MATCHES, 2)
    ]
    states_df = game_states(
        frame(spark, "match_events", rows),
        frame(spark, "match_records", [record(1)]),
        NOON.date(),
    )
    expected = [
        (seq, row["match_id"] % 2 == 1) for seq, row in enumerate(rows, start=1)
    ]
    assert sorted(states_df.select("seq", "scores").collect()) == expected
    assert get_max_partition_rows(states_df) <= 2 * ROWS_PER_TASK
