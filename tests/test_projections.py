"""Test season projections against exhaustive enumeration, and live win probabilities against batch results."""

import itertools
import math
from collections import Counter
from random import Random

import pytest

from matchlytics.operators.matches import match_results
from matchlytics.operators.records import extract_events, match_records, parse_feed
from matchlytics.operators.seasons import estimate_finish_probabilities
from matchlytics.plans.models.queries import TRAIN_CUTOFF_DATE
from matchlytics.sources.tables import Tables
from matchlytics.streaming.chances import LiveWinProbability
from tests.builders import NOON, event, frame, line, record, team
from tests.support import assert_same_rows, collect_rows
from tests.test_streaming import StreamingJobHarness

RESULTS_SCHEMA = """match_id BIGINT, competition_id BIGINT, kickoff TIMESTAMP_NTZ,
             home_team STRING, away_team STRING, home_goals BIGINT, away_goals BIGINT"""


def test_finish_probabilities_match_exhaustive_enumeration(spark):
    league = [
        (1, 5, NOON, "a", "b", 1, 0),
        (2, 5, None, "b", "c", 0, 0),
        (3, 5, None, "c", "a", 2, 0),
    ]
    cup = [
        (4, 6, None, "a", "b", 1, 1),
        (5, 6, None, "a", "b", 1, 0),
        (6, 6, None, "c", "b", 1, 0),
    ]
    ratings = {"a": 1510, "b": 1490, "c": 1500}
    draw_rate = 2 / 6
    fixtures = ["ba", "cb", "ac"]
    expected_points = Counter()
    p_first = Counter()
    p_last = Counter()
    for scenario in itertools.product(*([home, away, None] for home, away in fixtures)):
        points, probability = Counter(a=3, b=1, c=4), 1
        for teams, winner in zip(fixtures, scenario, strict=True):
            points.update(winner * 3 if winner else teams)
            rating_diff = (
                winner and ratings[teams.replace(winner, "")] - ratings[winner]
            )
            probability *= (
                (1 - draw_rate) / (1 + 10 ** (rating_diff / 400))
                if winner
                else draw_rate
            )
        expected_points.update(
            {team_id: probability * total for team_id, total in points.items()}
        )
        for finish_probabilities, agg_fn in ((p_first, max), (p_last, min)):
            tied_teams = [
                team_id
                for team_id in points
                if points[team_id] == agg_fn(points.values())
            ]
            finish_probabilities.update(
                dict.fromkeys(tied_teams, probability / len(tied_teams))
            )

    results_df = spark.createDataFrame(league + cup, RESULTS_SCHEMA)
    rows = sorted(estimate_finish_probabilities(results_df).collect())
    assert [row[:4] for row in rows] == [(5, "a", 3, 2), (5, "b", 1, 2), (5, "c", 4, 2)]
    for row in rows:
        assert row.expected_points == pytest.approx(expected_points[row.team_id])
        assert (row.p_first, row.p_last) == pytest.approx(
            (p_first[row.team_id], p_last[row.team_id]), abs=0.012
        )
    assert (
        sum(row.p_first for row in rows),
        sum(row.p_last for row in rows),
    ) == pytest.approx((1, 1))
    assert (
        sorted(estimate_finish_probabilities(results_df.repartition(3)).collect())
        == rows
    )


def test_live_win_probabilities_beat_baseline_log_loss(spark, season_dir, tmp_path):
    tables = Tables(spark, season_dir)
    job = LiveWinProbability(
        spark, f"{tmp_path}/out", tables.events, tables.records, TRAIN_CUTOFF_DATE
    )
    rows = job.catch_up(
        tables.location("feed_lines"), f"{tmp_path}/checkpoint"
    ).collect()
    assert all(0 < min(row[-3:]) and sum(row[-3:]) == pytest.approx(1) for row in rows)
    report = job.model.store.read_report("in_play_evaluation").first()
    assert report.log_loss == pytest.approx(
        -sum(math.log(row[f"p_{row.outcome}"]) for row in rows) / len(rows)
    )
    assert report.log_loss <= 0.85 * report.baseline_log_loss


def test_live_outcomes_match_batch_after_reordering_and_crash(
    spark, messy_dir, empty_dir, tmp_path
):
    feed_df = Tables(spark, messy_dir).feed
    archive = Tables(spark, empty_dir)
    lines = collect_rows(feed_df)
    Random(1).shuffle(lines)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        LiveWinProbability,
        archive=archive.events,
        records=archive.records,
    )
    harness.send_and_crash(*lines[:450])
    live_df = harness.send(*lines[450:]).filter("match_minute = 45")

    events_df = extract_events(parse_feed(feed_df)).withColumnRenamed("line_no", "seq")
    results_df = match_results(
        events_df, match_records(parse_feed(feed_df)).selectExpr("*", "-line_no AS seq")
    )
    assert live_df.count() > 5
    assert_same_rows(
        live_df.select("match_id", "outcome"), results_df.select("match_id", "outcome")
    )


def test_live_scores_reflect_goal_times_and_corrections(spark, tmp_path):
    def make_goal_line(event_uid: int, period: str, event_sec: float, **fields) -> dict:
        return line(
            event(
                1,
                10,
                [101, 1801],
                event_uid=event_uid,
                match_period=period,
                event_sec=event_sec,
                **fields,
            )
        )

    def send_and_collect(*lines: dict) -> list[tuple]:
        return [row[:5] for row in sorted(harness.send(*lines).collect())]

    inputs = {
        "archive": frame(spark, "match_events", []),
        "records": frame(spark, "match_records", []),
    }
    harness = StreamingJobHarness(spark, tmp_path, LiveWinProbability, **inputs)
    teams = {"10": team(), "20": team("away")}
    goals = [
        make_goal_line(1, "1H", 900),
        make_goal_line(2, "1H", 1800.5),
        make_goal_line(3, "1H", 2900, team_id=20),
    ]
    goals += [make_goal_line(4, "2H", 1801, match_id=2)]
    assert send_and_collect(*goals, line(record(1, teams)), line(record(2, teams))) == [
        *((1, minute, 1, 0, "home") for minute in (15, 30)),
        *((1, minute, 2, 1, "home") for minute in (45, 60, 75)),
        *((2, minute, 0, 0, "home") for minute in (15, 30, 45, 60, 75)),
    ]
    assert send_and_collect(make_goal_line(4, "2H", 1800, team_id=20))[3:] == [
        (1, 60, 2, 1, "draw"),
        (1, 75, 2, 2, "draw"),
    ]
