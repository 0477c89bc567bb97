"""Test that running aggregates do not depend on whether or where a group is split into slices."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from matchlytics.operators.careers import rating_history
from matchlytics.operators.sequences import (
    MAX_GROUP_ROWS_SETTING,
    RunningAggregate,
    Sequences,
)
from tests.builders import NOON

RANDOM = Random(5)

# Skewed input: one large group with only three distinct timestamps and long runs of nulls, plus two small groups.
ROWS = sorted(
    (
        key,
        RANDOM.randrange(3),
        position,
        RANDOM.randrange(9) if RANDOM.random() < 0.1 else None,
    )
    for position, key in enumerate(["long"] * 300 + ["short"] * 15 + ["single"])
)
ROWS_BY_KEY = {key: list(rows) for key, rows in groupby(ROWS, key=lambda row: row[0])}


def sequences(spark):
    df = spark.createDataFrame(ROWS, "key STRING, instant INT, position INT, value INT")
    return Sequences.of(df, ["key"], ["instant", "position"])


def collect_by_position(df, *columns):
    return {row[0]: row[1:] for row in df.select("position", *columns).collect()}


def test_running_aggregates(spark, either_group_limit):
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "highest": RunningAggregate("max", "value"),
        "previous": RunningAggregate("nearest", "value"),
        "lowest_ahead": RunningAggregate("min", "value", looking="ahead"),
        "next": RunningAggregate("nearest", "value", looking="ahead"),
    }
    expected = {}
    for rows in ROWS_BY_KEY.values():
        for index, row in enumerate(rows):
            before, after = (
                [r[3] for r in part if r[3] is not None]
                for part in (rows[:index], rows[index + 1 :])
            )
            prev_value, next_value = (
                values[0] if values else None for values in (before[::-1], after)
            )
            expected[row[2]] = (
                sum(before),
                max(before, default=None),
                prev_value,
                min(after, default=None),
                next_value,
            )
    assert (
        collect_by_position(
            sequences(spark).with_running(**aggregates).rows, *aggregates
        )
        == expected
    )


def test_segments(spark, either_group_limit):
    segments_df = (
        sequences(spark)
        .with_segments("segment", ["value"], "NOT value <=> previous.value")
        .rows
    )
    assert collect_by_position(segments_df, "segment") == {
        row[2]: (segment_id,)
        for rows in ROWS_BY_KEY.values()
        for segment_id, (_, segment) in enumerate(
            groupby(rows, key=lambda row: row[3]), start=1
        )
        for row in segment
    }


def test_trailing_windows(spark, either_group_limit):
    sums_df = sequences(spark).trailing(
        3, lambda window: {"recent": F.sum("position").over(window.rowsBetween(-3, 0))}
    )
    assert sums_df.count() == len(ROWS)
    assert collect_by_position(sums_df, "recent") == {
        row[2]: (
            sum(window_row[2] for window_row in rows[max(index - 3, 0) : index + 1]),
        )
        for rows in ROWS_BY_KEY.values()
        for index, row in enumerate(rows)
    }


def test_large_group_slices_respect_row_limit_despite_tied_timestamps(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 20})
    assert (
        sequences(spark)
        .frame.groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 20
    )


@pytest.mark.parametrize("limit", [100_000, 500])
def test_rating_history_stays_accurate_over_thousands_of_matches(
    spark, configure, limit
):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    performances = (
        [RANDOM.random() for _ in range(590)]
        + [0.0] * 800
        + [RANDOM.random() for _ in range(1200)]
    )
    rows = [
        (1, match_id, NOON, performance)
        for match_id, performance in enumerate(performances)
    ]
    scores_df = spark.createDataFrame(
        rows,
        "player_id BIGINT, match_id BIGINT, kickoff TIMESTAMP_NTZ, performance DOUBLE",
    )
    expected = list(
        accumulate(
            performances,
            lambda rating, performance: (rating + performance) / 2,
            initial=0.0,
        )
    )
    history = rating_history(scores_df).orderBy("match_id").collect()
    assert [row.rating_before for row in history] == pytest.approx(
        expected[:-1], rel=1e-12, abs=0
    )
    assert [row.rating_after for row in history] == pytest.approx(
        expected[1:], rel=1e-12, abs=0
    )
