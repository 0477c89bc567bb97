"""Test that score rounding exactly matches Python's built-in ``round``."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlytics.functions.rounding import round_score, sum_scores


def round_values(spark, values):
    table = pa.table({"value": pa.array(values, pa.float64())})
    return (
        spark.createDataFrame(table)
        .select(round_score("value"))
        .toArrow()[0]
        .to_pylist()
    )


def test_matches_python_round_for_small_ratios_and_four_score_averages(spark):
    values = [n / d for d in range(1, 401) for n in range(d + 1)] + [
        i / 1e5 / 4 for i in range(0, 500_001, 2)
    ]
    assert round_values(spark, values) == [round(value, 5) for value in values]


def test_rounds_half_to_even_only_for_exact_ties(spark):
    values = [1 / 64, 3 / 64, 1.16666 / 4, 1.83334 / 4, None]
    assert round_values(spark, values) == [0.01562, 0.04688, 0.29167, 0.45833, None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-100, 100), min_size=1, max_size=200))
def test_matches_python_round_for_arbitrary_floats(spark, values):
    assert round_values(spark, values) == [round(value, 5) for value in values]


def test_sum_scores_matches_rounding_after_each_addition(spark):
    terms = (
        f"(id * {step} % 150001) / 1e5 AS {name}"
        for name, step in zip("abc", (1, 7919, 104729), strict=True)
    )
    sums_df = (
        spark.range(50_000)
        .selectExpr(*terms)
        .withColumn("total", sum_scores(["a", "b", "c"]))
    )
    assert all(
        total == round(round(a + b, 5) + c, 5) for a, b, c, total in sums_df.collect()
    )
