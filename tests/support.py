"""Helpers for comparing results and inspecting plans."""

import math
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from matchlytics.plans import reference_sql
from matchlytics.sources.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(statement)
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def get_expected_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows."""
    return run_sql(reference_sql.render_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance=1e-9,
) -> None:
    """Assert that two results contain the same rows in any order, with floats equal within the tolerance."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        )
        assert (
            rows_match
        ), f"got {actual_row}\nwanted {expected_row}\n({len(actual)} rows, {len(expected)} wanted)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_stage_input_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the nonzero input row counts of its stages. A cached batch counts as one row."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [
        row_count
        for stage_id in stage_ids
        if (
            row_count := context.statusStore().lastStageAttempt(stage_id).inputRecords()
        )
    ]


def _sort_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
    def get_sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [None if isinstance(value, float) else value for value in values]
        return repr(exact_values), [
            value for value in values if isinstance(value, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=get_sort_key
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        ) or repr(actual) == repr(expected)
    return actual == expected
