"""Test that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from matchlytics.operators.sequences import MAX_GROUP_ROWS_SETTING
from matchlytics.plans import catalog, reference_sql
from tests.support import assert_same_rows, get_expected_rows

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if reference_sql.has_statement(name)]

# Streaming jobs have their own tests on the messy tables, which split the input into several micro-batches.
STREAMING_QUERIES = set(catalog.queries("feed")) - {"feed_event_records"}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), get_expected_rows(name, sample_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in STREAMING_QUERIES]
)
def test_matches_reference_on_messy_tables_with_split_groups_and_no_auto_broadcast(
    spark, configure, messy_dir, name
):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    expected = get_expected_rows(name, messy_dir)
    assert expected
    assert_same_rows(QUERIES[name](spark, messy_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
