"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from matchlytics.operators.keyed import lookup_join
from matchlytics.operators.players import per_90_rates
from matchlytics.operators.records import extract_events, parse_feed
from matchlytics.operators.rosters import explode_rosters
from matchlytics.operators.scores import compute_contribution_by_match
from matchlytics.operators.versions import current_events
from matchlytics.plans.scores import queries as scores
from matchlytics.sources.tables import Tables
from matchlytics.streaming.scoring import (
    NormalizedAsWritten,
    PerBatchScores,
    PerMatchScores,
)
from tests.builders import event, line, write_table
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


def test_scoring_uses_one_column_pruned_scan_and_one_shuffle_of_partial_counts(
    spark, sample_dir
):
    plan = get_executed_plan(scores.player_performance(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan
    assert not any(
        token in plan for token in ("Join", "Python", "positions", "event_name")
    )


def test_single_ratio_query_pushes_down_event_type_filter(spark, sample_dir):
    assert "EqualTo(event_code,8)" in get_executed_plan(
        scores.pass_accuracy(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "report",
    [lambda events, records: compute_contribution_by_match(events), per_90_rates],
)
def test_season_reports_read_each_event_once(spark, sample_dir, report):
    tables = Tables(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert report(
        tables.events.mapInArrow(count_rows, tables.events.schema), tables.records
    ).collect()
    assert rows_read.value == tables.events.count()


def test_explode_rosters_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        explode_rosters(Tables(spark, sample_dir).records)
    )


def test_filtering_decoded_events_does_not_reparse_lines(spark, sample_dir):
    plan = get_executed_plan(
        extract_events(parse_feed(Tables(spark, sample_dir).feed)).filter(
            "player_id != 0"
        )
    )
    assert (
        plan.count("parseJson("),
        plan.count("from_json("),
        plan.count("RLIKE("),
    ) == (1, 1, 1)


def test_events_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        current_events(Tables(spark, sample_dir).events).select("scored")
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_join_to_aggregated_lookup_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS payload"
    )
    lookup = spark.range(1000).groupBy(F.expr("id % 500 AS key")).count()
    assert "skew=true" in get_executed_plan(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize(
    "job_type", [PerBatchScores, NormalizedAsWritten, PerMatchScores]
)
def test_score_lookup_reads_rows_only_from_files_with_matching_keys(
    spark, configure, tmp_path, job_type
):
    configure({"spark.sql.adaptive.enabled": False})
    for match in range(3):
        write_table(
            tmp_path / "log" / f"{match}.parquet",
            "feed_lines",
            [line(event(match_id=match), 60 * match)],
        )
    job = job_type(spark, f"{tmp_path}/output")
    job.catch_up(f"{tmp_path}/log", f"{tmp_path}/checkpoint", files_per_batch=1)

    matched_df = job.scores.read(
        matching=job.scores.changes(1).select(*job.scores.keys)
    )
    assert len(matched_df.collect()) == 1
    table_scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert table_scan.metrics().apply("numFiles").value() >= 3
    assert table_scan.metrics().apply("numOutputRows").value() == 1
