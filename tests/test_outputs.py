"""Tests for output tables and shared storage."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchlytics.sources import lookups, outputs, storage
from matchlytics.sources.outputs import AppendTable, KeyedTable, SnapshotTable
from tests.support import count_stage_input_rows

SCHEMA = "key BIGINT, value BIGINT"


def make_key_value_df(spark, keys, value):
    return spark.sql(
        f"SELECT explode(CAST(array({', '.join(map(str, keys))}) AS ARRAY<BIGINT>)) key, {value}L value"
    )


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng = Random(2)
    table.seed(make_key_value_df(spark, range(10), -1))
    states = [dict.fromkeys(range(10), -1)]
    for batch_id in range(2 * outputs.COMPACTION_FACTOR + 2):
        keys = rng.sample(range(5, 30), rng.randrange(4))
        table.upsert(make_key_value_df(spark, keys, batch_id), batch_id)
        states.append(states[-1] | dict.fromkeys(keys, batch_id))
        assert sorted(row.key for row in table.changes(batch_id).collect()) == sorted(
            keys
        )

    assert sorted(table.read().collect()) == sorted(states[-1].items())
    for batch_id in (
        0,
        1,
        outputs.COMPACTION_FACTOR - 1,
        outputs.COMPACTION_FACTOR,
        outputs.COMPACTION_FACTOR + 1,
    ):
        assert sorted(table.read(before_batch=batch_id).collect()) == sorted(
            states[batch_id].items()
        )
    for lookup_keys in (
        range(0, 30, 3),
        range(7, 7 + 4 * lookups.MAX_LISTED_KEYS, 2),
        [],
    ):
        matched_rows = table.read(
            matching=make_key_value_df(spark, lookup_keys, 0).select("key")
        ).collect()
        assert sorted(matched_rows) == sorted(
            item for item in states[-1].items() if item[0] in lookup_keys
        )
    active_versions = {path.split("/")[-2] for path in table.read().inputFiles()}
    superseded_versions = {
        folder.split("/")[-1] for folder in table.superseded_folders()
    }
    assert len(active_versions) == 5
    assert (
        superseded_versions
        == {folder.name for folder in tmp_path.glob("v*")} - active_versions
    )


@pytest.mark.parametrize("spacing", [1, 100, 2**20, 2**50])
def test_bulk_lookup_finds_dense_and_sparse_keys(spark, tmp_path, spacing):
    df = spark.range(-8000, 8000).selectExpr(f"id * {spacing} AS key", "id AS value")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected_df = df.filter("value % 3 = 0")
    table.seed(df)
    assert (
        sorted(table.read(matching=expected_df.select("key")).collect())
        == expected_df.collect()
    )


def test_lookup_prunes_files_before_and_after_compaction(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    def make_events(start: int, stop: int):
        return (
            spark.range(start, stop)
            .selectExpr("id AS key", "id AS value")
            .repartition(2, "key")
        )

    def count_files_read_for_match(first_id: int) -> int:
        expected_df = make_events(first_id, first_id + 700).union(make_events(5, 6))
        matched_df = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).read(
            matching=expected_df.select("key")
        )
        assert sorted(matched_df.collect()) == sorted(expected_df.collect())
        return len(matched_df.inputFiles())

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(make_events(0, 80_000))
    assert len(table.read().inputFiles()) == 40
    assert count_files_read_for_match(30_000) <= 3
    for batch_id in range(outputs.COMPACTION_FACTOR):
        table.upsert(
            make_events(80_000 + 10_000 * batch_id, 90_000 + 10_000 * batch_id),
            batch_id,
        )
    assert len(table.read().inputFiles()) == 80
    assert count_files_read_for_match(30_000) <= 3
    assert count_files_read_for_match(120_000) <= 3


def test_seed_does_not_rescan_written_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.range(500).selectExpr("id key", "id value")
    assert count_stage_input_rows(spark, lambda: table.seed(df, in_ranges=True)) == [
        500
    ]


@pytest.mark.parametrize("statistics", [True, False])
@pytest.mark.parametrize("size", [0, 3000])
def test_range_index_matches_file_min_max_keys(
    spark, configure, tmp_path, size, statistics
):
    configure(
        {
            "parquet.column.statistics.enabled": statistics,
            "parquet.block.row.count.limit": 100,
        }
    )
    df = spark.range(-size, size, 1, 3).selectExpr(
        f"nullif(id DIV 2, 7) * {2**52} + 1 AS key", "id AS value"
    )
    KeyedTable(spark, f"{tmp_path}/a b", SCHEMA, ["key"]).seed(df, in_ranges=True)
    (folder,) = tmp_path.glob("a b/v*")
    expected_df = (
        spark.read.parquet(str(folder))
        .groupBy("_metadata.file_name")
        .agg(F.min("key"), F.max("key"))
    )
    assert sorted(spark.read.parquet(f"{folder}/_index/ranges").collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize("wanted", [[], ["NULL"], [3, 3], [1, "NULL", 4, 99]])
def test_bulk_lookup_handles_small_key_sets(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(make_key_value_df(spark, range(6), 0))
    matched_df = table.read(
        matching=lookups.KeyLookup(
            make_key_value_df(spark, wanted, 0).select("key"), many=True
        )
    )
    assert sorted(matched_df.collect()) == [
        (key, 0) for key in range(6) if key in wanted
    ]


def test_key_deletion_persists_across_skipped_batches_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(make_key_value_df(spark, [1, 2, 3], 0))
    table.upsert(
        make_key_value_df(spark, [2], 7), 0, cleared=make_key_value_df(spark, [1, 2], 0)
    )
    for batch_id in range(1, outputs.COMPACTION_FACTOR + 1):
        table.skip(batch_id)
    for before_batch in (1, None):
        assert sorted(table.read(before_batch).collect()) == [(2, 7), (3, 0)]
        assert table.read(
            before_batch, matching=make_key_value_df(spark, [1, 2], 0).select("key")
        ).collect() == [(2, 7)]
    table.add(make_key_value_df(spark, [1, 2], 5), outputs.COMPACTION_FACTOR + 1)
    assert sorted(table.read().collect()) == [(1, 5), (2, 12), (3, 0)]


def test_lookup_handles_special_characters_in_string_keys(spark, tmp_path):
    keys_df = spark.createDataFrame(
        [(text,) for text in ("", "it's", "a\\", "${x}", "{}", "é")], "key STRING"
    )
    table = KeyedTable(spark, str(tmp_path), "key STRING", ["key"])
    table.seed(keys_df.union(spark.sql("SELECT 'other'")))
    assert sorted(table.read(matching=keys_df).collect()) == sorted(keys_df.collect())


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, [1, 1, 1, 2], 0), 0)
    table.upsert(make_key_value_df(spark, [1, 1], 5), 1)
    assert sorted(table.read().collect()) == [(1, 5), (1, 5), (2, 0)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/appended", SCHEMA)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    for batch_id in (0, 1, 1, 0):
        append_table.append(make_key_value_df(spark, [1], batch_id), batch_id)
        keyed_table.upsert(make_key_value_df(spark, [1], batch_id), batch_id)
    assert sorted(append_table.read().collect()) == [(1, 0), (1, 1)]
    assert keyed_table.read().collect() == [(1, 1)]


def test_interrupted_write_preserves_last_committed_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(make_key_value_df(spark, [1], 1))
    with pytest.raises(InterruptedError), table.new_version() as staging_path:
        make_key_value_df(spark, [2], 2).write.parquet(staging_path)
        raise InterruptedError
    assert table.read().collect() == [(1, 1)]
    table.publish(make_key_value_df(spark, [3], 3))
    assert table.read().collect() == [(3, 3)]


def test_scratch_path_is_under_configured_shared_folder(spark):
    assert spark.conf.get(storage.CHECKPOINT_SETTING) in storage.new_scratch_path(
        spark, "test"
    )


def test_cluster_without_shared_folder_raises_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(mock_spark)
