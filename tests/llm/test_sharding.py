"""Test that shards are balanced, stratified by source, and deterministic for given IDs and seed."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlytics.llm import queries
from matchlytics.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import collect_by_id, load_texts

SOURCES = (
    ["web"] * 2000
    + ["books"] * 700
    + [None] * 140
    + ["null"] * 21
    + [f"site{number}" for number in range(142)]
)


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(SOURCES)), "source": SOURCES})
    )


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = [sum(shard == i for shard, _ in assignments) for i in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_slot_ranges_preserve_source_distribution(docs):
    assignments = collect_by_id(
        assign_shards(docs.filter("doc_id < 2861"), 7), "shard", "slot"
    )
    assert_balanced_and_contiguous(list(assignments.values()), 7)
    ordered_sources = [
        SOURCES[doc_id] for doc_id in sorted(assignments, key=assignments.get)
    ]
    for start in range(0, 2700, 50):
        counts = Counter(ordered_sources[start : start + 150])
        assert all(
            abs(counts[source] - 150 * total / 2861) < 3
            for source, total in Counter(ordered_sources).items()
        )


def test_small_sources_are_distributed_across_all_shards(docs):
    assignments = collect_by_id(assign_shards(docs, 4), "shard")
    assert (
        min(
            Counter(
                assignments[doc_id] for doc_id in range(2861, len(SOURCES))
            ).values()
        )
        > 20
    )


def test_order_depends_on_seed_but_not_input_partitioning(docs):
    assignments = collect_by_id(assign_shards(docs, 5, seed=1), "shard", "slot")
    assert assignments == collect_by_id(
        assign_shards(docs.repartition(7), 5, seed=1), "shard", "slot"
    )
    reseeded = collect_by_id(assign_shards(docs, 5, seed=2), "shard", "slot")
    assert sum(assignments[doc_id] == reseeded[doc_id] for doc_id in assignments) < 30


def test_fewer_rows_than_shards(docs):
    assert_balanced_and_contiguous(
        list(
            collect_by_id(
                assign_shards(docs.filter("doc_id < 3"), 24), "shard", "slot"
            ).values()
        ),
        24,
    )


def test_written_files_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 3), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(Path(f"{tmp_path}/shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(1001))


def test_shard_manifest_on_sample_corpus(spark, league_dir):
    manifest = collect_by_id(
        queries.shard_manifest(spark, league_dir), "shard", "slot", "size", "text_crc32"
    )
    assert_balanced_and_contiguous([row[:2] for row in manifest.values()], 24)
    texts = {doc_id: text.encode() for doc_id, text in load_texts(league_dir).items()}
    assert {doc_id: row[2:] for doc_id, row in manifest.items()} == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
