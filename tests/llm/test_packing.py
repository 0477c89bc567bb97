"""Test that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchlytics.llm import queries
from matchlytics.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack,
)
from tests.llm.brute_force import token_ids, unpacked
from tests.llm.corpora import load_texts
from tests.support import assert_same_rows, collect_rows


def get_sequence_lengths(packed_rows: list[dict], capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def make_pieces_df(spark, lengths: list[int]):
    pieces = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(pieces))


def test_best_fit_selects_tightest_bin():
    bins, offsets, loads = pack_best_fit([5, 7, 3, 5, 1], 10)
    assert (bins.tolist(), offsets.tolist(), loads.tolist()) == (
        [0, 1, 1, 0, 2],
        [0, 0, 7, 5, 0],
        [10, 10, 1],
    )
    with pytest.raises(ValueError, match="cannot go into"):
        pack_best_fit([11], 10)


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    encoded = [
        (n, np.arange(1, n + 1, dtype="<u4").tobytes()) for n in (0, 3, 4, 7)
    ] + [(9, None)]
    pieces_df = split_into_pieces(
        spark.createDataFrame(encoded, "doc_id BIGINT, token_ids BINARY"),
        99,
        capacity=4,
    )
    packed_df = pack(pieces_df, capacity=4)
    packed_rows = collect_rows(packed_df)
    assert {
        (row["doc_id"], row["piece"], row["start"]): unpacked(row["token_ids"])
        for row in packed_rows
    } == {
        (0, 0, 0): [99],
        (3, 0, 0): [1, 2, 3, 99],
        (4, 0, 0): [1],
        (4, 1, 1): [2, 3, 4, 99],
        (7, 0, 0): [1, 2, 3, 4],
        (7, 1, 4): [5, 6, 7, 99],
        (9, 0, 0): [99],
    }
    sequences = {
        tuple(row.doc_ids): unpacked(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequences[0, 4, 9] == [99, 1, 99]
    assert sorted(get_sequence_lengths(packed_rows, 4)) == [3, 4, 4, 4, 4]


def test_tree_merge_combines_partial_bins_across_partitions(spark):
    packed_rows = collect_rows(
        pack(make_pieces_df(spark, [3] * 600), capacity=2048, items_per_task=8)
    )
    assert get_sequence_lengths(packed_rows, 2048) == [1800]


def test_distributed_packing_is_close_to_single_task_and_order_independent(spark):
    rng = random.Random(0)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    packed_rows = collect_rows(
        pack(make_pieces_df(spark, lengths), items_per_task=2000)
    )
    assert sorted((row["doc_id"], row["length"]) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert len(get_sequence_lengths(packed_rows, 2048)) <= 1.003 * len(
        pack_best_fit(sorted(lengths, reverse=True), 2048)[2]
    )
    assert_same_rows(
        pack(make_pieces_df(spark, lengths).repartition(5), items_per_task=2000),
        packed_rows,
    )


def test_packing_manifest_on_sample_corpus(spark, league_dir):
    tokens_by_doc = {
        doc_id: [*token_ids(queries.BYTE_TOKENIZER, text), 0]
        for doc_id, text in load_texts(league_dir).items()
    }
    manifest = collect_rows(queries.packing_manifest(spark, league_dir))
    token_counts = defaultdict(int)
    for row in sorted(manifest, key=lambda row: row["piece"]):
        assert row["start"] == token_counts[row["doc_id"]]
        assert row["piece"] == 0 or row["length"] == 2048
        tokens = tokens_by_doc[row["doc_id"]][
            row["start"] : row["start"] + row["length"]
        ]
        assert row["ids_crc32"] == zlib.crc32(np.array(tokens, "<u4").tobytes())
        token_counts[row["doc_id"]] += row["length"]
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert len(get_sequence_lengths(manifest, 2048)) <= 1.01 * math.ceil(
        sum(token_counts.values()) / 2048
    )
