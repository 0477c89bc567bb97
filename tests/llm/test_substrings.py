"""Test passage deduplication against a brute-force reference that tracks all previously seen windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from matchlytics.llm import queries, substrings
from matchlytics.llm.substrings import remove_repeated_passages
from matchlytics.sources.storage import stored
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_prose,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, texts, window, **options):
    result = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window, **options),
        "text",
        "n_removed",
    )
    expected = brute_force.remove_duplicate_spans(texts, window)
    assert {
        doc_id: split_words(text) for doc_id, (text, _) in result.items()
    } == expected
    for doc_id, (text, n_removed) in result.items():
        assert n_removed == len(split_words(texts[doc_id])) - len(expected[doc_id])
        assert n_removed or text == texts[doc_id]


def test_duplicates_shared_passages_and_edge_cases(spark):
    original = generate_prose(1, 400)
    passage = generate_prose(2, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 30,
        *(replace_random_words(original, seed, 4) for seed in range(20)),
        *(
            f"{generate_prose(seed, seed)}\n{passage}\t{generate_prose(-seed - 0.5, 30)}"
            for seed in range(10, 90)
        ),
        *(
            f"{generate_prose(3, 60)} " * 5,
            "again " * 49,
            "again " * 50,
            "again " * 3000,
        ),
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts), 50, bytes_per_bucket=5000)


@pytest.mark.parametrize("window", [1, 5, 9])
def test_small_vocabulary_with_only_common_phrases(spark, window):
    rng = random.Random(window)
    texts = assign_doc_ids(
        [" ".join(rng.choices("aA", k=rng.randint(0, 30))) for _ in range(120)]
    )
    assert_matches_brute_force(spark, texts, window, bytes_per_bucket=200)


def test_all_documents_shorter_than_window(spark):
    assert_matches_brute_force(
        spark, {1: None, 2: "two words", 3: "just seven words are in this text"}, 50
    )


def test_applies_fifty_word_threshold_and_preserves_whitespace(spark):
    words = [f"w{i}" for i in range(50)]
    passage = " ".join(words)
    short_passage = " ".join(words[1:])
    texts = {
        1: passage,
        2: f"  Head\n\n{passage}\nmiddle\tpart\n{passage} \n",
        3: f"other {short_passage}",
        4: passage,
    }
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "text", "removed_spans"
    ) == {
        1: (passage, []),
        2: (
            "  Head\n\nmiddle\tpart",
            [{"start": 1, "stop": 51}, {"start": 53, "stop": 103}],
        ),
        3: (texts[3], []),
        4: ("", [{"start": 0, "stop": 50}]),
    }


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "span_hashes",
        lambda hashes, starts, width: np.zeros(len(starts), np.uint64),
    )
    codes = np.array([1, 2, 3, 4, 1, 2, 2, 1, 3, 4])
    is_duplicate = substrings._flag_duplicate_windows(
        codes, np.arange(0, 10, 2), np.array([5, 6, 7, 8, 1]), 2
    )
    assert is_duplicate.tolist() == [False, True, True, False, False]


def test_passage_in_every_document_does_not_skew_buckets(spark):
    texts = {
        seed: f"{generate_prose(seed, 60)} {generate_prose('shared', 60)} {generate_prose(-seed - 0.5, 60)}"
        for seed in range(1500)
    }
    is_common = np.zeros(1 << substrings._PHRASE_CELL_BITS, bool)
    is_common[
        substrings._common_phrase_cells(
            documents(spark, texts), substrings.MINIMISER_WORDS
        )
    ] = True
    docs = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    rows = (
        substrings._build_bucket_rows(docs, 50, is_common, buckets=100)["n_windows"]
        .drop_null()
        .to_pylist()
    )
    window_counts = [np.frombuffer(row, np.int32).sum() for row in rows]
    assert max(window_counts) < 2 * sum(window_counts) / 100


def test_oversized_bucket_is_processed_in_multiple_rounds(
    spark, configure, monkeypatch
):
    # Batches this small hide common phrases, so the shared passage's minimisers become hot keys and skew their buckets.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    texts = [
        f"{generate_prose(seed, 30)} {generate_prose('shared', 55)} {generate_prose(f'end {seed % 40}', 30)}"
        for seed in range(120)
    ]
    rounds = []
    monkeypatch.setattr(
        substrings, "stored", lambda df: rounds.append(df) or stored(df)
    )
    assert_matches_brute_force(
        spark,
        assign_doc_ids([*texts, *["to and fro " * 900] * 4]),
        50,
        bytes_per_bucket=1000,
    )
    assert len(rounds) > 1


def test_bucket_chunks_are_size_bounded_with_two_row_minimum():
    def get_chunk_row_counts(sizes: list[int]) -> list[int]:
        table = pa.table(
            {
                "words": [
                    zstandard.compress(b"x" * size) if size else None for size in sizes
                ]
            }
        )
        return [
            len(chunk)
            for chunk in substrings._iter_bucket_chunks(table.to_batches(3), 1000)
        ]

    assert get_chunk_row_counts([100] * 25) == [10, 10, 5]
    assert get_chunk_row_counts([5000] * 5) == [2, 2, 1]
    assert get_chunk_row_counts([0, 0, 400, 0, 400, 0]) == [6]


def test_repeated_passage_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("repeated_passage_report", sample_dir)
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.repeated_passage_report(spark, sample_dir), expected)
