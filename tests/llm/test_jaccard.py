"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from matchlytics.llm import jaccard, queries
from matchlytics.llm.jaccard import jaccard_join
from matchlytics.sources.storage import stored
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_prose,
    load_texts,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")
THRESHOLD = Fraction(4, 5)


def build_matrix_rows(spark, texts):
    members, shared = jaccard._build_incidence(documents(spark, texts), 5, 20_000)
    nodes = jaccard._with_representatives(
        members.filter("first = doc_id AND others = 0")
    )
    return stored(jaccard._build_matrix_rows(nodes, members, shared, THRESHOLD))


def test_duplicates_chains_boilerplate_and_edge_cases_match_reference(spark):
    original = generate_prose(1, 120)
    boilerplate = generate_prose(2, 200)
    chain_words = generate_prose(3, 600).split()
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[original] * 9,
            original.upper().replace(" ", "\n\t"),
            *(replace_random_words(original, seed, 1 + seed % 3) for seed in range(45)),
            *(
                f"{boilerplate} {generate_prose(100 + seed, 3 * seed)}"
                for seed in range(30)
            ),
            *(
                " ".join(chain_words[start : start + 150])
                for start in range(0, 400, 12)
            ),
            "Ä b c",
            "ä B c",
            "ä b c",
        ]
    )
    result = jaccard_join(documents(spark, texts), bytes_per_block=10_000, tile_rows=16)
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.find_near_duplicates(
        texts
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = {
        1: " ".join(words[:14]),
        2: " ".join(words[:12]),
        3: " ".join(words[20:33]),
        4: " ".join(words[20:31]),
    }
    result = collect_by_id(jaccard_join(documents(spark, texts)), *RESULT_COLUMNS)
    assert result == {1: (10, 1, 1), 2: (8, 1, 1), 3: (9, 3, 0), 4: (7, 4, 0)}


@pytest.mark.parametrize("n, threshold", [(1, Fraction(2, 3)), (2, Fraction(3, 10))])
def test_small_vocabulary_with_high_overlap_matches_reference(spark, n, threshold):
    rng = random.Random(n)
    texts = assign_doc_ids(
        [" ".join(rng.choices("abcdefghij", k=rng.randint(0, 14))) for _ in range(150)]
    )
    result = jaccard_join(
        documents(spark, texts), n, float(threshold), bytes_per_block=300, tile_rows=40
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.find_near_duplicates(
        texts, n, threshold
    )


def test_null_and_blank_documents_have_no_links(spark):
    texts = {1: None, 2: "", 3: " \n"}
    assert collect_by_id(jaccard_join(documents(spark, texts)), *RESULT_COLUMNS) == {
        1: (0, 1, 0),
        2: (0, 2, 0),
        3: (0, 3, 0),
    }


def test_shared_boilerplate_produces_no_matrix_rows(spark):
    texts = assign_doc_ids(
        [
            f"{generate_prose(seed, 40)} {generate_prose('shared', 100)}"
            for seed in range(200)
        ]
    )
    assert build_matrix_rows(spark, texts).isEmpty()


def test_near_duplicate_clique_produces_no_tiles(spark):
    original = generate_prose(1, 200)
    rows = build_matrix_rows(
        spark,
        dict(
            enumerate(
                [
                    original,
                    *(replace_random_words(original, seed, 2) for seed in range(299)),
                ]
            )
        ),
    )
    cliques = jaccard._find_cliques(rows, THRESHOLD, tile_rows=16)
    assert [(row.root, row.links) for row in cliques.collect()] == [(0, 299)] * 300
    assert jaccard._build_tiles(rows, cliques, tile_rows=16).isEmpty()


def test_cliques_with_outliers_and_borderline_cliques_match_reference(spark):
    # With one edit each, two 94-word texts are guaranteed to meet the threshold, but two 93-word texts are not.
    texts = assign_doc_ids(
        [
            *(
                replace_random_words(generate_prose(n_words, n_words), seed, 1)
                for n_words in (93, 94)
                for seed in range(50)
            ),
            *(
                replace_random_words(generate_prose(1, 200), seed % 70, 1)
                for seed in range(90)
            ),
            *(
                replace_random_words(generate_prose(1, 200), 100 + seed, 2 + seed % 5)
                for seed in range(40)
            ),
            *(
                f"{generate_prose(2, 84)} {generate_prose(200 + seed, 8 + seed % 5)}"
                for seed in range(60)
            ),
        ]
    )
    result = jaccard_join(documents(spark, texts), bytes_per_block=50_000, tile_rows=12)
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.find_near_duplicates(
        texts
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    result = queries.near_copy_groups(spark, sample_dir)
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.find_near_duplicates(
        load_texts(sample_dir)
    )
