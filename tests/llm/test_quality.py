"""Test the quality metrics, the label model, and its predictions against held-out labels."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from matchlytics.llm import queries
from matchlytics.llm.quality import fit_label_model, score_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_prose,
    load_texts,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_metrics_match_brute_force(spark, sample_dir):
    rng, phrase = random.Random(0), "a b c d e"
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *load_texts(sample_dir).values(),
            *(
                generate_prose(1, 9),
                generate_prose(1, 10),
                f"{phrase} {generate_prose(2, 40)} {phrase}",
                f"{phrase} {generate_prose(2, 39)} {phrase}",
            ),
            *("x " * 5, "x " * 6, "a\na\n \n \na \nA\na", "#*$%&|<> 😀😀 @^"),
            *("".join(rng.choices(["a ", "b ", "\n", "\t"], k=80)) for _ in range(40)),
        ]
    )
    expected = {
        doc_id: brute_force.compute_base_metrics(text) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(score_quality(documents(spark, texts)), *BASE_METRIC_COLUMNS)
        == expected
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.55)

    def sample_votes(label: int) -> tuple[int, ...]:
        return tuple(
            rng.choice([0, label if rng.random() < accuracy else -label])
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(100_000)),
        5,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejection_requires_multiple_negative_votes(spark):
    texts = {doc_id: generate_prose(doc_id, 80) for doc_id in range(50)}
    texts[50] = (
        generate_prose(50, 80)
        .replace(" the ", " the $")
        .replace(" of ", " of #")
        .replace(" and ", " and #")
    )
    texts[51] = generate_prose(51, 80).replace(" ", "$$$ ")
    result = collect_by_id(
        score_quality(documents(spark, texts)), "votes", "base_failed", "kept"
    )
    assert -1 in result[50][0]
    assert not result[51][1]
    assert [doc_id for doc_id, (*_, is_kept) in result.items() if not is_kept] == [51]


def test_predictions_match_labels(spark, season_dir):
    """Exclude base check failures from recall: good documents under ten words are rejected before the model applies."""
    predictions = collect_by_id(
        queries.quality_report(spark, season_dir), "base_failed", "kept"
    )
    labels = pq.read_table(f"{season_dir}/labels.parquet").to_pylist()
    labeled_predictions = [
        (row["quality"], *predictions[row["doc_id"]]) for row in labels
    ]
    good_doc_predictions = [
        is_kept
        for label, base_failed, is_kept in labeled_predictions
        if label == 1 and not base_failed
    ]
    bad_doc_predictions = [
        is_kept for label, _, is_kept in labeled_predictions if label == 0
    ]
    assert sum(good_doc_predictions) >= 0.998 * len(good_doc_predictions)
    assert sum(bad_doc_predictions) <= 0.05 * len(bad_doc_predictions)
