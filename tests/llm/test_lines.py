"""Tests for line deduplication, covering boundary conditions and parity with the reference implementations."""

from matchlytics.llm import queries
from matchlytics.llm.lines import drop_common_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    run_reference_sql,
)
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter for updates!"


def test_line_at_length_and_frequency_thresholds_is_kept_only_in_last_document(spark):
    texts = {
        1: f"first\n{FOOTER}\nlast\n",
        2: f" \t{FOOTER.upper()}\r\n{FOOTER}",
        3: f"\n{FOOTER}",
        4: FOOTER,
        5: f"{FOOTER}\n{FOOTER}",
    }
    assert len(FOOTER) == 40
    assert collect_by_id(
        drop_common_lines(documents(spark, texts)), "text", "n_lines", "n_dropped"
    ) == {
        1: ("first\nlast\n", 4, 1),
        2: ("", 2, 2),
        3: ("", 2, 1),
        4: ("", 1, 1),
        5: (texts[5], 2, 0),
    }


def test_keeps_short_infrequent_and_near_duplicate_lines(spark):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 5,
            *["é" * 39 + "  "] * 6,
            *[f"{FOOTER}\n{FOOTER}"] * 4,
            f"{FOOTER} ",
            *[f"Ä{FOOTER}", f"ä{FOOTER}"] * 3,
        ]
    )
    assert collect_by_id(drop_common_lines(documents(spark, texts)), "text") == texts


def test_ignores_ascii_case_in_non_ascii_lines(spark):
    texts = assign_doc_ids(
        [f"x{i}\nÉ{FOOTER.upper() if i % 2 else FOOTER}\ny" for i in range(6)]
    )
    expected = brute_force.remove_common_lines(texts)
    assert expected != texts
    assert collect_by_id(drop_common_lines(documents(spark, texts)), "text") == expected


def test_sample_corpus_matches_reference(spark, league_dir):
    expected = run_reference_sql("common_line_report", league_dir)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(queries.common_line_report(spark, league_dir), expected)
