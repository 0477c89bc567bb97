"""Test the pipeline against reference implementations of its stages, applied in sequence."""

from collections import defaultdict

import pytest

import corpus_pipeline
from matchlytics.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, load_texts, split_words
from tests.llm.test_packing import get_sequence_lengths
from tests.support import collect_rows


def test_packed_tokens_decode_to_filtered_corpus(spark, league_dir):
    quality_flags = collect_by_id(queries.quality_report(spark, league_dir), "kept")
    filtered = {
        doc_id: text
        for doc_id, text in load_texts(league_dir).items()
        if quality_flags[doc_id]
    }
    trimmed = brute_force.remove_common_lines(filtered)
    clusters = brute_force.find_near_duplicates(trimmed)
    deduplicated = {
        doc_id: text
        for doc_id, text in trimmed.items()
        if clusters[doc_id][1] == doc_id
    }
    expected = brute_force.remove_duplicate_spans(deduplicated)
    assert (
        len(quality_flags) > len(filtered) > len(deduplicated) and trimmed != filtered
    )
    assert any(
        words != split_words(deduplicated[doc_id]) for doc_id, words in expected.items()
    )

    packed_rows = collect_rows(corpus_pipeline.run(spark, league_dir))
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["piece"]):
        tokens_by_doc[row["doc_id"]] += brute_force.unpacked(row["token_ids"])
    decode = brute_force.tokenizer(queries.BYTE_TOKENIZER).decode
    assert {
        doc_id: split_words(decode(tokens[:-1]))
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
    assert sum(get_sequence_lengths(packed_rows, 2048)) == sum(
        map(len, tokens_by_doc.values())
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name: str, condition: str):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    args = ["--data", sample_dir, "--output", str(tmp_path)]
    even_stage = make_stage("even", "doc_id % 2 = 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_stage("third", "raise_error('cut off') IS NULL")],
    )
    with pytest.raises(Exception, match="cut off"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [even_stage, make_stage("third", "doc_id % 3 = 0")]
    )
    corpus_pipeline.main(args)
    assert started_stages == ["even", "third", "third"]
    expected = {
        doc_id: text
        for doc_id, text in load_texts(sample_dir).items()
        if doc_id % 6 == 0
    }
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/third"), "text") == expected
