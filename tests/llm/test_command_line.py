"""Tests for the corpus processing CLI."""

from collections import Counter

import numpy as np
import pytest

from matchlytics.llm.__main__ import main
from matchlytics.llm.bpe import tokenizer_path
from matchlytics.llm.queries import BYTE_TOKENIZER
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_prose,
    run_reference_sql,
    load_texts,
)
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads its output from a directory named after the command."""

    def run_command(command: str, **options):
        output_dir = f"{tmp_path}/{command}"
        cli_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *cli_args, f"--output={output_dir}"])
        return spark.read.parquet(output_dir)

    return run_command


def test_operator_output_preserves_document_columns(run, sample_dir):
    result = run("drop-common-lines", documents=f"{sample_dir}/documents.parquet")
    assert {"lang", "source", "n_dropped"} <= set(result.columns)
    assert collect_by_id(result, "text") == brute_force.remove_common_lines(
        load_texts(sample_dir)
    )


def test_encode_round_trips_and_pack_preserves_token_count(run, spark, tmp_path):
    texts = {seed: generate_prose(seed, 7 * seed) for seed in range(12)}
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    documents(spark, texts).write.parquet(f"{tmp_path}/texts")
    encoded = run("encode", documents=tmp_path / "texts", tokenizer=tokenizer)
    assert (
        collect_by_id(
            run("decode", encoded=tmp_path / "encode", tokenizer=tokenizer), "decoded"
        )
        == texts
    )
    sequences = run(
        "pack",
        documents=tmp_path / "texts",
        tokenizer=tokenizer,
        separator=50256,
        sequence_tokens=128,
    )
    lengths = [len(brute_force.unpacked(row.token_ids)) for row in sequences.collect()]
    assert max(lengths) == 128 and sum(lengths) == sum(
        collect_by_id(encoded, "n_tokens").values()
    ) + len(texts)


def test_shards_are_balanced_and_contain_each_document_once(run, sample_dir):
    shard_by_doc = collect_by_id(
        run("shard", documents=f"{sample_dir}/documents.parquet", shards=7), "shard"
    )
    shard_sizes = Counter(shard_by_doc.values())
    assert shard_by_doc.keys() == load_texts(sample_dir).keys()
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_count_tokens_supports_uint32_token_files(run, tmp_path):
    np.array([5, 6, 70_000, 7, 70_000], "<u4").tofile(tmp_path / "tokens.bin")
    counts = run(
        "count-tokens",
        token_files=tmp_path / "tokens.bin",
        separator=70_000,
        token_bytes=4,
    )
    assert [row.n_tokens for row in counts.orderBy("number").collect()] == [2, 1]


def test_embedding_self_search_matches_reference(run, sample_dir):
    embeddings_path = f"{sample_dir}/embeddings.parquet"
    result = run("search", embeddings=embeddings_path, queries=embeddings_path).filter(
        "query_id % 100 = 0"
    )
    assert_same_rows(result, run_reference_sql("nearest_embeddings", sample_dir))
