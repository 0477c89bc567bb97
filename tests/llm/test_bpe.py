"""Tests that chunked BPE encoding matches the tokenizer's output on the full text."""

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchlytics.llm import bpe, queries
from tests.llm.brute_force import token_ids, tokenizer, unpacked
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_prose,
    load_texts,
)

FRAGMENTS = [
    *(
        "a",
        "ab",
        "The",
        "'s",
        "'ll",
        "'",
        "!",
        "1",
        "23",
        "é",
        "é",
        "̣",
        "İ",
        "Σ",
        "語",
        "😀",
        "ᄀ",
        "ᅡ",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "᠎", " ", "　"),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>"),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(FRAGMENTS),
        st.sampled_from([1, 1, 1, 1, 2, 3, 70, 333]),
    ),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def vocabulary(request):
    return request.param


@pytest.fixture(scope="module")
def codec(spark, vocabulary):
    return bpe.Codec(spark, bpe.tokenizer_path(vocabulary), by_word=True)


@settings(
    max_examples=150,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(text=EDGE_CASE_TEXT_STRATEGY, leaf_chars=st.integers(7, 400))
def test_merged_chunks_match_full_text_encoding(codec, vocabulary, text, leaf_chars):
    chunks = bpe._bisect_text(text, leaf_chars)
    encoded_chunks = list(map(bpe._EncodedChunk, chunks, codec.token_ids(chunks)))
    assert bpe._merge_chunk_tree(codec, encoded_chunks).ids.tolist() == token_ids(
        vocabulary, text
    )


@settings(
    max_examples=200,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS + [" "] * 12)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(codec, vocabulary, texts):
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == [
        token_ids(vocabulary, text) for text in texts
    ]


def test_bpe_merges_on_plain_words_match_tokenizer(codec, vocabulary):
    rng = random.Random(0)
    alphabets = [
        "a",
        "ab",
        "aeinrst",
        "aéüñAÉß",
        "оаеинт",
        [chr(code) for code in range(0x41, 0x500)],
    ]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 36)))
        for _ in range(3000)
    ]
    text = " ".join([*words, *alphabets[-1]])
    assert unpacked(codec.encode(pa.array([text]))[0].as_py()) == token_ids(
        vocabulary, text
    )


def test_per_word_encoding_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(tokenizer(queries.BYTE_TOKENIZER).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.Codec(spark, str(tmp_path / "tokenizer.json"), by_word=True)


def test_distributed_encoding_handles_long_and_edge_case_texts(
    spark, codec, vocabulary
):
    no_space_texts = [
        generate_prose(1, 3000).replace(" ", ""),
        "a" * 5001,
        "b" + "ha" * 2500,
        "=" * 3000 + "'s",
        "7" * 2001,
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *no_space_texts,
            generate_prose(2, 4000),
            "x" + " " * 3000 + "y",
            "<|endoftext|>" * 300,
        ]
    )
    result = collect_by_id(
        bpe.encode(documents(spark, texts), codec, 500, True),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    for doc_id, text in texts.items():
        ids = token_ids(vocabulary, text)
        decoded = tokenizer(vocabulary).decode(ids, skip_special_tokens=False)
        assert (unpacked(result[doc_id][0]), *result[doc_id][1:]) == (
            ids,
            len(ids),
            decoded,
        )


def test_byte_level_round_trip_without_per_word_encoding(spark):
    codec = bpe.Codec(spark, bpe.tokenizer_path(queries.BYTE_TOKENIZER))
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_prose(1, 900), "".join(FRAGMENTS) * 9]
    )
    decoded = bpe.decode(
        bpe.encode(documents(spark, texts), codec, leaf_chars=64), codec
    )
    assert collect_by_id(decoded, "decoded") == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def test_decode_ignores_null_and_unknown_ids(spark, codec, vocabulary):
    rows = [
        (1, None),
        (2, np.array([999_999, 500, 999_999, 600], "<u4").tobytes()),
        (3, b""),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id BIGINT, token_ids BINARY").coalesce(1),
        codec,
    )
    assert collect_by_id(decoded, "decoded") == {
        1: "",
        2: tokenizer(vocabulary).decode([500, 600]),
        3: "",
    }


def test_sample_corpus_matches_reference(spark, league_dir):
    def compute_expected(text: str) -> tuple[int, str, str]:
        ids = token_ids(queries.WORD_TOKENIZER, text)
        decoded = tokenizer(queries.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return (
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    result = collect_by_id(
        queries.tokenizer_round_trip(spark, league_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert result == {
        doc_id: compute_expected(text)
        for doc_id, text in load_texts(league_dir).items()
    }
