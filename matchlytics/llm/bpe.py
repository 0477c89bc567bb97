"""Byte-pair encoding and decoding. Long texts are encoded in chunks and merged without changing the result.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlytics.llm.arrays import (
    SLICE_BYTES,
    from_binary,
    lengths_to_offsets,
    run_bounds,
    slice_text_batches,
    to_binary,
)
from matchlytics.llm.corpus import deduplicate_by_id, select_texts
from matchlytics.llm.word_merges import PLAIN_WORD, WordMerger, pre_tokenize

TOKEN = np.dtype("<u4")
LEAF_CHARS = 32_768

_FIRST_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 16
_TEXTS_PER_CALL = 256
_PROBE_TEXT = "It's 1234 words,\nsaid\n\nZoë:  ça va?"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class Codec:
    """Broadcast tokenizer loaded from a ``tokenizers`` file. It does not pad, truncate or add special tokens.

    Set ``by_word`` for vocabularies that use the GPT-2 or CLIP pre-tokenization pattern. Each distinct word
    in a batch is then encoded once, and plain words are encoded in bulk (:mod:`matchlytics.llm.word_merges`).
    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_word: bool = False,
        plain_specials: bool = False,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_special = max(map(len, special_tokens), default=0)
        self._merger = WordMerger(tokenizer) if by_word else None
        self._plain_specials = plain_specials
        # Workers cache broadcast values across tasks, so each worker parses the vocabulary only once.
        self._shared_tokenizer = spark.sparkContext.broadcast(tokenizer)
        probe = " ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].as_py()
            != self.token_ids([probe])[0].tobytes()
        ):
            raise ValueError(f"{path} cannot be applied word by word")

    @property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._shared_tokenizer.value
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def token_ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text by calling the tokenizer directly."""
        return [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN)
            for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if self._merger is None:
            return self._encode_each(texts)
        words, text_bounds = pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        is_plain = pc.match_substring_regex(dict_encoded.dictionary, PLAIN_WORD)
        ids, bounds = self._merger.encode(
            pc.if_else(is_plain, dict_encoded.dictionary, "a")
        )
        fallback_ids = self._encode_each(
            dict_encoded.dictionary.filter(pc.invert(is_plain))
        )
        packed = pc.replace_with_mask(
            to_binary(ids.astype(TOKEN), bounds), pc.invert(is_plain), fallback_ids
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                text_bounds, packed.take(dict_encoded.indices)
            ),
            b"",
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            packed.append(to_binary(np.array(encoding.ids, TOKEN), bounds))
        return pa.concat_arrays(packed)

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids, keeping special tokens and skipping unknown ids."""
        tokenizer = self._tokenizer
        ids = from_binary(packed, TOKEN)
        bounds = lengths_to_offsets(
            pc.binary_length(packed).to_numpy() // TOKEN.itemsize
        )
        if tokenizer.decoder is not None:
            rows = (ids[start:stop].tolist() for start, stop in pairwise(bounds))
            return pa.array(
                [tokenizer.decode(row, skip_special_tokens=False) for row in rows],
                pa.string(),
            )
        # Without a decoder, tokens are joined with spaces.
        dict_encoded = pa.array(ids).dictionary_encode()
        tokens = pa.array(
            map(tokenizer.id_to_token, dict_encoded.dictionary.to_pylist()), pa.string()
        )
        tokens = tokens.take(dict_encoded.indices)
        bounds -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), bounds
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, tokens.drop_null()), " "
        )


def encode(
    docs: DataFrame,
    codec: Codec,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per document, identical to tokenizing the full text in one call.

    Long texts are recursively bisected, regardless of word boundaries, into leaf chunks of at most
    ``leaf_chars`` characters. Leaves are encoded in parallel and then merged pairwise up the tree.
    Texts that fit in one leaf are not shuffled. ``with_decoded`` adds the ``decoded`` column of
    :func:`decode` in the same pass.

    Null or empty text produces no tokens. Null ids are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input produces an empty result.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf must hold at least one character")
    schema = "doc_id BIGINT, token_ids BINARY" + (
        ", decoded STRING" if with_decoded else ""
    )

    def build_output(doc_ids: pa.Array, token_ids: pa.Array) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
        return (
            batch.append_column("decoded", codec.decode(token_ids))
            if with_decoded
            else batch
        )

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_output(batch["doc_id"], codec.encode(batch["text"]))
            for batch in slice_text_batches(batches)
        )

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("token_ids", codec.encode(batch["text"]))
            for batch in slice_text_batches(batches)
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        ordered = leaves.sort_by("leaf").to_pylist()
        root = _merge_chunk_tree(
            codec,
            [
                _EncodedChunk(leaf["text"], np.frombuffer(leaf["token_ids"], TOKEN))
                for leaf in ordered
            ],
        )
        return pa.table(
            build_output(
                pa.array([ordered[0]["doc_id"]]), pa.array([root.ids.tobytes()])
            )
        )

    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "is_long", F.length("text") > leaf_chars
    )
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    encoded_long_texts = (
        texts.filter("is_long")
        .mapInArrow(
            partial(_split_into_leaves, leaf_chars),
            "doc_id BIGINT, leaf BIGINT, text STRING",
        )
        .repartition("doc_id", "leaf")
        .mapInArrow(
            encode_leaves, "doc_id BIGINT, leaf BIGINT, text STRING, token_ids BINARY"
        )
        .groupBy("doc_id")
        .applyInArrow(merge_leaves, schema)
    )
    encoded = (
        texts.filter("NOT is_long")
        .mapInArrow(encode_short_texts, schema)
        .unionByName(encoded_long_texts)
    )
    return encoded.withColumn(
        "n_tokens", F.expr(f"length(token_ids) DIV {TOKEN.itemsize}")
    )


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null or empty ids decode to an empty string."""

    @F.arrow_udf("string")
    def decode_token_ids(packed: pa.Array) -> pa.Array:
        bounds = run_bounds(
            lengths_to_offsets(pc.binary_length(packed).to_numpy())[:-1] // SLICE_BYTES
        )
        return pa.concat_arrays(
            [codec.decode(packed[start:stop]) for start, stop in pairwise(bounds)]
        )

    return df.withColumn(
        "decoded", decode_token_ids(F.coalesce("token_ids", F.lit(b"")))
    )


class _EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


def _split_into_leaves(
    leaf_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {"doc_id": doc["doc_id"], "leaf": leaf_idx, "text": leaf}
                for doc in batch.to_pylist()
                for leaf_idx, leaf in enumerate(_bisect_text(doc["text"], leaf_chars))
            ]
        )


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect a text into leaf chunks.

    Never splits before a combining mark, because Unicode normalisation can reorder any number of them.
    """
    split_points = (
        pos
        for pos in range(len(text) // 2, len(text))
        if not unicodedata.category(text[pos]).startswith("M")
    )
    if len(text) <= leaf_chars or (middle := next(split_points, None)) is None:
        return [text]
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _merge_chunk_tree(codec: Codec, chunks: Sequence[_EncodedChunk]) -> _EncodedChunk:
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_chunks(
        codec,
        _merge_chunk_tree(codec, chunks[:middle]),
        _merge_chunk_tree(codec, chunks[middle:]),
    )


def _merge_chunks(
    codec: Codec, left: _EncodedChunk, right: _EncodedChunk
) -> _EncodedChunk:
    """Merge two adjacent chunks by re-encoding a window around their boundary.

    The window doubles until it matches both chunks beyond the changed tokens. Its two halves are also
    encoded separately. Comparing them with the window identifies the tokens affected by the split, and
    comparing them with the chunks verifies that the window's own edges do not affect the result.
    """
    radius = max(_FIRST_WINDOW_CHARS, 2 * codec.longest_special)
    while True:
        before = left.text[-radius:]
        after = right.text[:radius]
        tail, head, window = codec.token_ids([before, after, before + after])
        prefix_len = _common_prefix_length(tail, window)
        suffix_len = _common_prefix_length(head[::-1], window[prefix_len:][::-1])
        stale_left = len(tail) - prefix_len
        stale_right = len(head) - suffix_len
        left_matches = (
            before == left.text
            or _common_prefix_length(tail[::-1], left.ids[::-1])
            >= stale_left + _MIN_MATCHING_TOKENS
        )
        right_matches = (
            after == right.text
            or _common_prefix_length(head, right.ids)
            >= stale_right + _MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            boundary_ids = window[prefix_len : len(window) - suffix_len]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - stale_left],
                    boundary_ids,
                    right.ids[stale_right:],
                ]
            )
            return _EncodedChunk(left.text + right.text, ids)
        radius *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
