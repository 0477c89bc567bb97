"""Vectorised byte-pair encoding (BPE) merges, several times faster than the tokenizer's word-by-word loop.

This applies to vocabularies that use the GPT-2 or CLIP pre-tokenization pattern. Under both, a run of letters
and its leading space are merged independently, and text can be split at the boundaries :func:`pre_tokenize` picks.
"""

import json
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchlytics.llm.arrays import from_binary, lengths_to_offsets, ranges, to_binary

# The Latin, Greek and Cyrillic letters that remain one letter when normalised and lowercased.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) in ("Lu", "Ll") and len(letter.lower()) == 1
)
PLAIN_WORD = f"^ ?[{_LETTERS}]{{1,32}}$"


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that can end one of the characters."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, characters):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_ENDS_LETTER = _build_suffix_lookup(_LETTERS)
_ENDS_WHITESPACE = _build_suffix_lookup(filter(str.isspace, map(chr, range(0x3001))))


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace, after runs of letters and after single line feeds.

    Returns the pre-tokens and each text's offset into them.
    """
    data = from_binary(texts.cast(pa.binary()), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    positions = np.flatnonzero(data[2:-1] < ord("A")) + 2
    current_byte = data[positions]
    previous_bytes = (data[positions - 2], data[positions - 1])
    starts_whitespace = (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    ) & ~_ENDS_WHITESPACE[previous_bytes]
    line_starts = positions[starts_whitespace & (current_byte == ord("\n"))] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[line_starts] = (data[line_starts] > ord(" ")) & (
        data[line_starts] < 0x80
    )
    is_boundary[positions[starts_whitespace | _ENDS_LETTER[previous_bytes]]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class WordMerger:
    """Batch BPE encoder built from a tokenizer's merges and each letter's mid-word and end-of-word base tokens."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._pairs = pa.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        base_tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": config["model"] | {"merges": []}})
        )
        base_ids = [[] for _ in range(2 * ord(_LETTERS[-1]) + 2)]
        for character in f" {_LETTERS}":
            base_ids[2 * ord(character)] = base_tokenizer.encode(
                f"{character}a", add_special_tokens=False
            ).ids[:-1]
            base_ids[2 * ord(character) + 1] = base_tokenizer.encode(
                character, add_special_tokens=False
            ).ids
        self._spellings = pa.array(base_ids, pa.list_(pa.int32()))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that match ``PLAIN_WORD``, returning the token ids and each word's offset into them.

        Words with the same token count form a matrix. Each row merges its best-ranked pair, the leftmost
        on ties, and moves to the next narrower matrix; a row with no mergeable pair is done.
        """
        ids, offsets = self._spelled(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        active, matrix = np.empty(0, np.int64), ids[:0]
        for width in range(lengths.max(initial=1), 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            active = np.concatenate([active, new_rows])
            matrix = np.concatenate(
                [matrix.reshape(-1, width), ids[starts[new_rows, None] + columns]]
            )
            pairs = matrix[:, :-1].astype(np.int64) << 32 | matrix[:, 1:]
            ranks = (
                pc.index_in(pairs.ravel(), self._pairs)
                .fill_null(len(self._pairs))
                .to_numpy()
                .reshape(pairs.shape)
            )
            merge_idx = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(ranks)), merge_idx]
            done = best_rank == len(self._pairs)
            ids[starts[active[done], None] + columns], lengths[active[done]] = (
                matrix[done],
                width,
            )
            active = active[~done]
            matrix = matrix[~done]
            merge_idx = merge_idx[~done]
            matrix[np.arange(len(matrix)), merge_idx] = self._merged[best_rank[~done]]
            matrix = matrix[columns != merge_idx[:, None] + 1]
        ids[starts[active]], lengths[active] = matrix, 1
        return ids[ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text = from_binary(words.cast(pa.binary()), np.uint8).tobytes().decode()
        lookup_indices = 2 * np.frombuffer(text.encode("utf-32-le"), "<i4")
        word_offsets = lengths_to_offsets(pc.utf8_length(words))
        lookup_indices[word_offsets[1:] - 1] += 1
        base_ids = self._spellings.take(lookup_indices)
        return (
            base_ids.flatten().to_numpy().copy(),
            base_ids.offsets.to_numpy()[word_offsets],
        )
