"""Brute-force Python reference implementations of the corpus operators."""

from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from matchlytics.llm.bpe import tokenizer_path
from tests.llm.corpora import Texts, ascii_lower, split_words


@cache
def tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(file_name))


def token_ids(file_name: str, text: str | None) -> list[int]:
    return tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def unpacked(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_near_duplicates(
    texts: Texts, n: int = 5, threshold: Fraction = Fraction(4, 5)
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component id and number of near-duplicates."""
    words = {doc_id: split_words(ascii_lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(windows(doc_words, min(n, len(doc_words)))) if doc_words else set()
        for doc_id, doc_words in words.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            if components[a] is not components[b]:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    }


def remove_duplicate_spans(texts: Texts, width: int = 50) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        spans = windows(words, width)
        duplicate_positions = {
            start + offset
            for start, span in enumerate(spans)
            if span in seen
            for offset in range(width)
        }
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(spans)
    return remaining_words


def remove_common_lines(texts: Texts) -> Texts:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    last_doc_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for line in text.split("\n")
            if last_doc_by_line.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams; flag base filter failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    duplicate_positions = {
        start + i
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 5 * len(duplicate_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
        failed,
    )
