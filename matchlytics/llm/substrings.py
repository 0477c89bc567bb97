"""Exact substring deduplication: remove long passages that already occur in an earlier document.

Word windows are counted like k-mers in genomics (Deorowicz et al., "KMC 2", 2015). A window's
minimiser is its lowest-ranked short phrase, so identical windows share a minimiser and adjacent
windows usually do. A run of adjacent windows that share one, a super-k-mer, is shuffled to that
minimiser's bucket as one string, so each word is shuffled about three times rather than once per window.

Two measures limit bucket skew from common passages. Each task deduplicates its own documents before
the shuffle and emits only first occurrences, and phrases with a high document frequency are never
used as minimisers. A bucket that still overflows is read in chunks. Each chunk is deduplicated
separately, and the remaining windows are hash-partitioned into smaller buckets for another round.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import (
    Words,
    from_binary,
    mix64,
    lengths_to_offsets,
    ranges,
    run_bounds,
    sorted_distinct,
    span_hashes,
    union_tables,
    make_struct_array,
    slice_text_batches,
    to_binary,
)
from matchlytics.llm.corpus import (
    bucket_count,
    deduplicate_by_id,
    nest_input_columns,
    select_texts,
)
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.sources.storage import stored

WINDOW_WORDS = 50
MINIMISER_WORDS = 5
TEXT_BYTES_PER_BUCKET = 3 << 20

# A phrase is common if it occurs in this many documents of one slice. Common phrases are identified by the top
# bits of their hash, and only the most frequent are listed: the list reduces skew but does not affect results.
_COMMON_IN_DOCUMENTS = 8
_PHRASE_CELL_BITS = 22
_MAX_COMMON_PHRASES = 1 << 17
# A bucket overflows at about four times its typical size, expressed here in bytes per byte of input text.
_OVERFLOW_FACTOR, _PARTS_OF_OVERFLOW = 12, 256
_MINIMISER_SENTINEL = np.uint64(2**64 - 1)
_COMPARISON_BATCH_SIZE = 16_384
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")

_SPAN_SCHEMA = "span STRUCT<doc_id: BIGINT, start: BIGINT, stop: BIGINT>"
_SUPER_K_MER_COLUMNS = ("words", "doc_ids", "positions", "n_windows")
_BUCKET_ROW_SCHEMA = ", ".join(
    ["bucket INT", _SPAN_SCHEMA, *(f"{name} BINARY" for name in _SUPER_K_MER_COLUMNS)]
)
_CLEANED_TEXT_SCHEMA = "text BINARY, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove duplicate passages from ``text``, adding the word count ``n_removed`` and ``removed_spans``.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words that
    also occur in a document with a smaller id. Windows are taken from the original input and compared
    word for word. Spans are zero-based word offsets with an exclusive ``stop``.

    Texts without such a passage are unchanged, including null, short and internally repetitive ones;
    a later copy of a whole text becomes empty. Rows without an id are dropped and the rest are
    deduplicated by id. Other columns pass through unless a result column replaces them. Empty input
    gives empty output.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    docs = deduplicate_by_id(docs)
    spans = _find_duplicate_spans(select_texts(docs), window, bytes_per_bucket)
    spans = spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(array(start, stop))) AS spans")
    )
    # Spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    joined = nest_input_columns(docs, "n_removed", "removed_spans").join(
        spans.hint("shuffle_hash"), "doc_id", "left"
    )
    affected_text = F.expr("IF(spans IS NULL, NULL, binary(row.text))")
    cleaned = joined.withColumn(
        "cut",
        F.arrow_udf(_remove_spans_batch, _CLEANED_TEXT_SCHEMA)(affected_text, "spans"),
    )
    cleaned = cleaned.withColumn(
        "row",
        F.col("row").withField("text", F.expr("coalesce(string(cut.text), row.text)")),
    )
    return cleaned.select("row.*", "cut.n_removed", "cut.removed_spans")


class _Windows(NamedTuple):
    """Windows stored as ``starts`` offsets into ``words``, each with its document id and position in that document."""

    words: Words
    starts: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray


def _find_duplicate_spans(
    texts: DataFrame, window: int, bytes_per_bucket: int
) -> DataFrame:
    """Return word spans, possibly overlapping, that cover every window found in an earlier document."""
    buckets = bucket_count(texts, bytes_per_bucket)
    common_cells = _common_phrase_cells(texts, min(MINIMISER_WORDS, window))

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(1 << _PHRASE_CELL_BITS, bool)
        is_common[common_cells] = True
        for docs in slice_text_batches(batches):
            yield from _build_bucket_rows(docs, window, is_common, buckets).to_batches()

    def deduplicate_bucket(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _deduplicate_bucket(
            bucket, window, _OVERFLOW_FACTOR * bytes_per_bucket
        ):
            yield from table.to_batches()

    # Sort the input so that a retried task finds the same duplicates locally.
    pending = texts.sortWithinPartitions("doc_id").mapInArrow(
        assign_buckets, _BUCKET_ROW_SCHEMA
    )
    spans = []
    while True:
        by_bucket = pending.repartitionById(
            get_shuffle_partitions(texts.sparkSession), "bucket"
        ).groupBy("bucket")
        deduplicated = stored(
            by_bucket.applyInArrow(deduplicate_bucket, _BUCKET_ROW_SCHEMA)
        )
        spans.append(deduplicated.filter("span.doc_id IS NOT NULL").select("span.*"))
        pending = deduplicated.filter("n_windows IS NOT NULL")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, spans)


def _common_phrase_cells(texts: DataFrame, phrase_words: int) -> np.ndarray:
    counts = texts.mapInArrow(
        partial(_count_common_phrases, phrase_words), "cell INT, documents BIGINT"
    )
    totals = counts.groupBy("cell").agg(F.expr("sum(documents) AS documents"))
    top_cells = totals.orderBy(F.desc("documents"), "cell").limit(_MAX_COMMON_PHRASES)
    return np.array(top_cells.agg(F.collect_list("cell")).first()[0], np.int32)


def _count_common_phrases(
    phrase_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        words = Words(docs["text"])
        row_bits = len(docs).bit_length()
        rows, starts = words.windows(phrase_words)
        phrases = span_hashes(words.hashes(), starts, phrase_words)
        phrase_doc_keys = sorted_distinct(
            phrases >> row_bits << row_bits | rows.astype(np.uint64)
        )
        bounds = run_bounds(phrase_doc_keys >> row_bits)
        doc_counts = np.diff(bounds)
        is_common = doc_counts >= _COMMON_IN_DOCUMENTS
        yield pa.record_batch(
            {
                "cell": _hash_to_cell(phrase_doc_keys[bounds[:-1][is_common]]),
                "documents": doc_counts[is_common],
            }
        )


def _hash_to_cell(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> (64 - _PHRASE_CELL_BITS)).astype(np.int32)


def _build_bucket_rows(
    docs: pa.RecordBatch, window: int, is_common: np.ndarray, buckets: int
) -> pa.Table:
    """Return duplicates within the batch as spans, and the other windows as super-k-mers, one row per bucket."""
    words = Words(docs["text"])
    rows, starts = words.windows(window)
    windows = _Windows(
        words, starts, docs["doc_id"].to_numpy()[rows], starts - words.starts[rows]
    )
    spans, remaining = _deduplicate_windows(windows, window)
    minimisers = _minimisers(words.hashes(), remaining.starts, window, is_common)
    return union_tables(
        {
            "bucket": _key_to_bucket(spans.field("doc_id").to_numpy(), buckets),
            "span": spans,
        },
        _pack_super_k_mers(remaining, minimisers, window, buckets),
    )


def _deduplicate_bucket(
    bucket: Iterable[pa.RecordBatch], window: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a bucket's duplicate spans and, if it has several chunks, the remaining windows for the next round."""
    chunks = _iter_bucket_chunks(bucket, max_bytes)
    first_two = list(islice(chunks, 2))
    for chunk in chain(first_two, chunks):
        bucket_id = chunk["bucket"][0].as_py()
        spans, remaining = _deduplicate_windows(
            _unpack_super_k_mers(chunk, window), window
        )
        overflow = dict.fromkeys(_SUPER_K_MER_COLUMNS, pa.array([], pa.binary()))
        if len(first_two) > 1:
            sub_bucket = (
                mix64(
                    span_hashes(remaining.words.hashes(), remaining.starts, window)
                    + bucket_id
                )
                % _PARTS_OF_OVERFLOW
            )
            overflow = _pack_super_k_mers(
                remaining,
                bucket_id * _PARTS_OF_OVERFLOW + sub_bucket,
                window,
                np.iinfo(np.int32).max,
            )
        spans = pa.chunked_array([spans, *chunk["span"].drop_null().chunks])
        yield union_tables(
            {"bucket": pa.nulls(len(spans), pa.int32()), "span": spans}, overflow
        )


def _iter_bucket_chunks(
    bucket: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a bucket's rows in chunks of about ``max_bytes`` of uncompressed text.

    A row's counted size is capped at half that limit, so each round at least halves a bucket's row count.
    """

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in bucket:
            sizes = [
                zstandard.frame_content_size(words) if words else 0
                for words in batch["words"].to_pylist()
            ]
            offsets = total_bytes + lengths_to_offsets(
                np.minimum(sizes, max_bytes // 2)
            )
            chunk_ids = offsets[:-1] // max_bytes
            total_bytes = offsets[-1]
            for start, stop in pairwise(run_bounds(chunk_ids)):
                yield chunk_ids[start], batch.slice(start, stop - start)

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in slices])


def _deduplicate_windows(
    windows: _Windows, window: int
) -> tuple[pa.StructArray, _Windows]:
    """Return spans for windows that also occur here under a smaller document id, and the remaining windows."""
    words, starts, doc_ids, positions = windows
    is_duplicate = _flag_duplicate_windows(words.codes, starts, doc_ids, window)
    remaining = _Windows(
        words, starts[~is_duplicate], doc_ids[~is_duplicate], positions[~is_duplicate]
    )
    return (
        _covering_spans(doc_ids[is_duplicate], positions[is_duplicate], window),
        remaining,
    )


def _pack_super_k_mers(
    windows: _Windows, keys: np.ndarray, window: int, buckets: int
) -> dict:
    """Pack each run of consecutive windows with the same key into a string, and each bucket's strings into a row."""
    words, starts, doc_ids, positions = windows
    runs = run_bounds(
        keys, doc_ids, starts - np.arange(len(starts)), starts - positions
    )
    bucket = _key_to_bucket(keys[runs[:-1]], buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    run_starts = runs[:-1][order]
    n_windows = np.diff(runs)[order]
    strings = _join_word_runs(words, starts[run_starts], n_windows + window - 1)
    bounds = run_bounds(bucket)
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "bucket": bucket[bounds[:-1]],
        "words": pa.array(
            [
                compressor.compress(b" ".join(islice(strings, n)))
                for n in np.diff(bounds)
            ],
            pa.binary(),
        ),
        "doc_ids": to_binary(doc_ids[run_starts], bounds),
        "positions": to_binary(positions[run_starts].astype(np.int32), bounds),
        "n_windows": to_binary(n_windows.astype(np.int32), bounds),
    }


def _key_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % buckets).astype(np.int32)


def _minimisers(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, is_common: np.ndarray
) -> np.ndarray:
    """Return each window's minimum hash over uncommon phrases, or the window's hash if all its phrases are common."""
    phrase_words = min(MINIMISER_WORDS, window)
    min_hashes = span_hashes(
        word_hashes, np.arange(len(word_hashes) - phrase_words + 1), phrase_words
    )
    min_hashes[is_common[_hash_to_cell(min_hashes)]] = _MINIMISER_SENTINEL
    covered = 1
    phrases_per_window = window - phrase_words + 1
    while covered < phrases_per_window:
        step = min(covered, phrases_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    minimisers = min_hashes[starts]
    all_common = minimisers == _MINIMISER_SENTINEL
    minimisers[all_common] = span_hashes(word_hashes, starts[all_common], window)
    return minimisers


def _join_word_runs(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Join each run of words with single spaces."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.flat)], words.flat), b" "
    )[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words.flat).to_numpy() + 1)
    byte_ranges = zip(
        word_starts[starts].tolist(),
        word_starts[starts + lengths].tolist(),
        strict=True,
    )
    return (text[start : stop - 1] for start, stop in byte_ranges)


def _unpack_super_k_mers(chunk: pa.Table, window: int) -> _Windows:
    """Expand the super-k-mers in a chunk of a bucket into windows."""
    decompressor = zstandard.ZstdDecompressor()
    strings = pa.array(
        map(decompressor.decompress, chunk["words"].drop_null().to_pylist()),
        pa.binary(),
    )
    n_windows = from_binary(chunk["n_windows"], np.int32)
    return _Windows(
        Words(strings.view(pa.string())),
        starts=ranges(lengths_to_offsets(n_windows + window - 1)[:-1], n_windows),
        doc_ids=np.repeat(from_binary(chunk["doc_ids"], np.int64), n_windows),
        positions=ranges(from_binary(chunk["positions"], np.int32), n_windows),
    )


def _flag_duplicate_windows(
    codes: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that equal one in a document with a smaller id.

    Sorting by hash groups identical windows and lets unique ones be skipped. On a hash collision,
    the remaining windows are sorted by their words instead.
    """
    hashes = span_hashes(mix64(codes), starts, window)
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    order = order[np.repeat(counts > 1, counts)]
    is_duplicate = np.zeros(len(starts), bool)
    if len(order):
        windows = sliding_window_view(codes, window)
        bounds = _bounds_of_equal_windows(windows, starts[order])
        if len(bounds) - 1 > np.count_nonzero(counts > 1):
            order = order[np.lexsort(windows[starts[order]].T)]
            bounds = _bounds_of_equal_windows(windows, starts[order])
        is_duplicate[order] = doc_ids[order] > np.repeat(
            np.minimum.reduceat(doc_ids[order], bounds[:-1]), np.diff(bounds)
        )
    return is_duplicate


def _bounds_of_equal_windows(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(starts) + 1, bool)
    for offset in range(0, len(starts) - 1, _COMPARISON_BATCH_SIZE):
        batch = windows[starts[offset : offset + _COMPARISON_BATCH_SIZE + 1]]
        is_boundary[offset + 1 : offset + len(batch)] = (batch[1:] != batch[:-1]).any(
            axis=1
        )
    return np.flatnonzero(is_boundary)


def _covering_spans(
    doc_ids: np.ndarray, positions: np.ndarray, window: int
) -> pa.StructArray:
    """Return one span for each run of consecutive windows."""
    bounds = run_bounds(doc_ids, positions - np.arange(len(positions)))
    first, last = bounds[:-1], bounds[1:] - 1
    return make_struct_array(
        doc_id=doc_ids[first], start=positions[first], stop=positions[last] + window
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged = [_merged(doc_spans or []) for doc_spans in spans.to_pylist()]
    cleaned = (
        _remove_spans(text.as_py(), doc_spans) if doc_spans else None
        for text, doc_spans in zip(texts, merged, strict=True)
    )
    return make_struct_array(
        text=pa.array(cleaned, pa.binary()),
        n_removed=pa.array(
            [sum(stop - start for start, stop in doc_spans) for doc_spans in merged],
            pa.int64(),
        ),
        removed_spans=pa.array(
            merged, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        ),
    )


def _merged(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    words = _WORD_AND_WHITESPACE.findall(text)
    gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
    cleaned = b"".join(b"".join(words[start:stop]) for (_, start), (stop, _) in gaps)
    indent = text[: len(text) - len(text.lstrip())]
    return (
        (indent + cleaned).rstrip() if spans[-1][1] == len(words) else indent + cleaned
    )
