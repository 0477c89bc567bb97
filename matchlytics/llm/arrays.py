"""NumPy and Arrow helpers for processing data within a single Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 3 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of ``text`` to limit memory use."""
    for batch in batches:
        text_starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_bounds(text_starts // SLICE_BYTES)):
            yield batch.slice(start, stop - start)


class Words:
    """Flattened, dictionary-encoded words of a batch of texts. Distinct words never share a code."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.starts = lengths_to_offsets(self.counts)[:-1]
        self.flat = word_lists.flatten().cast(pa.binary())
        encoded = self.flat.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across tasks."""
        vocabulary = self._vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and flat start offset of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(self.starts, counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of each span of ``hashes``. The cost is independent of ``width``."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(_GOLDEN), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts])
        * compute_powers(pow(_GOLDEN, -1, 1 << 64))[starts]
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` between consecutive bounds as raw bytes, which Spark transfers far more cheaply than rows."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack all non-null rows of a binary column into one array of ``dtype``."""
    return np.frombuffer(
        b"".join(column.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def union_tables(*tables: dict) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(
        [pa.table(table) for table in tables], promote_options="default"
    ).combine_chunks()
