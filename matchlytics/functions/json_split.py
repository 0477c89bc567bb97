"""Split a string containing multiple JSON values into one row per value.

Spark can only parse a string as a whole, in a single task and up to a size limit. This module finds the
boundaries of each value and emits its raw text, so decoding can be distributed across tasks.
"""

import itertools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECES_PER_BATCH = 2048
_WHITESPACE = re.compile(r"[ \t\n\r]*")

Span = tuple[int, int]


def split_json(df: DataFrame, text_col: str, one_array: bool = False) -> DataFrame:
    """Explode ``text_col`` into one row per JSON value (``piece``), with a zero-based index in ``piece_pos``.

    Each string is parsed from the start as a sequence of valid objects and arrays with optional whitespace
    around them, stopping at anything else. Each top-level object and each element of a top-level array is
    a piece. With ``one_array``, a string that is not exactly one array yields no pieces.

    Each string also produces a trailer row with a null ``piece``. In that row, ``piece_pos`` is the piece
    count and ``complete`` indicates whether the entire string was parsed successfully.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                value.as_py().decode(errors="replace") for value in batch[text_col]
            )
            rows = (
                (index, *piece)
                for index, text in enumerate(texts)
                for piece in _split_text(text, one_array)
            )
            for chunk in itertools.batched(rows, _PIECES_PER_BATCH):
                row_indices, positions, pieces, complete_flags = zip(
                    *chunk, strict=True
                )
                yield (
                    batch.drop_columns(text_col)
                    .take(np.array(row_indices))
                    .append_column("piece_pos", pa.array(positions, pa.int32()))
                    .append_column("piece", pa.array(pieces, pa.string()))
                    .append_column("complete", pa.array(complete_flags, pa.bool_()))
                )

    schema = f"{df.drop(text_col).schema.toNullable().toDDL()}, piece_pos INT, piece STRING, complete BOOLEAN"
    return df.withColumn(
        text_col, F.expr(f"binary(coalesce({text_col}, ''))")
    ).mapInArrow(split_batches, schema)


def _split_text(
    text: str, one_array: bool
) -> Iterator[tuple[int, str | None, bool | None]]:
    # Use len instead of converting numbers, so very long literals cannot exceed conversion limits.
    decoder = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_constant
    )
    spans, value_count, position = [], 0, _skip_whitespace(text, 0)
    while text.startswith("[" if one_array else ("[", "{"), position):
        try:
            value_spans, end = _parse_value_at(decoder, text, position)
        except (ValueError, RecursionError):
            break
        spans += value_spans
        value_count = value_count + 1
        position = _skip_whitespace(text, end)
    is_complete = position == len(text) and (
        value_count == 1 if one_array else value_count > 0
    )
    if one_array and not is_complete:
        spans = []
    yield from (
        (index, text[start:end], None) for index, (start, end) in enumerate(spans)
    )
    yield len(spans), None, is_complete


def _parse_value_at(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[list[Span], int]:
    """Parse the object or array at ``start`` and return the spans of its pieces and its end offset."""
    if text[start] == "{":
        _, end = decoder.raw_decode(text, start)
        return [(start, end)], end
    spans = []
    position = _skip_whitespace(text, start + 1)
    while not text.startswith("]", position):
        if spans:
            if not text.startswith(",", position):
                raise ValueError(
                    "an element is followed by neither a comma nor the array's end"
                )
            position = _skip_whitespace(text, position + 1)
        _, end = decoder.raw_decode(text, position)
        spans.append((position, end))
        position = _skip_whitespace(text, end)
    return spans, position + 1


def _skip_whitespace(text: str, position: int) -> int:
    return _WHITESPACE.match(text, position).end()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
