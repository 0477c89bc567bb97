"""Test the block-based separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from matchlytics.llm.token_files import count_tokens

# A misaligned read across the 16-bit token IDs 0x0700 and 0x0100 would falsely match this separator.
SEPARATOR = 7


def find_document_spans(token_ids: list[int]) -> list[tuple[int, int, int, bool]]:
    spans, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 7), ("<u4", 10_000)]
)
def test_merges_document_spans_across_blocks(spark, tmp_path, dtype, block_tokens):
    files = {
        "random.bin": np.random.default_rng(0).integers(0, 12, 500).tolist(),
        "one long document.bin": [1] * 200 + [SEPARATOR],
        "separators.bin": [SEPARATOR] * 32,
        "unterminated.bin": [SEPARATOR] + [0x0700, 0x0100] * 40,
        "none.bin": [3] * 48,
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x07" * (name == "random.bin")
        )
    counts = count_tokens(
        spark, [str(tmp_path), f"{tmp_path}/none.bin"], SEPARATOR, dtype, block_tokens
    ).collect()
    actual = sorted(
        (path.rpartition("/")[2].replace("%20", " "), *span) for path, *span in counts
    )
    assert actual == sorted(
        (name, *span)
        for name, token_ids in files.items()
        for span in find_document_spans(token_ids)
    )


def test_empty_directory_and_out_of_range_separator(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).isEmpty()
    with pytest.raises(ValueError, match="not an id"):
        count_tokens(spark, str(tmp_path), 70_000, "<u2")
