"""Bin packing of tokenized documents into training sequences, splitting only those longer than a sequence.

The best-fit approach follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.bpe import TOKEN
from matchlytics.sources.storage import stored

SEQUENCE_TOKENS = 2048
ITEMS_PER_TASK = 65_536
FAN_IN = 8
FULL_BIN_THRESHOLD = 0.995


def split_into_pieces(
    encoded: DataFrame, separator_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split encoded documents into rows of ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    The separator is appended to every document, so one with empty or null token ids has length 1.
    For a document longer than ``capacity``, the first piece holds any remainder and all other pieces
    have exactly ``capacity`` tokens.
    """
    ids_with_separator = F.concat(
        F.coalesce("token_ids", F.lit(b"")),
        F.lit(np.array(separator_id, TOKEN).tobytes()),
    )
    return (
        encoded.select("doc_id", ids_with_separator.alias("ids"))
        .withColumn("total", F.expr(f"length(ids) DIV {TOKEN.itemsize}"))
        .selectExpr(
            "*",
            f"posexplode(sequence((total - 1) % {capacity} + 1, total, {capacity})) AS (piece, stop)",
        )
        .withColumn("start", F.expr(f"greatest(stop - {capacity}, 0)"))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, start * {TOKEN.itemsize} + 1, (stop - start) * {TOKEN.itemsize}) AS token_ids",
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Assign each piece from :func:`split_into_pieces` a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces are hashed into partitions of about ``items_per_task``, each packed with best-fit decreasing.
    Nearly full bins are closed. The underfull bins of every ``FAN_IN`` partitions become the items of
    one partition in the next round, until a single partition remains. Ties are broken by id, so the
    result does not depend on input order.

    Other columns pass through unless an output column overwrites them. Empty input returns an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    n_partitions = max(math.ceil(pieces.count() / items_per_task), 1)
    items = pieces.selectExpr(
        "doc_id",
        "piece",
        "length",
        f"pmod(xxhash64(doc_id, piece), {n_partitions}) AS part",
    )
    keys = ["doc_id", "piece"]
    partition_offset = 0
    rounds = []
    while True:
        rounds.append(
            stored(
                _pack_partitions(
                    items,
                    keys,
                    capacity,
                    partition_offset,
                    math.ceil(items_per_task / FAN_IN),
                )
            )
        )
        if n_partitions == 1:
            break
        open_bins = rounds[-1].filter("open_load IS NOT NULL")
        items = open_bins.selectExpr(
            "sequence_id AS bin", "open_load AS length", f"part DIV {FAN_IN} AS part"
        )
        keys = ["bin"]
        partition_offset = partition_offset + n_partitions
        n_partitions = math.ceil(n_partitions / FAN_IN)

    assignments = rounds.pop()
    while rounds:
        parent_bins = assignments.selectExpr(
            "bin AS sequence_id", "sequence_id AS outer_id", "offset AS outer_offset"
        )
        assignments = rounds.pop().join(parent_bins, "sequence_id", "left")
        assignments = assignments.withColumns(
            {
                "sequence_id": F.coalesce("outer_id", "sequence_id"),
                "offset": F.expr("offset + nvl(outer_offset, 0)"),
            }
        )
    return pieces.join(
        assignments.select("doc_id", "piece", "sequence_id", "offset"),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_partitions(
    items: DataFrame,
    keys: Sequence[str],
    capacity: int,
    partition_offset: int,
    max_open_bins: int,
) -> DataFrame:
    """Run one packing round, setting ``open_load`` on the first item of each bin left open for the next round.

    Each partition leaves at most its ``max_open_bins`` least-loaded bins open, so partitions do not grow
    in later rounds. Closing the rest wastes little space: best fit leaves at most one bin half full or less.
    """

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        bin_ids, offsets, loads = pack_best_fit(
            partition["length"].to_pylist(), capacity
        )
        least_loaded = np.argsort(loads, kind="stable")[:max_open_bins]
        starts_open_bin = np.isin(
            bin_ids, least_loaded[loads[least_loaded] < FULL_BIN_THRESHOLD * capacity]
        ) & (offsets == 0)
        assignments = {
            "sequence_id": ((partition_offset + partition["part"][0].as_py()) << 32)
            + bin_ids,
            "offset": offsets,
            "open_load": pa.array(loads[bin_ids], mask=~starts_open_bin),
        }
        return pa.table(
            {name: partition[name] for name in (*keys, "part")} | assignments
        )

    schema = items.select(*keys, "part").schema.toNullable()
    schema = (
        schema.add("sequence_id", "long").add("offset", "long").add("open_load", "long")
    )
    return items.groupBy("part").applyInArrow(pack_partition, schema)


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin that fits it. Return item bin ids, item offsets and bin loads."""
    bin_ids, offsets, loads = [], [], []
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {capacity}"
            )
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            bin_id = len(loads)
            loads.append(0)
        else:
            bin_id = bins_by_free_capacity[free_capacities[best_fit_index]].pop()
            if not bins_by_free_capacity[free_capacities[best_fit_index]]:
                del free_capacities[best_fit_index]
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        free_capacity = capacity - loads[bin_id]
        if not bins_by_free_capacity[free_capacity]:
            insort(free_capacities, free_capacity)
        bins_by_free_capacity[free_capacity].append(bin_id)
    return np.array(bin_ids), np.array(offsets), np.array(loads)
