"""Exact top-k search by inner product over vector-approximation files.

The method is from Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). The distance here is the negated score,
so their ascending lower bounds on distance correspond to descending upper bounds on score.

1. Quantise each block of vectors to cells, one byte per component.
2. Scan all cells for each query to get a lower bound on its kth score, and prune blocks that cannot reach it.
3. Score exact vectors in the remaining blocks, by descending upper bound, until the top k cannot change.

Only the scan compares all queries with all rows, and it reads no exact vectors.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matchlytics.llm.corpus import deduplicate_by_id
from matchlytics.operators.keyed import lookup_join, get_shuffle_partitions, top_per_key
from matchlytics.sources.storage import stored

CELL_BITS = 6
BLOCK_ROWS = 8192

_BLOCKS_PER_STRIPE = 32
_RUNS_PER_BLOCK = 16
_QUERY_BATCH_SIZE = 64
_MAX_READS_PER_BATCH = 256
_NO_SCORE = -(2**63) + 1
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]
_PACKED_CELLS_SCHEMA = (
    "block INT, ids BINARY, origin BINARY, widths BINARY, numbers BINARY"
)
_BOUNDS_SCHEMA = "query_id BIGINT, block INT, floor DOUBLE, ceiling DOUBLE"


def fixed_point_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Rows are dropped if the id or embedding is null, or if any component is null, non-finite or
    overflows 64 bits. Rows are deduplicated by id, and other columns are ignored.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return deduplicated.filter(
        f"forall(embedding, x -> abs({scale} * double(x)) < {float(2**63)})"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`fixed_point_vectors`. A task holds about ``block_rows`` queries and
    as many exact vectors, regardless of how many of either are similar.

    A query never matches the vector with its own id, and ties go to the smaller id. Shorter vectors
    are treated as zero-padded, and the result is empty if either input is. Scores that might not fit
    in 64 bits raise an error rather than wrap.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stored(queries.selectExpr("vec_id AS query_id", "vector AS query"))
    # Identical vectors tie, so only the first k are needed, plus one in case the query itself is among them.
    vectors = stored(
        top_per_key(
            vectors.select("vec_id", "vector"), ["vector"], ["vec_id"], k + 1
        ).drop("place")
    )
    vectors = vectors.withColumn(
        "block",
        F.expr(_hash_partition_expr("vec_id", _block_count(vectors, block_rows))),
    )
    candidates = stored(find_candidate_blocks(queries, vectors, k, block_rows))
    scores = _compute_exact_scores(candidates, queries, vectors, k, block_rows)
    ranked = top_per_key(scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def find_candidate_blocks(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pair each ``query_id`` with every ``block`` that may reach ``assured``, the lower bound on its kth score.

    Each tile scans a stripe of blocks for one block of queries and emits only candidates it cannot prune locally.
    """

    def quantise(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_build_approximation_file(block).cells.packed()]
        ).add_column(0, "block", block["block"][:1])

    def scan_tile(tile_queries: pa.Table, stripe: pa.Table) -> pa.Table:
        return _scan(tile_queries, stripe, k)

    cells = stored(
        vectors.groupBy("block").applyInArrow(quantise, _PACKED_CELLS_SCHEMA)
    )
    n_blocks = (cells.agg(F.max("block")).first()[0] or 0) + 1
    n_query_blocks = _block_count(queries, block_rows)
    stripes_for_parallelism = math.ceil(
        get_shuffle_partitions(cells.sparkSession) / n_query_blocks
    )
    n_stripes = max(
        math.ceil(n_blocks / _BLOCKS_PER_STRIPE), min(n_blocks, stripes_for_parallelism)
    )
    queries = queries.selectExpr(
        "*",
        f"{_hash_partition_expr('query_id', n_query_blocks)} AS part",
        f"{_explode_partitions_expr(n_stripes)} AS stripe",
    )
    cells = cells.selectExpr(
        "*",
        f"{_explode_partitions_expr(n_query_blocks)} AS part",
        f"block % {n_stripes} AS stripe",
    )
    bounds = stored(
        _group_into_tiles(queries, "stripe")
        .cogroup(_group_into_tiles(cells, "stripe"))
        .applyInArrow(scan_tile, _BOUNDS_SCHEMA)
    )

    kth_bounds = top_per_key(bounds, ["query_id"], [F.desc("floor")], k).filter(
        f"place = {k}"
    )
    bounds = bounds.join(
        kth_bounds.selectExpr("query_id", "floor AS assured"), "query_id", "left"
    )
    candidates = bounds.fillna(-math.inf, ["assured"]).filter("ceiling >= assured")
    return candidates.select("query_id", "block", "assured").distinct()


def _scan(queries: pa.Table, stripe: pa.Table, k: int) -> pa.Table:
    """Return bounds on each query's best score in every run of vectors that may hold one of the stripe's top ``k``."""
    query_ids = queries["query_id"].to_numpy()
    lower_bounds, upper_bounds = np.full(
        (2, len(queries), _RUNS_PER_BLOCK * max(len(stripe), 1)), -np.inf
    )
    for block_idx, cells in enumerate(
        map(Cells.unpacked, stripe.to_pylist() if len(queries) else [])
    ):
        matrix = _to_matrix(queries["query"], len(cells.origin))
        runs = slice(block_idx * _RUNS_PER_BLOCK, (block_idx + 1) * _RUNS_PER_BLOCK)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            lower_bounds[batch, runs], upper_bounds[batch, runs] = cells.best_of_runs(
                query_ids[batch], matrix[batch]
            )
    query_idx, run_idx = np.nonzero(
        (upper_bounds >= _kth_highest(lower_bounds, k)[:, None])
        & np.isfinite(upper_bounds)
    )
    block_ids = stripe["block"].to_numpy()[run_idx // _RUNS_PER_BLOCK]
    bounds = {
        "query_id": query_ids[query_idx],
        "block": block_ids,
        "floor": lower_bounds[query_idx, run_idx],
    }
    return pa.table(bounds | {"ceiling": upper_bounds[query_idx, run_idx]})


def _compute_exact_scores(
    candidates: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Compute up to ``k`` exact scores per query-block pair. A block with many queries is searched in several tiles."""

    def search_tile(tile_queries: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(tile_queries):
            va_file = _build_approximation_file(block)
            for batch in tile_queries.to_batches(_QUERY_BATCH_SIZE):
                matrix = _to_matrix(batch["query"], len(va_file.cells.origin))
                results.append(
                    va_file.search(
                        batch["query_id"].to_numpy(),
                        matrix,
                        k,
                        batch["assured"].to_numpy(),
                    )
                )
        return pa.table(list(np.hstack(results)), names=_RESULT_COLUMNS)

    partition_counts = candidates.groupBy("block").agg(
        F.expr(f"int(ceil(count(*) / {block_rows})) AS parts")
    )
    salted_queries = lookup_join(candidates, partition_counts, ["block"], "inner").join(
        queries, "query_id"
    )
    salted_queries = salted_queries.selectExpr(
        "query_id",
        "query",
        "assured",
        "block",
        f"{_hash_partition_expr('query_id', 'parts')} AS part",
    )
    replicated_vectors = vectors.join(partition_counts, "block").selectExpr(
        "vec_id", "vector", "block", f"{_explode_partitions_expr('parts')} AS part"
    )
    tiles = _group_into_tiles(salted_queries, "block").cogroup(
        _group_into_tiles(replicated_vectors, "block")
    )
    return tiles.applyInArrow(
        search_tile, ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
    )


def _group_into_tiles(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and ``part``. Tiles are small but compute-heavy, so Spark must not coalesce their partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key, "part").groupBy(
        key, "part"
    )


def _block_count(df: DataFrame, block_rows: int) -> int:
    return max(math.ceil(df.count() / block_rows), 1)


def _hash_partition_expr(id_column: str, n_partitions: int | str) -> str:
    return f"int(pmod(xxhash64({id_column}), {n_partitions}))"


def _explode_partitions_expr(n_partitions: int | str) -> str:
    return f"explode(sequence(0, {n_partitions} - 1))"


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the kth highest value in each row, or negative infinity if rows are shorter than ``k``."""
    return (
        np.partition(values, -k, axis=1)[:, -k]
        if values.shape[1] >= k
        else np.full(len(values), -np.inf)
    )


def _build_approximation_file(block: pa.Table) -> "ApproximationFile":
    block = block.sort_by("vec_id")
    n_dims = pc.max(pc.list_value_length(block["vector"])).as_py()
    return ApproximationFile(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], n_dims)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Pad or truncate vectors into rows of ``n_dims`` components. Dropped ones would only be multiplied by zero."""
    vectors = pc.list_slice(vectors, 0, max(n_dims, 1), return_fixed_size_list=True)
    return pc.list_flatten(vectors).fill_null(0).to_numpy().reshape(len(vectors), -1)


class Cells(NamedTuple):
    """A uniform grid of ``CELL_BITS`` bits per dimension, with each vector's cell indices in ``numbers``."""

    ids: np.ndarray
    origin: np.ndarray
    widths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Cells":
        """Quantise vectors on a grid fitted to their bounding box."""
        origin = vectors.min(axis=0).astype(float)
        widths = np.maximum(vectors.max(axis=0) - origin, 1) / 2**CELL_BITS
        return cls(
            ids,
            origin,
            widths,
            np.minimum((vectors - origin) // widths, 2**CELL_BITS - 1).astype(np.uint8),
        )

    def packed(self) -> dict[str, bytes]:
        """Serialise the fields to one row of binary columns."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    @classmethod
    def unpacked(cls, row: dict[str, bytes]) -> "Cells":
        """Deserialise a row produced by :meth:`packed`."""
        ids = np.frombuffer(row["ids"], np.int64)
        cell_indices = np.frombuffer(row["numbers"], np.uint8)
        return cls(
            ids,
            np.frombuffer(row["origin"]),
            np.frombuffer(row["widths"]),
            cell_indices.reshape(len(ids), -1),
        )

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's score against each cell centre, and a bound on its error from the exact score."""
        magnitudes = np.maximum(
            np.abs(self.origin), np.abs(self.origin + self.widths * 2**CELL_BITS)
        )
        max_abs_scores = np.abs(queries.astype(float)) @ magnitudes
        if max_abs_scores.max() >= 2**62:
            raise OverflowError("scores may not fit in 64 bits; use a smaller scale")
        scaled_queries = queries * self.widths
        approx_scores = scaled_queries @ self.numbers.astype(float).T
        approx_scores += (queries @ (self.origin + self.widths / 2))[:, None]
        rounding_margin = 1e-9 * max_abs_scores + 0.25
        return (
            approx_scores,
            (np.abs(scaled_queries).sum(axis=1) / 2 + rounding_margin)[:, None],
        )

    def best_of_runs(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds on each query's best score per run of rows. Any k lower bounds come from k distinct vectors."""
        approx_scores, max_errors = self.estimates(queries)
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        runs = np.array_split(approx_scores, _RUNS_PER_BLOCK, axis=1)
        best_scores = np.column_stack(
            [run.max(axis=1, initial=-np.inf) for run in runs]
        )
        return best_scores - max_errors, best_scores + max_errors


class ApproximationFile:
    """A block of exact vectors with their quantised ``cells``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self.cells = Cells.of(ids, vectors)
        self.exact_reads = 0

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score against any vector in each row's cell."""
        approx_scores, max_errors = self.cells.estimates(queries)
        return approx_scores - max_errors, approx_scores + max_errors

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_score: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """Return each query's top ``k`` that reach ``min_score``, as three rows: query ids, vector ids and scores."""
        candidates, upper_bounds = self._candidates(query_ids, queries, k, min_score)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        offset, batch_size = 0, k
        while offset < candidates.shape[1]:
            active = np.flatnonzero(
                upper_bounds[:, offset] >= np.maximum(best_scores[:, -1], min_score)
            )
            if not len(active):
                break
            rows = candidates[active, offset : offset + batch_size]
            scores = np.einsum("qd,qrd->qr", queries[active], self._vectors[rows])
            scores[self._ids[rows] == query_ids[active, None]] = _NO_SCORE
            scores = np.hstack([best_scores[active], scores])
            ids = np.hstack([best_ids[active], self._ids[rows]])
            top_indices = np.lexsort([ids, -scores])[:, :k]
            best_scores[active] = np.take_along_axis(scores, top_indices, 1)
            best_ids[active] = np.take_along_axis(ids, top_indices, 1)
            self.exact_reads += rows.size
            offset = offset + batch_size
            batch_size = min(2 * batch_size, _MAX_READS_PER_BATCH)
        query_idx, rank = np.nonzero(
            (best_scores != _NO_SCORE) & (best_scores >= np.reshape(min_score, (-1, 1)))
        )
        return np.stack(
            [
                query_ids[query_idx],
                best_ids[query_idx, rank],
                best_scores[query_idx, rank],
            ]
        )

    def _candidates(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_score: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that cannot be pruned for each query and their upper bounds, highest bound first."""
        lower_bounds, upper_bounds = self.bounds(queries)
        is_self_match = query_ids[:, None] == self._ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
        min_score = np.maximum(_kth_highest(lower_bounds, k), min_score)
        max_candidates = (upper_bounds >= min_score[:, None]).sum(axis=1).max(initial=1)
        rows = np.argpartition(-upper_bounds, max_candidates - 1, axis=1)[
            :, :max_candidates
        ]
        rows = np.take_along_axis(
            rows, np.argsort(-np.take_along_axis(upper_bounds, rows, 1), axis=1), 1
        )
        return rows, np.take_along_axis(upper_bounds, rows, 1)
