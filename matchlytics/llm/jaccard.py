"""Exact Jaccard similarity self-join of documents on their word n-grams.

If A is the document-by-n-gram incidence matrix, A times its transpose gives all pairwise overlaps.
The product is computed in blocks, and only where set sizes allow a match:

1. Each task builds some rows of A and hash-partitions their columns into column blocks. A column is
   shuffled once per slice of documents, regardless of how many of them contain the n-gram.
2. Each column block drops columns that occur in only one document and merges identical columns into
   one weighted column. The n-grams shared by two near-duplicates typically collapse to one entry.
3. Prefix filtering: a match needs an overlap of ``threshold`` times the row's size, so the rarest
   shared column and all more frequent ones must total at least that weight. Each qualifying column
   assigns the row to the row block of the column's first document. Rows with too many unique n-grams
   get no block, regardless of any shared boilerplate.
4. Set sizes also give a lower bound on overlaps. In a skewed block, rows close to the centroid are
   guaranteed to match each other, so their links are counted without computing their product.
5. The remaining rows are multiplied in tiles of bounded size. Each tile returns link counts and a
   spanning forest instead of pairs. Documents with identical sets are represented by a single row.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.arrays import (
    Words,
    from_binary,
    mix64,
    lengths_to_offsets,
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
from matchlytics.operators.graphs import connected_components
from matchlytics.operators.keyed import lookup_join, get_shuffle_partitions
from matchlytics.sources.outputs import create_empty_df
from matchlytics.sources.storage import stored

TEXT_BYTES_PER_COLUMN_BLOCK = 8 << 20
TILE_ROWS = 768

_TILE_ENTRIES = 400_000
_PANEL_COLUMNS = 2048
# The high bits of an n-gram's hash select its column block; the low six bytes identify it within the block.
_FINGERPRINT = np.dtype([("low", "<u4"), ("high", "<u2")])

# A posting list (stored in ``holders``) is the set of documents in one slice that contain an n-gram. Its key is
# the ``first`` document id and the sum of the ``others``' hashed ids. A member row maps a document to a posting list.
_MEMBER_SCHEMA = "member STRUCT<doc_id: BIGINT, first: BIGINT, others: BIGINT, n_shingles: BIGINT, digest: BINARY>"
_COLUMN_BLOCK_SCHEMA = "fingerprints BINARY, holders BINARY"
_SHARED_SCHEMA = "shared STRUCT<first: BIGINT, others: BIGINT, documents: BIGINT, anchor: BIGINT, id: BIGINT, weight: BIGINT>"
_LINKED_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    bytes_per_block: int = TEXT_BYTES_PER_COLUMN_BLOCK,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (the number of near-duplicates) for each document.

    A document's shingles are its distinct word n-grams after ASCII lowercasing, or its full word sequence
    if it has fewer than ``n`` words. Shingles are compared by hash. Two documents are linked if their shingle
    sets have a Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in
    the connected component.

    Documents with null text or no words have no links. Null ids are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces an empty result.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    members, shared_columns = _build_incidence(
        deduplicate_by_id(select_texts(docs)), n, bytes_per_block
    )
    documents = stored(
        _with_representatives(members.filter("first = doc_id AND others = 0"))
    )
    matrix_rows = stored(
        _build_matrix_rows(
            documents.filter("doc_id = node"), members, shared_columns, min_similarity
        )
    )
    cliques = _find_cliques(matrix_rows, min_similarity, tile_rows)
    links = stored(
        _multiply_tiles(_build_tiles(matrix_rows, cliques, tile_rows), min_similarity)
    ).unionByName(cliques)
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    nodes = (
        links.groupBy("node")
        .agg(F.expr("sum(links) AS links"))
        .join(components, "node", "left")
    )
    return lookup_join(documents, nodes, ["node"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def drop_near_copies(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Drop near-duplicates, keeping the lowest-id row of each :func:`jaccard_join` component unchanged."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        jaccard_join(docs, n, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return (
        nest_input_columns(docs)
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _build_incidence(
    texts: DataFrame, n: int, bytes_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the member rows of all posting lists, and each list's weighted columns shared by multiple documents."""
    n_blocks = bucket_count(texts, bytes_per_block)

    def build_column_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in slice_text_batches(batches):
            yield from _slice_incidence(docs, n, n_blocks).to_batches()

    def merge_columns(block: pa.Table) -> pa.Table:
        return union_tables(
            {"member": block["member"].drop_null()},
            {"shared": _find_shared_columns(block)},
        )

    # Sort the input so that a retried task builds the same posting lists. Member rows go through the same shuffle
    # as the columns, so the texts are read once and the large column data is never persisted.
    incidence = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_column_blocks, f"block INT, {_MEMBER_SCHEMA}, {_COLUMN_BLOCK_SCHEMA}"
    )
    by_block = incidence.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "block"
    ).groupBy("block")
    merged = stored(
        by_block.applyInArrow(merge_columns, f"{_MEMBER_SCHEMA}, {_SHARED_SCHEMA}")
    )
    shared_columns = merged.filter("shared.id IS NOT NULL").select("shared.*")
    shared_columns = shared_columns.groupBy(
        "first", "others", "documents", "anchor", "id"
    ).agg(F.expr("sum(weight) AS weight"))
    return merged.filter("member.doc_id IS NOT NULL").select("member.*"), shared_columns


def _slice_incidence(docs: pa.RecordBatch, n: int, n_blocks: int) -> pa.Table:
    """Build a slice's member rows, plus one row per column block with its columns grouped by posting list."""
    doc_ids = docs["doc_id"].to_numpy()
    ngrams, col_idx, row_idx = _build_sparse_rows(docs["text"], n)
    column_bounds = run_bounds(col_idx)
    n_members = np.diff(column_bounds)
    first_row = row_idx[column_bounds[:-1]]
    id_hashes = mix64(doc_ids).view(np.int64)
    hash_sums = np.add.reduceat(id_hashes[row_idx], column_bounds[:-1])

    # Single-document posting lists are numbered first, followed by multi-document lists.
    shared_cols = np.flatnonzero(n_members > 1)
    _, unique_cols, inverse = np.unique(
        hash_sums[shared_cols], return_index=True, return_inverse=True
    )
    posting_idx = first_row.copy()
    unique_cols = shared_cols[unique_cols]
    posting_idx[shared_cols] = len(docs) + inverse
    first_ids = np.concatenate([doc_ids, doc_ids[first_row[unique_cols]]])
    other_hashes = np.concatenate(
        [
            np.zeros_like(doc_ids),
            hash_sums[unique_cols] - id_hashes[first_row[unique_cols]],
        ]
    )

    in_unique_col = np.isin(col_idx, unique_cols)
    member_row = np.concatenate([np.arange(len(docs)), row_idx[in_unique_col]])
    member_posting = np.concatenate(
        [np.arange(len(docs)), posting_idx[col_idx[in_unique_col]]]
    )
    members = make_struct_array(
        doc_id=doc_ids[member_row],
        first=first_ids[member_posting],
        others=other_hashes[member_posting],
        n_shingles=np.bincount(row_idx, minlength=len(docs))[member_row],
        digest=_set_digests(ngrams[col_idx], row_idx, len(docs)).take(member_row),
    )

    block_ids = _hash_to_block(ngrams, n_blocks)
    order = np.argsort(block_ids.astype(np.int64) << 32 | posting_idx)
    block_ids = block_ids[order]
    posting_idx = posting_idx[order]
    runs = run_bounds(block_ids, posting_idx)
    run_starts = runs[:-1]
    bounds = run_bounds(block_ids[run_starts])
    posting_idx = posting_idx[run_starts]
    postings = np.stack(
        [
            first_ids[posting_idx],
            other_hashes[posting_idx],
            n_members[order[run_starts]],
            np.diff(runs),
        ]
    )
    columns = {
        "block": block_ids[runs[bounds[:-1]]],
        "fingerprints": to_binary(
            np.rec.fromarrays([ngrams[order], ngrams[order] >> 32], _FINGERPRINT),
            runs[bounds],
        ),
        "holders": _pack_holders(postings, bounds),
    }
    return union_tables(
        {
            "block": _hash_to_block(mix64(doc_ids), n_blocks)[member_row],
            "member": members,
        },
        columns,
    )


def _build_sparse_rows(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and the column and row indices of nonzero entries, sorted by (column, row)."""
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, n)
    row_idx, starts = words.windows(widths)
    ngrams, col_idx = np.unique(
        span_hashes(words.hashes(), starts, widths[row_idx]), return_inverse=True
    )
    entries = sorted_distinct(col_idx << 32 | row_idx)
    return ngrams, entries >> 32, entries & 0xFFFFFFFF


def _set_digests(ngrams: np.ndarray, row_idx: np.ndarray, n_rows: int) -> pa.Array:
    """Compute a 128-bit digest of each row's n-gram set."""
    hash_sums = np.zeros((2, n_rows), np.uint64)
    np.add.at(hash_sums[0], row_idx, ngrams)
    np.add.at(hash_sums[1], row_idx, mix64(ngrams))
    return to_binary(hash_sums.T.ravel(), 2 * np.arange(n_rows + 1))


def _pack_holders(postings: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress each block's posting list metadata: ``first``, ``others``, member count and column count.

    The ``first`` ids are delta-encoded so they compress better.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for start, stop in pairwise(bounds):
        chunk = postings[:, start:stop].copy()
        chunk[0] = np.diff(chunk[0], prepend=0)
        packed.append(compressor.compress(chunk.tobytes()))
    return pa.array(packed, pa.binary())


def _unpack_holders(packed: pa.ChunkedArray) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((4, 0), np.int64)]
    for payload in packed.drop_null().to_pylist():
        chunk = np.frombuffer(decompressor.decompress(payload), np.int64).reshape(4, -1)
        chunks.append(np.vstack([np.cumsum(chunk[0]), chunk[1:]]))
    return np.hstack(chunks)


def _hash_to_block(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * n_blocks >> 32).astype(np.int32)


def _find_shared_columns(block: pa.Table) -> pa.StructArray:
    """For each posting list, count the n-grams (``weight``) shared by exactly the same set of documents.

    The set is identified by its size (``documents``), its smallest document id (``anchor``) and a hash (``id``).
    """
    first_ids, other_hashes, n_members, n_columns = _unpack_holders(block["holders"])
    fingerprints = from_binary(block["fingerprints"], _FINGERPRINT)
    fingerprints = fingerprints["high"].astype(np.int64) << 32 | fingerprints["low"]
    order = np.argsort(fingerprints)
    posting_idx = np.repeat(np.arange(len(first_ids), dtype=np.int32), n_columns)[order]
    bounds = run_bounds(fingerprints[order])
    n_postings = np.diff(bounds)
    doc_freq = np.add.reduceat(n_members[posting_idx], bounds[:-1], dtype=np.int64)

    is_shared = doc_freq > 1
    posting_idx = posting_idx[np.repeat(is_shared, n_postings)]
    n_postings = n_postings[is_shared]
    first_id = first_ids[posting_idx]
    other_hash = other_hashes[posting_idx]
    starts = lengths_to_offsets(n_postings)[:-1]
    fields = {
        "first": first_id,
        "others": other_hash,
        "documents": np.repeat(doc_freq[is_shared], n_postings),
        "anchor": np.repeat(np.minimum.reduceat(first_id, starts), n_postings),
        "id": np.repeat(
            np.add.reduceat(mix64(first_id).view(np.int64) + other_hash, starts),
            n_postings,
        ),
    }
    order = np.lexsort([fields["id"], other_hash, first_id])
    runs = run_bounds(*(values[order] for values in fields.values()))
    return make_struct_array(
        **{name: values[order[runs[:-1]]] for name, values in fields.items()},
        weight=np.diff(runs),
    )


def _with_representatives(documents: DataFrame) -> DataFrame:
    """Add the smallest id (``node``) and count (``copies``) of the documents with the same non-empty shingle set."""
    shingle_sets = documents.filter("n_shingles > 0").groupBy("digest")
    shingle_sets = shingle_sets.agg(
        F.expr("min(doc_id) AS node"), F.expr("count(*) AS copies")
    )
    return lookup_join(documents, shingle_sets, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(node, doc_id) AS node",
        "coalesce(copies, 1) AS copies",
    )


def _build_matrix_rows(
    nodes: DataFrame, members: DataFrame, shared_columns: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sparse ``entries`` and row ``blocks`` of each node that passes the prefix filter."""
    memberships = nodes.join(members.select("doc_id", "first", "others"), "doc_id")
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("documents"), F.desc("anchor"), F.desc("id")
    )
    entries = memberships.join(shared_columns, ["first", "others"]).withColumn(
        "reachable", F.sum("weight").over(frequency_window)
    )
    in_prefix = (
        f"{threshold.denominator} * reachable >= {threshold.numerator} * n_shingles"
    )
    matrix_rows = entries.groupBy("node", "n_shingles", "copies").agg(
        F.expr("collect_list(struct(id, weight)) AS entries"),
        F.expr(f"collect_set(IF({in_prefix}, anchor, NULL)) AS blocks"),
    )
    return matrix_rows.filter("size(blocks) > 0")


def _find_cliques(
    matrix_rows: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Find cliques in skewed blocks, returning each ``node``, its clique's ``root`` and its ``links`` in the clique.

    A node's ``home`` is its lowest block id. If a home has more nodes than fit in one tile, its centroid
    is the set of columns present in most of them. The intersection of two nodes is at least the centroid
    minus what each lacks, and their union is at most the centroid plus what each adds. They are guaranteed
    to match if neither deviates by more than half the margin that the threshold allows.
    """
    rows_with_home = matrix_rows.withColumn("home", F.array_min("blocks"))
    skewed_blocks = stored(
        rows_with_home.groupBy("home")
        .agg(F.expr("count(*) AS crowd"))
        .filter(f"crowd > {tile_rows}")
    )
    if skewed_blocks.isEmpty():
        return create_empty_df(matrix_rows.sparkSession, _LINKED_SCHEMA)
    node_cols = ("home", "node", "n_shingles", "copies")
    entries = rows_with_home.join(skewed_blocks, "home").selectExpr(
        *node_cols, "crowd", "inline(entries)"
    )
    majority_entries = (
        entries.groupBy("home", "crowd", "id", "weight")
        .count()
        .filter("2 * count > crowd")
    )
    centroids = stored(
        majority_entries.selectExpr(
            "home", "id", "sum(weight) OVER (PARTITION BY home) AS centre"
        )
    )
    overlaps = (
        entries.join(centroids, ["home", "id"])
        .groupBy(*node_cols, "centre")
        .agg(F.expr("sum(weight) AS overlap"))
    )
    deviation = f"{threshold.denominator} * (centre - overlap) + {threshold.numerator} * (n_shingles - overlap)"
    clique_nodes = stored(
        overlaps.filter(
            f"2 * ({deviation}) <= {threshold.denominator - threshold.numerator} * centre"
        )
    )
    cliques = clique_nodes.groupBy("home").agg(
        F.expr("min(node) AS root"), F.expr("sum(copies) AS documents")
    )
    return lookup_join(clique_nodes, cliques, ["home"]).selectExpr(
        "node", "root", "documents - copies AS links"
    )


def _build_tiles(
    matrix_rows: DataFrame, cliques: DataFrame, tile_rows: int
) -> DataFrame:
    """Split each row block into stripes and replicate rows into one tile per stripe pair, including self-pairs.

    The stripes of a block's largest clique are numbered last and are not paired with each other.
    """
    block_rows = matrix_rows.join(cliques, "node", "left").selectExpr(
        *matrix_rows.columns,
        "coalesce(root, node) AS clique",
        "explode(blocks) AS block",
    )
    is_inner = "inner_stripes > 0 AND clique = largest_clique"
    inner_stripe = "outer_stripes + pmod(xxhash64(node), inner_stripes)"
    return (
        lookup_join(
            block_rows, _stripe_counts(block_rows, tile_rows), ["block"], "inner"
        )
        .selectExpr(
            "*",
            f"IF({is_inner}, {inner_stripe}, pmod(xxhash64(node), outer_stripes)) AS stripe",
            f"explode(sequence(0, outer_stripes + IF({is_inner}, 0, inner_stripes) - 1)) AS facing",
        )
        .selectExpr(
            "block",
            "least(stripe, facing) AS left_stripe",
            "greatest(stripe, facing) AS right_stripe",
            "stripe",
            "node",
            "clique",
            "n_shingles",
            "copies",
            "entries",
            "transform(filter(blocks, other -> other < block), id -> struct(id, 1 AS weight)) AS earlier_blocks",
        )
    )


def _stripe_counts(block_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Compute stripe counts for each block that contains multiple cliques.

    ``inner_stripes`` covers the largest clique if it exceeds one stripe. ``outer_stripes`` covers the other rows.
    """
    min_row_load = max(_TILE_ENTRIES // tile_rows, 1)
    stripe_capacity = min_row_load * tile_rows
    clique_loads = block_rows.groupBy("block", "clique").agg(
        F.expr(f"sum(greatest(size(entries), {min_row_load})) AS load")
    )
    block_stats = clique_loads.groupBy("block").agg(
        F.expr("max(struct(load, clique)).clique AS largest_clique"),
        F.expr(f"max(IF(load > {stripe_capacity}, load, 0)) AS inner_load"),
        F.expr("sum(load) AS load"),
        F.expr("count(*) AS cliques"),
    )
    return block_stats.filter("cliques > 1").selectExpr(
        "block",
        "largest_clique",
        f"ceil(inner_load / {stripe_capacity}) AS inner_stripes",
        f"ceil((load - inner_load) / {stripe_capacity}) AS outer_stripes",
    )


def _multiply_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tile-local component ``root`` and linked document count for each linked node in each tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = _find_tile_edges(tile, threshold)
        links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        has_links = links > 0
        roots = _find_component_roots(nodes, left, right)
        return pa.table(
            {
                "node": nodes[has_links],
                "root": roots[has_links],
                "links": links[has_links].astype(np.int64),
            }
        )

    # The input is partitioned by block. Without a repartition, Spark would process all tiles of a block in one task.
    keys = ("block", "left_stripe", "right_stripe")
    by_tile = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *keys
    ).groupBy(*keys)
    return by_tile.applyInArrow(multiply_tile, _LINKED_SCHEMA)


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's cross-clique edges. Each pair is counted only in its first shared block."""
    stripe, clique, sizes = (
        tile[name].to_numpy() for name in ("stripe", "clique", "n_shingles")
    )
    left, right = (
        np.flatnonzero(stripe == tile[side][0].as_py())
        for side in ("left_stripe", "right_stripe")
    )
    # A Jaccard similarity of t requires an overlap of t / (1 + t) times the sum of the two set sizes.
    size_sums = sizes[left, None] + sizes[right]
    min_overlap = -(
        -threshold.numerator
        * size_sums
        // (threshold.numerator + threshold.denominator)
    )
    is_edge = (min_overlap <= np.minimum(sizes[left, None], sizes[right])) & (
        clique[left, None] != clique[right]
    )
    if tile["left_stripe"][0] == tile["right_stripe"][0]:
        is_edge &= left[:, None] < right
    is_edge &= _compute_overlaps(tile["earlier_blocks"], left, right) == 0
    if is_edge.any():
        is_edge &= _compute_overlaps(tile["entries"], left, right) >= min_overlap
    left_idx, right_idx = np.nonzero(is_edge)
    return left[left_idx], right[right_idx]


def _compute_overlaps(
    sparse_rows: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the weighted overlap of each left row with each right row, one dense column panel at a time."""
    sparse_rows = sparse_rows.combine_chunks()
    row_idx = sparse_rows.value_parent_indices().to_numpy()
    ids, weights = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    unique_ids, col_idx = np.unique(ids, return_inverse=True)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(unique_ids), _PANEL_COLUMNS):
        panel = np.zeros(
            (len(sparse_rows), min(_PANEL_COLUMNS, len(unique_ids) - start))
        )
        in_panel = (col_idx >= start) & (col_idx < start + _PANEL_COLUMNS)
        panel[row_idx[in_panel], col_idx[in_panel] - start] = weights[in_panel]
        overlaps += panel[left] @ np.sign(panel[right]).T
    return overlaps


def _find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges as pairs of row indices."""
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[order[labels]]
    return nodes[order[labels]]
