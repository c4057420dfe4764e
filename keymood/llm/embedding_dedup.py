"""Find near-duplicate vectors with p-stable LSH, verifying candidate pairs by exact cosine similarity.

Only ids are bucketed; vectors are joined back for buckets with multiple members. To limit the cost of large groups:

- Exact duplicates are merged first.
- In an oversized bucket, the vectors within half the threshold angle of one member form a clique. Every pair in it
  meets the threshold, so its links are counted without pairwise comparison.
- The rest of a large bucket is split into blocks. Each pair of blocks is a tile of bounded size, which emits link
  counts and a spanning forest instead of all its pairs. A pair is counted only in the first table where it collides.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.llm.arrays import run_bounds
from keymood.llm.components import find_component_roots, find_local_roots
from keymood.llm.stable_hashing import Hasher, HashTables, iter_normalized_matrices
from keymood.operators.salting import HotKeys, salted_join
from keymood.session import materialize

_TILE_KEYS = ("bucket", "first_block", "second_block")
_LINKS_SCHEMA = "node LONG, parent LONG, links LONG"
_PAIRS_PER_BATCH = 500_000
# Ensures that clique members meet the similarity threshold despite floating-point rounding.
_ROUNDING_MARGIN = 1e-9


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-6,
    seed: int = 0,
    block_size: int = 256,
) -> DataFrame:
    """Group rows into connected components by the cosine similarity of their `embedding`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the component) and `kept` for each row.

    Pairs below `min_cosine` are never linked. A pair exactly at the threshold is missed with probability `miss_rate`,
    and more similar pairs far less often. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, nor are rows without an id or vectors of different lengths. Duplicate rows link to each other.
    """
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    cleaned = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"IF({is_valid}, embedding, NULL) AS embedding"
    )
    deduplicated = (
        cleaned.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    unique_vectors = materialize(deduplicated)
    tables = HashTables.sized_for(unique_vectors.count(), min_cosine, miss_rate, seed)
    edges = materialize(_find_similarity_links(unique_vectors, tables, block_size))

    roots = find_component_roots(edges.filter("node > parent"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        unique_vectors.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    groups = linked.selectExpr(
        "embedding",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, node) AS root",
    )
    return salted_join(cleaned, groups, ["embedding"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) <=> vec_id AS kept",
    )


def _find_similarity_links(
    unique_vectors: DataFrame, tables: HashTables, block_size: int
) -> DataFrame:
    """Return (`node`, `parent`) edges, each with a partial count of the node's `links`."""

    def compare_members(members: DataFrame) -> DataFrame:
        tiles = _build_tiles(members, unique_vectors, block_size).repartition(
            *_TILE_KEYS
        )
        return tiles.sortWithinPartitions(F.size("embedding"), *_TILE_KEYS).mapInArrow(
            partial(_compare_tiles, tables), _LINKS_SCHEMA
        )

    shared_buckets = materialize(_find_shared_buckets(unique_vectors, tables))
    oversized_buckets = shared_buckets.filter(F.col("members") > block_size)
    if oversized_buckets.isEmpty():
        return compare_members(
            shared_buckets.selectExpr(
                "*", "node AS clique", "first_member AS main_clique", "1 AS inside"
            )
        )

    cliques = materialize(
        _find_cliques(oversized_buckets, unique_vectors, tables.min_cosine)
    )
    assignments = shared_buckets.join(cliques, "node", "left").selectExpr(
        "bucket", "node", "coalesce(clique, node) AS clique"
    )
    largest_clique = F.max(F.struct("count", "clique")).alias("main")
    bucket_sizes = (
        assignments.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("members"), largest_clique)
    )
    bucket_stats = bucket_sizes.selectExpr(
        "bucket", "members", "main.clique AS main_clique", "main.count AS inside"
    )
    return compare_members(
        salted_join(assignments, bucket_stats.filter("members > inside"), ["bucket"])
    ).union(_link_clique_members(cliques))


def _find_shared_buckets(unique_vectors: DataFrame, tables: HashTables) -> DataFrame:
    """Return a row per `node` of each multi-member `bucket`, with its size (`members`) and min id (`first_member`)."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = cache(tables.hasher)
        for batch in batches:
            for indices, unit_vectors in iter_normalized_matrices(batch["embedding"]):
                nodes = np.repeat(batch["node"].to_numpy()[indices], tables.tables)
                yield pa.record_batch(
                    {
                        "bucket": get_hasher(unit_vectors.shape[1])(
                            unit_vectors
                        ).ravel(),
                        "node": nodes,
                    }
                )

    assignments = unique_vectors.select("node", "embedding").mapInArrow(
        assign_buckets, "bucket LONG, node LONG"
    )
    bucket_sizes = assignments.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("first_member")
    )
    return salted_join(
        assignments, materialize(bucket_sizes.filter("members > 1")), ["bucket"]
    )


def _find_cliques(
    oversized_buckets: DataFrame, unique_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign cliques to vectors within half the threshold angle of the first member of their largest bucket.

    Returns `node`, `copies` and `clique`. The clique id is its minimum node id, consistent with the singleton cliques
    formed by all other vectors.
    """

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.zeros(len(left))
        for (indices, left_vectors), (_, right_vectors) in zip(
            iter_normalized_matrices(left), iter_normalized_matrices(right)
        ):
            result[indices] = (left_vectors * right_vectors).sum(axis=1)
        return pa.array(result)

    largest_bucket_centre = F.min_by(
        "first_member", F.struct(-F.col("members"), "first_member")
    ).alias("centre")
    candidates = materialize(
        oversized_buckets.groupBy("node").agg(largest_bucket_centre)
    )
    hot_keys = HotKeys(candidates, ["centre"])
    centres = unique_vectors.selectExpr("node AS centre", "embedding AS central")
    pairs = (
        hot_keys.join(candidates, centres)
        .join(unique_vectors, "node")
        .filter("size(embedding) = size(central)")
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    similarities = pairs.select(
        "node",
        "copies",
        "centre",
        cosine_similarity("embedding", "central").alias("cosine"),
    )
    members = materialize(similarities).filter(F.col("cosine") >= half_angle_cosine)
    clique_ids = members.groupBy("centre").agg(F.min("node").alias("clique"))
    return hot_keys.join(members, clique_ids).select("node", "copies", "clique")


def _link_clique_members(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(F.sum("copies").alias("total"))
    return salted_join(cliques, totals, ["clique"]).selectExpr(
        "node", "clique AS parent", "total - copies AS links"
    )


def _build_tiles(
    members: DataFrame, unique_vectors: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per vector and tile.

    The blocks of a bucket's main clique are numbered last and are never paired with each other.
    """
    with_block_counts = members.select(
        "*",
        F.ceil((F.col("members") - F.col("inside")) / block_size).alias("outer_blocks"),
        F.ceil(F.col("inside") / block_size).alias("inner_blocks"),
    )
    inner_block_expr = "outer_blocks + pmod(xxhash64(node), inner_blocks)"
    outer_block_expr = "pmod(xxhash64(node), outer_blocks)"
    block_pairs = with_block_counts.join(unique_vectors, "node").selectExpr(
        "*",
        f"IF(clique = main_clique, {inner_block_expr}, {outer_block_expr}) AS block",
        "explode(sequence(0, outer_blocks - 1 + IF(clique = main_clique, 0, inner_blocks))) AS other",
    )
    tile_key_exprs = (
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block",
    )
    return block_pairs.selectExpr(
        "bucket", *tile_key_exprs, "block", "node", "clique", "copies", "embedding"
    )


def _compare_tiles(
    tables: HashTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node with the minimum id in its local component (`parent`) and a partial count of `links`."""
    get_hasher = cache(tables.hasher)
    for complete_tiles in _rebatch_by_tile(batches):
        for indices, unit_vectors in iter_normalized_matrices(
            complete_tiles["embedding"]
        ):
            rows = complete_tiles.drop_columns("embedding").take(indices)
            nodes, copies, tile_buckets = (
                rows[name].to_numpy() for name in ("node", "copies", "bucket")
            )
            for pairs in _find_similar_pairs(rows, unit_vectors, tables.min_cosine):
                pairs = _filter_first_collisions(
                    pairs, unit_vectors, tile_buckets, get_hasher(unit_vectors.shape[1])
                )
                linked_nodes, parents = find_local_roots(*nodes[pairs])
                link_counts = np.bincount(
                    np.searchsorted(linked_nodes, nodes[pairs.ravel()]),
                    copies[pairs[::-1].ravel()],
                )
                yield pa.record_batch(
                    {
                        "node": linked_nodes,
                        "parent": parents,
                        "links": link_counts.astype(np.int64),
                    }
                )


def _tile_bounds(rows: pa.Table) -> np.ndarray:
    return run_bounds(*(rows[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffer, batch])
        last_tile_start = _tile_bounds(rows)[-2]
        yield rows.slice(0, last_tile_start)
        buffer = rows.slice(last_tile_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_similar_pairs(
    rows: pa.Table, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield same-tile, cross-clique pairs that meet `min_cosine`, as (2, n) arrays of row indices of bounded size."""
    cliques, blocks, first_blocks, second_blocks = (
        rows[name].to_numpy() for name in ("clique", "block", *_TILE_KEYS[1:])
    )
    buffer, num_buffered = [], 0
    for start, end in pairwise(_tile_bounds(rows).tolist()):
        left, right = np.nonzero(
            unit_vectors[start:end] @ unit_vectors[start:end].T >= min_cosine
        )
        if np.array_equal(left, right):
            continue
        left, right = left + start, right + start
        pair_mask = (
            left < right
            if first_blocks[start] == second_blocks[start]
            else blocks[left] < blocks[right]
        )
        buffer.append(
            np.stack([left, right])[:, pair_mask & (cliques[left] != cliques[right])]
        )
        num_buffered += buffer[-1].shape[1]
        if num_buffered >= _PAIRS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _filter_first_collisions(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    tile_buckets: np.ndarray,
    hasher: Hasher,
) -> np.ndarray:
    """Deduplicate pairs across hash tables by keeping those whose first collision is in their tile's bucket."""
    paired_indices = np.flatnonzero(np.bincount(pairs.ravel()))
    buckets = np.empty_like(tile_buckets)
    first_collisions = []
    for table_buckets in hasher(unit_vectors[paired_indices]).T:
        buckets[paired_indices] = table_buckets
        left_buckets, right_buckets = buckets[pairs]
        first_collisions.append(
            pairs[
                :,
                (left_buckets == right_buckets)
                & (left_buckets == tile_buckets[pairs[0]]),
            ]
        )
        pairs = pairs[:, left_buckets != right_buckets]
    return np.hstack(first_collisions)
