"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance d exactly when some value lies within half of d of both. Each distinct
fingerprint therefore emits all its variants within that radius, and collisions yield edges with no false negatives.

The shuffle partitions variants into shards by their low bits. A fingerprint's variants in one shard are shuffled as
a single row and expanded afterwards: at radius two, 2,081 variants take 37 rows with an 8-bit shard key and 529 rows
with a 32-bit key. An oversized shard is split on additional bits until it fits. This always terminates, because a
single variant has no more source fingerprints than a fingerprint has variants.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from keymood.llm.arrays import run_start_indices
from keymood.llm.components import find_component_roots, find_local_roots
from keymood.llm.frames import temp_column_name
from keymood.operators.salting import salted_join
from keymood.session import materialize

_BITS, _BITS_PER_SPLIT = 64, 8
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_VARIANTS_PER_SHARD = 4_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a single shingle,
    and a text with no words hashes to zero.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    bounds = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(bounds) - 1)
    starts, ends = bounds[:-width] + 1, bounds[width:]
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = b"".join(
            [xxh64_digest(normalized[start:end], _HASH_SEED) for start, end in spans]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add `fingerprint`, the SimHash of the whole `text`."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.withColumn("fingerprint", fingerprint_udf(F.col("text").cast("binary")))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Documents are connected when their fingerprints differ in at most `max_distance` bits. Null and blank texts have
    fingerprint zero, so they are grouped together. A row with a null id is assigned to the component of a document
    with the same fingerprint, or gets a null `component_id` if there is none.
    """
    return group_fingerprints(_ids_and_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the minimum id. Rows with a null id are dropped.

    If several rows share a retained id, the one whose text sorts first is kept.
    """
    groups = _cluster_fingerprints(
        _ids_and_fingerprints(docs, shingle_words), max_distance, _VARIANTS_PER_SHARD
    )
    id_col = temp_column_name()
    rank_col = temp_column_name()
    root_ids = groups.select(F.col("component_id").alias(id_col)).distinct()
    # Deduplicate before the shuffle. A semi join would be pushed below the window and send all duplicates to one task.
    ranked = docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(root_ids, F.col("doc_id") == F.col(id_col))
        .drop(rank_col, id_col)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_shard: int = _VARIANTS_PER_SHARD,
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. `variants_per_shard` only bounds a task's memory."""
    df = materialize(fingerprints)
    groups = _cluster_fingerprints(df, max_distance, variants_per_shard)
    return salted_join(df, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def _ids_and_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return with_fingerprints(docs, shingle_words).select(
        F.col("doc_id").cast("long"), "fingerprint"
    )


def _cluster_fingerprints(
    df: DataFrame, max_distance: int, variants_per_shard: int
) -> DataFrame:
    """Return `fingerprint` and `component_id` for each distinct fingerprint that has a non-null document id."""
    nodes = materialize(
        df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .dropna(subset="node")
    )
    shards = _build_variant_shards(
        nodes, math.ceil(max_distance / 2), variants_per_shard
    )
    edges = (
        reduce(DataFrame.unionByName, shards)
        .groupBy("width", "shard")
        .applyInArrow(
            lambda shard: _link_colliding_variants(shard, max_distance),
            "node LONG, parent LONG",
        )
    )
    roots = find_component_roots(materialize(edges))
    return nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _flip_masks(first_bit: int, end_bit: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` bits in the range [`first_bit`, `end_bit`)."""
    bits = [1 << position for position in range(first_bit, end_bit)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _build_variant_shards(
    nodes: DataFrame, radius: int, variants_per_shard: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of sharded variants, splitting shards that exceed `variants_per_shard`.

    Each row represents the variants whose low `width` bits equal `shard`, with up to `spare` flips in the other bits.
    """
    num_variants = nodes.count() * _hamming_ball_size(_BITS, radius)
    df = nodes.selectExpr(
        "node", "fingerprint", "0 AS width", "0L AS shard", f"{radius} AS spare"
    )
    width, step = 0, max(
        _BITS_PER_SPLIT, (2 * num_variants // variants_per_shard).bit_length()
    )
    while width + step < _BITS:
        df, width, step = (
            _split_shards(df, width, width + step, radius),
            width + step,
            _BITS_PER_SPLIT,
        )
        ball_size = F.lit(
            [_hamming_ball_size(_BITS - width, flips) for flips in range(radius + 1)]
        )[F.col("spare")]
        shard_sizes = df.groupBy("shard").agg(F.sum(ball_size).alias("variants"))
        oversized = materialize(
            shard_sizes.filter(F.col("variants") > variants_per_shard).select("shard")
        )
        if oversized.isEmpty():
            yield df
            return
        yield df.join(oversized, "shard", "left_anti")
        df = materialize(df.join(oversized, "shard", "left_semi"))
    yield _split_shards(df, width, _BITS, radius)


def _split_shards(df: DataFrame, width: int, new_width: int, radius: int) -> DataFrame:
    """Extend the shard key from `width` to `new_width` bits, exploding each row into its sub-shards."""
    next_bits = int(np.uint64((1 << new_width) - (1 << width)).view(np.int64))
    masks = F.array(
        *(F.lit(_flip_masks(width, new_width, flips)) for flips in range(radius + 1))
    )
    return df.withColumn("flips", F.explode(masks[F.col("spare")])).selectExpr(
        "node",
        "fingerprint",
        f"{new_width} AS width",
        f"shard | ((fingerprint & {next_bits}L) ^ flips) AS shard",
        "spare - bit_count(flips) AS spare",
    )


def _link_colliding_variants(shard: pa.Table, max_distance: int) -> pa.Table:
    """Expand a shard's variants and return edges, at most one per input row, that connect the colliding fingerprints.

    A variant's source fingerprints are compared with its nearest source rather than pairwise. This is sufficient
    because the variant halfway between two close fingerprints has a nearest source that is close to both.
    """
    width = shard["width"][0].as_py()
    nodes, fingerprints, radii = (
        shard[name].to_numpy() for name in ("node", "fingerprint", "spare")
    )
    balls = [
        (np.flatnonzero(radii == radius), _flip_masks(width, _BITS, radius))
        for radius in np.unique(radii)
    ]
    centres = fingerprints >> width << width | shard["shard"][0].as_py()
    variants = np.concatenate(
        [(centres[rows, None] ^ masks).ravel() for rows, masks in balls]
    )
    sources = np.concatenate(
        [np.repeat(rows.astype(np.int32), len(masks)) for rows, masks in balls]
    )

    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    colliding = order[np.union1d(duplicates, duplicates + 1)]
    variants = variants[colliding]
    sources = sources[colliding]

    sources = sources[
        np.lexsort((_hamming_distance(variants, fingerprints[sources]), variants))
    ]
    nearest = sources[run_start_indices(variants)]
    src, dst = np.divmod(
        np.unique(sources.astype(np.int64) * len(nodes) + nearest), len(nodes)
    )
    verified = _hamming_distance(fingerprints[src], fingerprints[dst]) <= max_distance
    linked_nodes, roots = find_local_roots(nodes[src[verified]], nodes[dst[verified]])
    return pa.table({"node": linked_nodes, "parent": roots}).filter(
        linked_nodes != roots
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
