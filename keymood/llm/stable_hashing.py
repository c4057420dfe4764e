"""Locality-sensitive hashing (LSH) tables for cosine similarity.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004. For unit vectors, high
cosine similarity means small Euclidean distance, so similar vectors mostly agree on quantised Gaussian projections.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keymood.llm.arrays import flatten_lists, lengths_to_offsets

# Maps a matrix of unit vectors to a matrix of bucket ids, one per vector and table.
Hasher = Callable[[np.ndarray], np.ndarray]

_WIDTH_IN_RADII = 4
_MIN_RADIUS = 1e-3
# Target fraction of vectors that share a bucket with an unrelated vector, per table.
_RANDOM_COLLISION_BUDGET = 0.25
_PROJECTIONS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: `tables` hash tables, each keyed by `projections` projections quantised in steps of `width`."""

    min_cosine: float
    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "HashTables":
        """Choose enough projections for constant random collisions per vector, and enough tables for `miss_rate`."""
        if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
        radius = max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)
        width = _WIDTH_IN_RADII * radius
        p_near = _collision_probability(width / radius)
        p_unrelated = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(_RANDOM_COLLISION_BUDGET / max(num_vectors, 1), p_unrelated)
        )
        return cls(
            min_cosine,
            width,
            projections,
            math.ceil(math.log(miss_rate, 1 - p_near**projections)),
            seed,
        )

    def hasher(self, dimensions: int) -> Hasher:
        """Build the hash functions for one dimensionality. They are seeded, so they are identical in every task."""
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((dimensions, math.prod(shape))) / self.width
        offsets = rng.random(math.prod(shape))
        multipliers = rng.integers(2**63, size=shape) | 1
        table_keys = rng.integers(2**63, size=self.tables)

        def assign_buckets(unit_vectors: np.ndarray) -> np.ndarray:
            batches = np.array_split(
                unit_vectors,
                len(unit_vectors) * len(offsets) // _PROJECTIONS_PER_BATCH + 1,
            )
            cells = (
                np.floor(batch @ directions + offsets)
                .astype(np.int64)
                .reshape(-1, *shape)
                for batch in batches
            )
            return np.concatenate(
                [
                    np.einsum("vtp,tp->vt", cell, multipliers) + table_keys
                    for cell in cells
                ]
            )

        return assign_buckets


def iter_normalized_matrices(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimensionality and yield each group's row indices and L2-normalised float64 matrix."""
    values, lengths = flatten_lists(embeddings)
    offsets = lengths_to_offsets(lengths)
    for dimensions in np.unique(lengths):
        indices = np.flatnonzero(lengths == dimensions)
        matrix = values[offsets[indices, None] + np.arange(dimensions)].astype(
            np.float64
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where `ratio` is cell width over distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
