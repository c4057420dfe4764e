"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal keys."""
    bounds = run_bounds(*keys)
    return np.repeat(bounds[:-1], np.diff(bounds))


def flatten_lists(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), np.asarray(lengths)


def iter_text_slices(texts: pa.Array, slice_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Yield `texts` in slices of about `slice_bytes` to limit memory use. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[
        :-1
    ]
    for start, end in pairwise(run_bounds(byte_offsets // slice_bytes)):
        yield texts[start:end]
