import math

import numpy as np
import pytest

from keymood.llm import jobs
from keymood.llm.embedding_dedup import group_near_duplicate_vectors
from keymood.llm.stable_hashing import HashTables
from tests.brute_force import read_rows
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import assert_rows_equal, table

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(ids, matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    roots = connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        (vec, int(degree) - 1, roots[vec], roots[vec] == vec)
        for vec, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("block_size", [16, 256])
def test_link_counts_and_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(300, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = np.vstack(
        [
            vectors_at_cosine(base[[1] * 80], cosine, rng)
            for cosine in (0.999, 0.99, 0.965)
        ]
    )
    above_threshold = vectors_at_cosine(base[10:60], 0.951, rng)
    below_threshold = vectors_at_cosine(base[60:110], 0.949, rng)
    matrix = np.vstack(
        [
            base,
            *chain,
            cluster,
            cluster[[0] * 200],
            above_threshold,
            below_threshold,
            3 * base[5:15],
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    vectors = table(spark, VECTOR_SCHEMA, zip(ids, matrix.tolist()))
    assert_rows_equal(
        group_near_duplicate_vectors(vectors, block_size=block_size),
        brute_force_groups(ids, matrix),
    )


def test_large_near_duplicate_cluster_avoids_quadratic_cost(spark):
    rng, size = np.random.default_rng(2), 20_000
    centre = normalize_rows(rng.normal(size=(1, 16)))
    matrix = np.vstack(
        [
            vectors_at_cosine(centre[[0] * size], 0.9999, rng),
            vectors_at_cosine(centre, 0.96, rng),
            -centre,
        ]
    )
    groups = group_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    )
    assert_rows_equal(
        groups.groupBy("n_links", "component_id").count(),
        [(size, 0, size + 1), (0, size + 1, 1)],
    )


@pytest.mark.parametrize("vectors", [100, 10**7])
def test_lsh_miss_rate_at_threshold_is_independent_of_dataset_size(vectors):
    rng = np.random.default_rng(1)
    hasher = HashTables.sized_for(vectors, 0.95, miss_rate=0.05, seed=0).hasher(64)
    samples = normalize_rows(rng.normal(size=(3000, 64)))
    assert (
        0.93
        < (hasher(samples) == hasher(vectors_at_cosine(samples, 0.95, rng)))
        .any(axis=1)
        .mean()
        < 0.97
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [5e-324, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    rows = [*enumerate(invalid), *valid, (24, [-1.0, 0.0]), (None, [1.0, 0.0])]
    expected = [(n, 0, n, True) for n in (*range(12), 23, None)] + [
        (24, 1, 24, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_rows_equal(
        group_near_duplicate_vectors(
            with_clashing_columns(table(spark, VECTOR_SCHEMA, rows))
        ),
        expected,
    )


def test_empty_input_produces_no_groups(spark):
    assert_rows_equal(group_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])), [])


def test_job_groups_all_embeddings(spark, small_tables):
    rows = read_rows(small_tables, "embeddings")
    expected = brute_force_groups(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_rows_equal(jobs.embedding_groups(spark, small_tables), expected)
