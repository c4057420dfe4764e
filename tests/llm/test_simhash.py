import random
import re
import reprlib
from itertools import combinations, pairwise

import pytest
import xxhash

from keymood.llm import jobs, simhash
from keymood.llm.components import find_component_roots
from tests.brute_force import read_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    connected_components,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_plan_row_counts, table

FINGERPRINT_SCHEMA = "doc_id BIGINT, fingerprint BIGINT"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def flip_random_bits(value, rng, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d e", "same " * 70_000 + random_text(0, 9)],
    ids=reprlib.repr,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode(), 4) == to_signed_int64(
        reference_fingerprint(text)
    )


def test_job_matches_brute_force_pairwise_comparison(spark, medium_tables):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(medium_tables, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_groups(fingerprints, 4).items()
    ]
    assert_rows_equal(jobs.simhash_groups(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("max_distance", "variants_per_shard"), [(3, 4_000_000), (4, 100_000)]
)
def test_grouping_matches_brute_force_on_chains_and_dense_cluster(
    spark, max_distance, variants_per_shard
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(150):
        values.append(
            flip_random_bits(values[-1], rng, rng.choice([0, 1, 2, 3, 4, 4, 5]))
        )
    centre = rng.getrandbits(64)
    values += [flip_random_bits(centre, rng, rng.randint(0, 7)) for _ in range(600)]
    fingerprints = dict(zip(rng.sample(range(-(10**15), 10**15), len(values)), values))
    fingerprints_df = table(
        spark,
        FINGERPRINT_SCHEMA,
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, variants_per_shard
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"),
        brute_force_groups(fingerprints, max_distance).items(),
    )


def test_oversized_shard_splits_into_single_variants(spark):
    fingerprints_df = table(
        spark,
        FINGERPRINT_SCHEMA,
        [(1, 0), (2, 1 << 62), (3, to_signed_int64(3 << 62)), (4, 7 << 57)],
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance=1, variants_per_shard=1
    )
    assert_rows_equal(groups_df.drop("fingerprint"), [(1, 1), (2, 1), (3, 1), (4, 4)])


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (7, None),
        (8, " "),
        (9, "own"),
        (9, "own"),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(3, "mine"), (7, "mine"), (9, "mine")],
    )


def test_duplicate_rows_are_dropped_before_joins(spark):
    docs_df = spark.range(3000, numPartitions=4).selectExpr(
        "least(id, 2) AS doc_id", "'text ' || least(id, 2) AS text"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        max(
            row_count
            for name, row_count in collect_plan_row_counts(deduplicated_df)
            if "Join" in name
        )
        == 3
    )
    assert_rows_equal(
        deduplicated_df, [(doc_id, f"text {doc_id}") for doc_id in range(3)]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.group_near_duplicates(make_documents(spark, [])), [])


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *map(sorted, pairwise(chain)),
        *((1000, leaf) for leaf in range(1001, 4000)),
        (1000, 1001),
    ]
    roots_df = find_component_roots(
        table(spark, "parent BIGINT, node BIGINT", edges), links_per_part=100
    )
    assert_rows_equal(
        roots_df,
        [(node, 0) for node in range(1, 200)]
        + [(node, 1000) for node in range(1001, 4000)],
    )
