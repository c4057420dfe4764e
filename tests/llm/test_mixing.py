import math
from collections import Counter
from itertools import accumulate, count, product
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from keymood.llm import jobs
from keymood.llm.frames import join_lookup_table
from keymood.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from keymood.session import shuffle_partitions
from tests.llm.corpus import make_documents, with_clashing_columns
from tests.support import assert_rows_equal, to_row_tuples, table


@pytest.fixture(scope="module")
def lopsided(spark):
    source_expr = (
        "CASE WHEN id % 20 = 0 THEN 'rare' WHEN id % 20 > 3 THEN 'common' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = list(
        product([1e-9, 0.3, 1.0, 7.5, 5000.0], [1e-12, 0.1, 0.5, 0.74, 0.9, 0.999999])
    )
    quantiles = table(spark, "mean DOUBLE, p DOUBLE", cases).select(
        "*", poisson_quantile(F.col("mean"), F.col("p"))
    )
    assert_rows_equal(quantiles, [(*case, reference_quantile(*case)) for case in cases])


def test_mixture_matches_target_weights_in_random_order(lopsided):
    rates = compute_sampling_rates(
        lopsided, {"rare": 1, "common": 2, None: 1, "absent": 5}, epochs=2
    )
    assert_rows_equal(
        rates,
        [
            ("rare", 10_000, 0.25, 10.0),
            ("common", 160_000, 0.5, 1.25),
            (None, 30_000, 0.25, 10 / 3),
        ],
    )
    mixed = to_row_tuples(
        mix_sources(lopsided, rates).select("doc_id", "source", "copy")
    )
    source_counts = Counter(source for _, source, _ in mixed)
    assert source_counts == pytest.approx(
        {"rare": 10_000, "common": 20_000, None: 10_000}, rel=0.03
    )
    copies = Counter(doc for doc, source, _ in mixed if source == "common")
    assert 1 - len(copies) / 16_000 == pytest.approx(math.exp(-1.25), rel=0.04)
    assert len(set(mixed)) == len(mixed) and all(
        n < copies[doc] for doc, source, n in mixed if source == "common"
    )
    assert abs(correlation(range(len(mixed)), [doc for doc, _, _ in mixed])) < 0.02


def test_mixture_depends_on_seed_but_not_partitioning(lopsided):
    rates = compute_sampling_rates(lopsided)
    baseline = to_row_tuples(mix_sources(lopsided, rates).select("doc_id"))
    assert baseline == to_row_tuples(
        mix_sources(lopsided.repartition(7), rates).select("doc_id")
    )
    assert baseline != to_row_tuples(
        mix_sources(lopsided, rates, seed=1).select("doc_id")
    )


def test_mixture_is_globally_sorted_with_balanced_partitions(lopsided):
    rows = to_row_tuples(
        mix_sources(lopsided, compute_sampling_rates(lopsided)).select(
            "shuffle_key", F.spark_partition_id()
        )
    )
    assert rows == sorted(rows)
    num_partitions = shuffle_partitions(lopsided.sparkSession)
    expected_sizes = dict.fromkeys(range(num_partitions), len(rows) / num_partitions)
    assert Counter(partition_id for _, partition_id in rows) == pytest.approx(
        expected_sizes, rel=0.1
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (None, "", "a"), (2, "x" * 10**5, None), (3, "x", "b")]
    docs = with_clashing_columns(
        table(spark, "doc_id BIGINT, text STRING, source STRING", rows + rows[:1])
    )
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, {"a": 1, None: 9999}, epochs=20)
    )
    assert mixed.columns == [*docs.columns, "target_share", "shuffle_key"]
    copies = Counter(
        doc for (doc,) in to_row_tuples(mixed.filter("key = 'mine'").select("doc_id"))
    )
    assert set(copies) == {1, 2, None} and copies[1] % 2 == 0
    assert_rows_equal(mix_sources(docs, compute_sampling_rates(docs, {})), [])
    assert_rows_equal(
        mix_sources(
            make_documents(spark, []), compute_sampling_rates(make_documents(spark, []))
        ),
        [],
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"a": -1})


def test_joins_lookup_table_too_large_to_broadcast(spark):
    df = with_clashing_columns(
        spark.range(9000).selectExpr("IF(id % 3 = 0, id, 1) AS code")
    )
    joined = join_lookup_table(
        df,
        F.col("code"),
        spark.range(10).selectExpr("id AS key", "-id AS rate"),
        max_broadcast_rows=0,
    )
    assert joined.columns == df.columns
    assert_rows_equal(
        joined.groupBy("rate").count(),
        [(-1, 6000), (0, 1), (-3, 1), (-6, 1), (-9, 1), (None, 2996)],
    )


def test_job_approximately_preserves_corpus_size(spark, medium_tables):
    total_chars = F.sum(F.length("text"))
    input_chars = (
        jobs.read_corpus_table(spark, medium_tables, "documents")
        .agg(total_chars)
        .first()[0]
    )
    assert jobs.source_mixture(spark, medium_tables).agg(total_chars).first()[
        0
    ] == pytest.approx(input_chars, rel=0.15)
