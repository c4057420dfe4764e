"""Tests that sketch estimates stay within their error bounds, checked against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from keymood.operators import sketches
from keymood.plans import keywords
from keymood.plans import sketches as jobs
from tests import brute_force
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def many_mentions(spark):
    """Yield mentions with a long-tailed vocabulary, sorted so that each partition has a different keyword range."""
    generated_df = spark.range(200_000).selectExpr(
        "string(bigint(pow(1e6, rand(1)))) AS keyword",
        "round(rand(2), 3) AS sentiment",
        "string(id % 50000) AS author",
        "IF(id % 9 = 0, NULL, string(id % 700)) AS subreddit",
        "id * 2 AS created_utc",
    )
    mentions_df = (
        generated_df.withColumn("is_positive", F.col("sentiment") >= 0.5)
        .orderBy("keyword")
        .cache()
    )
    yield mentions_df
    mentions_df.unpersist()


@pytest.fixture(params=["odd tables", "many mentions"])
def estimate(request, spark, odd_tables, many_mentions):
    """Return a callable that runs either a job on the edge-case tables or its operator on a larger input.

    The callable returns all mentions as a pandas DataFrame and the result as a Spark DataFrame.
    """
    if request.param == "odd tables":
        return lambda job, _: (
            keywords.read_mentions(spark, odd_tables).toPandas(),
            job(spark, odd_tables),
        )
    return lambda _, operator: (
        many_mentions.toArrow().to_pandas(),
        operator(many_mentions),
    )


def test_heavy_hitters_match_exact_counts_above_threshold(estimate):
    mentions_pdf, result_df = estimate(
        jobs.approx_top_keywords, sketches.heavy_keywords
    )
    counts = mentions_pdf.groupby("keyword").is_positive.agg(["size", "sum"])
    heavy_hitters = counts[counts["size"] >= 0.005 * len(mentions_pdf)]
    assert len(heavy_hitters) > 5
    assert_rows_equal(
        result_df, [(*row, len(mentions_pdf)) for row in heavy_hitters.itertuples()]
    )


def test_count_min_sketch_never_underestimates_and_rarely_exceeds_error_bound(estimate):
    def estimate_all_counts(mentions_df):
        return sketches.estimate_from_sketch(
            sketches.count_min_sketch(mentions_df), mentions_df
        )

    mentions_pdf, result_df = estimate(jobs.approx_keyword_lookups, estimate_all_counts)
    counts = mentions_pdf.groupby(
        mentions_pdf.keyword.map(brute_force.canonical)
    ).is_positive.agg(["size", "sum"])
    estimates_pdf = result_df.toArrow().to_pandas().set_index("canonical")
    overcounts = (
        estimates_pdf.to_numpy()
        - counts.reindex(estimates_pdf.index, fill_value=0).to_numpy()
    )
    assert "" not in estimates_pdf.index and estimates_pdf.index.is_unique
    assert (overcounts >= 0).all() and (
        estimates_pdf.positive_estimate <= estimates_pdf.total_estimate
    ).all()
    assert (
        overcounts.max(axis=1) <= math.ceil(0.0001 * len(mentions_pdf))
    ).mean() >= 0.99


def test_reach_is_within_five_percent(estimate):
    mentions_pdf, result_df = estimate(
        jobs.approx_keyword_authors, sketches.keyword_reach
    )
    groups = mentions_pdf.assign(
        author=mentions_pdf.author.mask(mentions_pdf.author == "[deleted]")
    ).groupby("keyword")
    estimates_pdf = result_df.toArrow().to_pandas().set_index("keyword").sort_index()
    assert (estimates_pdf.total == groups.size()).all()
    for column in ("author", "subreddit"):
        exact_counts = groups[column].nunique()
        tolerance = (0.05 * exact_counts).clip(lower=1) * (exact_counts > 0)
        assert (
            (estimates_pdf[f"{column}s_estimate"] - exact_counts).abs() <= tolerance
        ).all()


def test_vocabulary_growth_is_within_five_percent(estimate):
    mentions_pdf, result_df = estimate(
        jobs.approx_vocabulary_growth,
        lambda df: sketches.vocabulary_growth(sketches.daily_vocabulary_sketches(df)),
    )
    days = mentions_pdf.created_utc // 86400
    for day, row in zip(sorted(set(days)), sorted(result_df.collect()), strict=True):
        assert row.mentions == (days == day).sum()
        assert row.keywords_estimate == pytest.approx(
            mentions_pdf.keyword[days == day].nunique(), rel=0.05, abs=2
        )
        assert row.cumulative_estimate == pytest.approx(
            mentions_pdf.keyword[days <= day].nunique(), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(estimate):
    mentions_pdf, result_df = estimate(
        jobs.approx_sentiment_quantiles, sketches.sentiment_quantiles
    )
    joined_pdf = mentions_pdf.merge(
        result_df.toArrow().to_pandas(), on="keyword", how="left"
    )
    for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
        assert (
            (joined_pdf.sentiment == joined_pdf[column])
            .groupby(joined_pdf.keyword)
            .any()
            .all()
        )
        assert (joined_pdf.sentiment < joined_pdf[column]).groupby(
            joined_pdf.keyword
        ).mean().max() <= quantile + 0.01
        assert (joined_pdf.sentiment <= joined_pdf[column]).groupby(
            joined_pdf.keyword
        ).mean().min() >= quantile - 0.01
