"""Tests for the query plan properties that matter most at scale."""

import re

import pytest

from keymood.models.scoring import labelled_examples, rank_versions
from keymood.operators import decoding, enrichment, mentions, rankings, serving
from keymood.plans import keywords, modelling
from keymood.sources.tables import read_table
from tests.support import collect_plan_row_counts, get_query_plan


@pytest.fixture
def read(spark, small_tables):
    return lambda name: read_table(spark, small_tables, name)


def test_enrichment_has_no_shuffle_or_python_udf(read, lists):
    plan = get_query_plan(enrichment.enrich_comments(read("raw_comments"), lists))
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [Not(In(body" in plan


def test_raw_comments_are_cleaned_once_and_shuffled_once(read, lists):
    enriched_df = enrichment.enrich_comments(read("raw_comments"), lists)
    plan = get_query_plan(
        mentions.keyword_sentiment(mentions.keyword_mentions(enriched_df))
    )
    assert plan.count("(?:http|www)") == 1
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<body:string>" in plan


def test_filters_do_not_reparse_json(read):
    accepted_df = decoding.decode_comment_lines(read("comment_lines")).filter(
        decoding.is_accepted()
    )
    for decoded_df in (
        accepted_df,
        serving.latest_snapshots(
            serving.decode_valid_snapshots(read("snapshot_messages"))
        ),
    ):
        assert get_query_plan(decoded_df).count("parseJson") == 1


def test_keyword_totals_prune_unused_columns(spark, small_tables):
    plan = get_query_plan(keywords.keyword_totals(spark, small_tables))
    assert "ReadSchema: struct<cleaned:string,sentiment:double,nouns:string>" in plan


def test_window_group_limit_is_applied_before_shuffle(read):
    plan = get_query_plan(
        rankings.example_comments(
            mentions.comment_keywords(read("processed_comments"), "score")
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_network_scores_each_comment_once(spark, small_tables):
    assert (
        get_query_plan(modelling.model_vs_label_keywords(spark, small_tables)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_running_counts_scan_and_shuffle_mentions_once(spark, small_tables):
    plan_nodes = [
        node
        for node, _ in collect_plan_row_counts(
            keywords.running_keyword_sentiment(spark, small_tables)
        )
    ]
    assert sum(node.startswith("FileScan") for node in plan_nodes) == 1
    assert (
        sum(
            node.startswith("Exchange") and "REPARTITION" in node for node in plan_nodes
        )
        == 1
    )
