"""Tests for the sentiment network and the jobs that use it, checked against a reference implementation."""

from collections import Counter
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from keymood.plans import application, modelling
from keymood.session import repartition_evenly
from keymood.sources.tables import read_table
from tests import brute_force
from tests.brute_force import read_rows
from tests.support import assert_rows_equal, to_row_tuples, table


@pytest.fixture(scope="module")
def probability(odd_tables):
    return cache(brute_force.Network(odd_tables).probability)


@pytest.fixture(scope="module")
def scorable(odd_tables):
    return [
        row for row in read_rows(odd_tables, "processed_comments") if row["cleaned"]
    ]


def assert_balanced_partitions(df):
    """Assert that there is one non-empty partition per core and that their row counts are nearly equal."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == df.sparkSession.sparkContext.defaultParallelism
    assert max(partition_sizes.values()) - min(partition_sizes.values()) <= len(
        partition_sizes
    )


def test_encode_tokens(spark, odd_tables, scorable):
    encode = brute_force.Network(odd_tables).encode
    assert_rows_equal(
        modelling.encode_tokens(spark, odd_tables),
        [(row["seq"], *encode(row["cleaned"])) for row in scorable],
    )


def test_score_comments(spark, odd_tables, scorable, probability):
    expected = [(row["seq"], probability(row["cleaned"])) for row in scorable]
    assert_rows_equal(modelling.score_comments(spark, odd_tables), expected)


def test_predict_texts(spark, odd_tables, probability):
    clean = brute_force.TextRules(odd_tables).clean
    comments = read_rows(odd_tables, "raw_comments")
    scores = {
        row["seq"]: probability(clean(row["body"])) for row in comments if row["body"]
    }
    expected = [
        (seq, p, max(p, 1 - p), "Positive" if p > 0.5 else "Negative")
        for seq, p in scores.items()
    ]
    assert_rows_equal(modelling.predict_texts(spark, odd_tables), expected)


def test_predict_texts_rebalances_skewed_files_across_cores(spark, odd_tables, folder):
    for name in ("word_lexicon", "text_rewrites", "subword_vocab", "model_checkpoints"):
        Path(folder, f"{name}.parquet").symlink_to(f"{odd_tables}/{name}.parquet")
    skewed_df = spark.range(400, numPartitions=4).filter("id < 100 OR id % 100 = 0")
    skewed_df.selectExpr("id AS seq", "'good tea' AS body").write.parquet(
        f"{folder}/raw_comments.parquet"
    )
    assert_balanced_partitions(modelling.predict_texts(spark, folder))


def test_stream_score_and_count(spark, odd_tables, scorable, probability):
    expected = brute_force.running_counts(
        [(row["seq"], row["nouns"], probability(row["cleaned"])) for row in scorable]
    )
    assert_rows_equal(application.stream_score_and_count(spark, odd_tables), expected)


def test_stream_scoring_rebalances_skewed_micro_batch_across_cores(
    spark, odd_tables, folder
):
    with (
        mock.patch.object(application, "KeywordChangelog") as mock_changelog,
        mock.patch.object(application, "replay_processed_log"),
    ):
        application.stream_score_and_count(spark, odd_tables, folder)
    *_, to_mentions = mock_changelog.call_args.args
    skewed_df = spark.range(400, numPartitions=4).filter("id < 100")
    assert_balanced_partitions(
        to_mentions(
            skewed_df.selectExpr(
                "id AS seq", "'good tea ' || id AS cleaned", "'tea' AS nouns"
            )
        )
    )


def test_model_vs_label_keywords(spark, odd_tables, scorable, probability):
    counts = Counter()
    for row in filter(brute_force.is_example, scorable):
        label_positive = row["sentiment"] >= 0.5
        model_positive = probability(row["cleaned"]) >= 0.5
        for keyword in brute_force.keywords(row["nouns"]):
            counts[keyword] += np.array(
                [1, label_positive, model_positive, label_positive != model_positive]
            )
    expected = [
        (
            keyword,
            n,
            label_count,
            model_count,
            mismatches,
            brute_force.percent(label_count, n),
            brute_force.percent(model_count, n),
        )
        for keyword, (n, label_count, model_count, mismatches) in (
            (key, value.tolist()) for key, value in counts.items()
        )
    ]
    assert_rows_equal(modelling.model_vs_label_keywords(spark, odd_tables), expected)


@pytest.fixture(scope="module")
def answers_from_dumps(odd_tables, probability):
    rules, mentions = brute_force.TextRules(odd_tables), []
    for row in read_rows(odd_tables, "comment_lines"):
        _, comment_id, _, created_utc, body, *_ = brute_force.decode_line(row["line"])
        if body not in (None, "[deleted]", "[removed]"):
            cleaned = rules.clean(body)
            indexed_keywords = enumerate(brute_force.keywords(rules.nouns(cleaned)))
            mentions += [
                (created_utc, comment_id, pos, keyword, probability(cleaned) >= 0.5)
                for pos, keyword in indexed_keywords
            ]
    totals = Counter(keyword for *_, keyword, _ in mentions)
    positives = Counter(keyword for *_, keyword, is_positive in mentions if is_positive)
    keyword_by_canonical = {
        brute_force.canonical(keyword): keyword for *_, keyword, _ in sorted(mentions)
    }

    def build_response(request):
        is_valid = request["keyword"] and request["max_age_minutes"] in (
            None,
            *range(1, 1441),
        )
        keyword = (
            keyword_by_canonical.get(brute_force.canonical(request["keyword"]))
            if is_valid
            else None
        )
        positive = positives[keyword]
        total = totals[keyword]
        status = "ok" if total else "unknown" if is_valid else "rejected"
        positive_pct = brute_force.percent(positive, total)
        return (
            request["request_id"],
            request["keyword"],
            status,
            positive,
            total - positive,
            positive_pct,
            total,
        )

    return set(map(build_response, read_rows(odd_tables, "lookup_requests")))


def test_dump_to_keyword_lookups_is_idempotent(
    spark, odd_tables, answers_from_dumps, folder
):
    for _ in range(2):
        assert_rows_equal(
            application.dump_to_keyword_lookups(spark, odd_tables, folder),
            answers_from_dumps,
        )


def test_live_streams_match_reference_mention_counts_with_their_own_model(
    spark, odd_tables, answers_from_dumps
):
    responses_df = application.live_end_to_end_streams(spark, odd_tables).select(
        "request_id", "status", "num_samples_total"
    )
    assert_rows_equal(
        responses_df,
        [
            (request_id, status, total)
            for request_id, _, status, *_, total in answers_from_dumps
        ],
    )


def test_select_model_ranks_by_measured_loss(spark, odd_tables, scorable, folder):
    examples = list(filter(brute_force.is_example, scorable))
    labels = [row["sentiment"] for row in examples]
    evaluations = []
    for checkpoint in read_rows(odd_tables, "model_checkpoints"):
        score = cache(brute_force.Network(odd_tables, checkpoint["slot"]).probability)
        loss = brute_force.cross_entropy(
            [score(row["cleaned"]) for row in examples], labels
        )
        evaluations.append(
            (
                checkpoint["slot"],
                checkpoint["step"],
                checkpoint["loss"],
                len(examples),
                loss,
            )
        )
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(evaluations, key=lambda row: row[-1]), 1)
    ]
    assert_rows_equal(modelling.select_model(spark, odd_tables, folder), expected)
    assert_rows_equal(
        spark.read.parquet(f"{folder}/winner").drop("batch"), expected[:1]
    )


def test_repartition_evenly_balances_skewed_partitions(spark):
    skewed_df = spark.range(4000, numPartitions=4).filter("id < 1000 OR id % 500 = 0")
    assert_balanced_partitions(repartition_evenly(skewed_df))
    assert_rows_equal(repartition_evenly(skewed_df), to_row_tuples(skewed_df))
