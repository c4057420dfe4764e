"""Tests for trained models, checked by holdout performance or against an exact solution."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keymood.models.linear import LINEAR_WEIGHTS_SCHEMA
from keymood.models.word_weights import fit_word_weights
from keymood.plans import application, keywords, modelling
from keymood.sources.stored import BatchTable
from keymood.sources.tables import read_table
from keymood.streaming.runner import Run
from keymood.streaming.training import StreamTrainer
from tests import brute_force
from tests.support import assert_rows_equal, failing_once, to_row_tuples, table

EXAMPLES_SCHEMA = "seq BIGINT, cleaned STRING, label DOUBLE"


def make_separable_examples(spark, count, first_seq=0):
    return table(
        spark,
        EXAMPLES_SCHEMA,
        (
            (first_seq + n, *(("good", 1.0), ("not good", 0.0))[n % 2])
            for n in range(count)
        ),
    )


def compute_holdout_loss_reduction(scored_df):
    """Return the relative reduction in holdout loss over a baseline that predicts the mean training label."""
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf.probability.between(0, 1, inclusive="neither").all()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline_loss = brute_force.cross_entropy(
        scored_pdf.label[~scored_pdf.held_out].mean(), holdout_pdf.label
    )
    return (
        1
        - brute_force.cross_entropy(holdout_pdf.probability, holdout_pdf.label)
        / baseline_loss
    )


def load_current_examples(tables_dir):
    log_rows = brute_force.read_rows(tables_dir, "processed_comments")
    return list(filter(brute_force.is_example, brute_force.current_rows(log_rows)))


def test_training_jobs_handle_edge_cases_and_score_identical_texts_equally(
    spark, odd_tables
):
    examples = {
        row["seq"]: row
        for row in brute_force.read_rows(odd_tables, "processed_comments")
    }
    examples = {
        seq: row for seq, row in examples.items() if brute_force.is_example(row)
    }
    current_examples = {row["id"]: row for row in load_current_examples(odd_tables)}
    for job, expected in (
        (modelling.train_on_stream, examples),
        (modelling.train_classifier, current_examples),
    ):
        scored_rows = to_row_tuples(job(spark, odd_tables))
        assert sorted(key for key, *_ in scored_rows) == sorted(expected)
        predictions = {
            (expected[key]["cleaned"], probability)
            for key, *_, probability in scored_rows
        }
        assert len(predictions) == len(dict(predictions)) and all(
            0 < probability < 1 for _, probability in predictions
        )


def test_stream_training_beats_the_baseline(spark, medium_tables):
    assert (
        compute_holdout_loss_reduction(modelling.train_on_stream(spark, medium_tables))
        > 0.03
    )


def test_retrained_model_mostly_agrees_with_labels(spark, medium_tables):
    recounted_df = application.retrain_and_recount_keywords(spark, medium_tables)
    lexicon_sentiment_df = keywords.keyword_sentiment(spark, medium_tables)
    assert_rows_equal(
        recounted_df.select("keyword", "total"),
        to_row_tuples(lexicon_sentiment_df.select("keyword", "total")),
    )
    assert recounted_df.agg(F.sum("agreeing") / F.sum("opinionated")).first()[0] > 0.85


def test_resumed_trainer_skips_replayed_batch(spark, folder):
    log = BatchTable(spark, f"{folder}/log", EXAMPLES_SCHEMA)
    run = Run(f"{folder}/checkpoint")
    log.append(make_separable_examples(spark, 130), 0)
    initial_trainer = StreamTrainer(spark, folder, save_every=4)
    with failing_once(BatchTable, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        initial_trainer.train(log.follow(), run)
    assert initial_trainer.store.is_empty()
    log.append(make_separable_examples(spark, 65, first_seq=130), 1)
    resumed_trainer = StreamTrainer(spark, folder, save_every=4)
    resumed_trainer.train(log.follow(), run)
    assert_rows_equal(
        resumed_trainer.store.read().select("slot", "step"),
        [("best", 4), ("latest", 4), ("final", 5)],
    )


@pytest.mark.parametrize(
    ("stop_early", "idle_limit", "slots"),
    [(True, 600, {"best", "latest", "final"}), (False, 3, {"final"})],
)
def test_long_running_trainer_exits_on_early_stopping_or_idle_timeout(
    spark, folder, stop_early, idle_limit, slots
):
    log = BatchTable(spark, f"{folder}/log", EXAMPLES_SCHEMA)
    trainer = StreamTrainer(spark, folder, stop_early=stop_early)
    log.append(make_separable_examples(spark, 960), 0)
    trainer.train(
        log.follow(), Run(f"{folder}/checkpoint", "100 milliseconds"), idle_limit
    )
    assert_rows_equal(
        trainer.store.read().select("slot", "step"), [(slot, 15) for slot in slots]
    )


@pytest.mark.parametrize(
    ("stop_early", "saves"), [(False, [50, 100, 120]), (True, [50, 50])]
)
def test_trainer_checkpoints_and_stops_early_within_large_micro_batch(
    spark, folder, stop_early, saves
):
    log = BatchTable(spark, f"{folder}/log", EXAMPLES_SCHEMA)
    log.append(make_separable_examples(spark, 120 * 64), 0)
    trainer = StreamTrainer(spark, folder, stop_early=stop_early, shards=1)
    with mock.patch.object(
        trainer.store, "save", wraps=trainer.store.save
    ) as mock_save:
        trainer.train(log.follow(), Run(f"{folder}/checkpoint"))
    assert [call.args[0].step for call in mock_save.call_args_list] == saves


def fit_reference_word_weights(texts, labels):
    """Fit L2-regularized logistic regression on a dense design matrix using Newton's method."""
    word_sets = [set(text.split(" ")) | {""} for text in texts]
    doc_freqs = {
        word: n
        for word, n in Counter(word for words in word_sets for word in words).items()
        if n >= 5 or not word
    }
    design = np.array(
        [[word in words for word in doc_freqs] for words in word_sets], dtype=float
    )
    ridge, weights = np.array([0.001 * bool(word) for word in doc_freqs]), np.zeros(
        len(doc_freqs)
    )
    for _ in range(15):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design / len(word_sets) + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, design.T @ (p - labels) / len(word_sets) + ridge * weights
        )
    return [
        (*entry, float(odds_ratio))
        for entry, odds_ratio in zip(doc_freqs.items(), np.exp(weights))
    ]


def test_word_weights_converge_to_optimum(spark, odd_tables):
    examples = load_current_examples(odd_tables)
    expected = fit_reference_word_weights(
        [row["cleaned"] for row in examples], [row["sentiment"] for row in examples]
    )
    assert_rows_equal(
        modelling.fit_word_weights(spark, odd_tables), expected, tolerance=0.002
    )


@pytest.mark.parametrize("count", [3, 600])
def test_word_weights_handle_empty_vocabulary_and_nearly_collinear_words(spark, count):
    noise_suffixes = {0: " fine", 1: " poor"}
    texts = [
        ("good fine nice", "bad poor awful", "")[n % 3] + noise_suffixes.get(n % 50, "")
        for n in range(count)
    ]
    labels = [(0.95, 0.1, 0.5)[n % 3] for n in range(count)]
    examples_df = table(spark, "cleaned STRING, label DOUBLE", zip(texts, labels))
    assert_rows_equal(
        fit_word_weights(examples_df),
        fit_reference_word_weights(texts, labels),
        tolerance=0.002,
    )


def test_adjusted_sentiment_matches_closed_form_ridge_regression(spark, odd_tables):
    observations = [
        (keyword, row["subreddit"], row["sentiment"])
        for row in load_current_examples(odd_tables)
        if row["subreddit"] is not None
        for keyword in set(brute_force.keywords(row["nouns"]))
    ]
    keyword_names, subreddits, y = (np.array(column) for column in zip(*observations))
    keyword_one_hot, subreddit_one_hot = (
        values[:, None] == np.unique(values) for values in (keyword_names, subreddits)
    )
    design = np.hstack([keyword_one_hot, subreddit_one_hot]).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    expected = [
        (str(keyword), int(mask.sum()), float(y[mask].mean()), float(y.mean() + effect))
        for keyword, mask, effect in zip(
            np.unique(keyword_names), keyword_one_hot.T, effects
        )
    ]
    assert_rows_equal(
        modelling.subreddit_adjusted_keyword_sentiment(spark, odd_tables),
        expected,
        tolerance=0.0003,
    )


def test_tagger_returns_one_row_per_comment(spark, odd_tables):
    bodies = {
        row["seq"]: row["body"]
        for row in brute_force.read_rows(odd_tables, "raw_comments")
    }
    clean = brute_force.TextRules(odd_tables).clean
    tagged_rows = modelling.extract_nouns_in_context(spark, odd_tables).collect()
    assert sorted(row.seq for row in tagged_rows) == sorted(bodies)
    for seq, nouns, count in tagged_rows:
        assert (nouns is None) == (count is None) == (bodies[seq] is None)
        if nouns:
            assert count == len(nouns.split(", ")) and all(
                noun in clean(bodies[seq]) for noun in nouns.split(", ")
            )
