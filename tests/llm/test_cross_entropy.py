import math
from collections import Counter
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from keymood.llm import jobs
from keymood.llm.cross_entropy import cross_entropy_difference
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table

SMOOTHING, MIN_COUNT = 3.0, 2


def reference_scores(rows, order):
    """Yield leave-one-out scores, retraining the target and background models for each row."""
    pattern = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\p{Z}\t-\r]+"
    texts = [regex.findall(pattern, (text or "").lower()) for _, text, _ in rows]
    train_sets = [[n for n, row in enumerate(rows) if row[2]], range(len(rows))]
    target_counts = Counter(token for n in train_sets[0] for token in texts[n])
    corpus_counts = Counter(token for text in texts for token in text)
    vocabulary = {token for token, count in corpus_counts.items() if count >= MIN_COUNT}
    padded = [
        ["<s>"] * order + [token if token in vocabulary else "<unk>" for token in text]
        for text in texts
    ]
    ngrams = [
        Counter(
            tuple(words[end - n : end])
            for end in range(order, len(words) + 1)
            for n in range(1, order + 1)
        )
        for words in padded
    ]

    def compute_loss(row_index, train_indices):
        counts = sum((ngrams[n] for n in train_indices if n != row_index), Counter())
        scale = target_counts.total() / sum(len(texts[n]) for n in train_indices)
        num_tokens = sum(len(texts[n]) for n in train_indices if n != row_index)
        words = padded[row_index]
        losses = []
        for end in range(order + 1, len(words) + 1):
            prob = (scale * counts[words[end - 1],] + 1) / (
                scale * num_tokens + len(vocabulary) + 1
            )
            for ngram in (tuple(words[end - n : end]) for n in range(2, order + 1)):
                prob = (scale * counts[ngram] + SMOOTHING * prob) / (
                    scale * counts[ngram[:-1]] + SMOOTHING
                )
            losses.append(-math.log(prob))
        return fmean(losses)

    for n, (doc_id, _, is_target) in enumerate(rows):
        target, background = (
            [compute_loss(n, indices) for indices in train_sets]
            if texts[n]
            else (None, None)
        )
        yield doc_id, bool(is_target), len(texts[n]), target, background, (
            target - background if texts[n] else None
        )


@pytest.mark.parametrize(
    ("order", "tokens_per_block"), [(1, 10**6), (2, 300), (3, 1500)]
)
def test_scores_match_leave_one_out_reference(spark, order, tokens_per_block):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 5 + 9 * n, "a b c d") for n in range(20)),
        "a " * 5000,
    ]
    rows = [(n, text, (True, False, None)[n % 3]) for n, text in enumerate(texts)]
    rows += [rows[15], (None, "a b c", True)]
    docs = with_clashing_columns(
        table(spark, "doc_id BIGINT, text STRING, wanted BOOLEAN", rows)
    )
    scored = cross_entropy_difference(
        docs, F.col("wanted"), order, MIN_COUNT, SMOOTHING, tokens_per_block
    )
    assert_rows_equal(scored, reference_scores(rows, order))


def test_large_corpus_vocabulary_includes_words_seen_twice(spark):
    """Each text appears twice and distinct texts share no words, so over two million words each occur twice."""
    num_texts, length = 2200, 1000
    text_expr = f"array_join(sequence(id % {num_texts} * {length} + 1, (id % {num_texts} + 1) * {length})::ARRAY<STRING>, ' ')"
    docs = spark.range(2 * num_texts).selectExpr("id AS doc_id", f"{text_expr} AS text")
    scored = cross_entropy_difference(docs, F.lit(True), smoothing=SMOOTHING)

    num_other_rows = 2 * num_texts - 1
    vocab_size = num_texts * length
    smoothed_count = 1 + SMOOTHING * 2 / (num_other_rows * length + vocab_size + 1)
    loss = fmean(
        -math.log(smoothed_count / (context + SMOOTHING))
        for context in [num_other_rows] + [1] * (length - 1)
    )
    assert_rows_equal(
        scored, [(n, True, length, loss, loss, 0.0) for n in range(2 * num_texts)]
    )


def test_texts_without_tokens_have_null_scores(spark):
    scored = cross_entropy_difference(make_documents(spark, ["", None]), F.lit(True))
    assert_rows_equal(scored, [(n, True, 0, None, None, None) for n in range(2)])


def test_handles_empty_target_and_empty_input(spark):
    scored = cross_entropy_difference(
        make_documents(spark, ["some words", None]), F.lit(False)
    )
    assert_rows_equal(scored.select("doc_id", "score"), [(0, 0.0), (1, None)])
    assert_rows_equal(
        cross_entropy_difference(make_documents(spark, []), F.lit(True)), []
    )


def test_good_documents_score_lower_than_junk(spark, medium_tables):
    scores = dict(
        jobs.cross_entropy_scores(spark, medium_tables)
        .select("doc_id", "score")
        .collect()
    )
    labels = read_rows(medium_tables, "labels")
    junk, good = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert len(scores) == len(read_rows(medium_tables, "documents"))
    assert (
        fmean(good_score < junk_score for good_score in good for junk_score in junk)
        > 0.8
    )


def test_common_words_missing_from_target_score_worse_than_rare_clean_words(spark):
    # The junk tokens and insults are synthetic test data.
    suffixes = {
        "target": "new{0}a new{0}b",
        "clean": "rare{0}a rare{0}b",
        "junk": "$$$ %%%",
        "toxic": "idiot moron",
    }
    texts = [
        (kind, f"{random_text(n, 30, 'a b')} {suffix.format(n)}")
        for kind, suffix in suffixes.items()
        for n in range(20)
    ]
    docs = table(
        spark,
        "doc_id BIGINT, kind STRING, text STRING",
        [(n, *text) for n, text in enumerate(texts)],
    )
    scores = [
        row.score
        for row in cross_entropy_difference(docs, F.col("kind") == "target")
        .sort("doc_id")
        .collect()
    ]
    for clean, junk, toxic in zip(
        scores[20:40], scores[40:60], scores[60:], strict=True
    ):
        assert min(junk, toxic) > clean + 0.05


def test_rejects_ngram_order_too_large_for_key(spark):
    with pytest.raises(ValueError, match="at most 3 words"):
        cross_entropy_difference(make_documents(spark, []), F.lit(True), order=4)
