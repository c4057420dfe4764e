"""An interpretable lexicon learned from the labels: one logistic-regression weight per word.

MLlib's solver scales every feature to unit variance, which makes the penalized problem so ill-conditioned for
rare words that the number of passes grows with the data (about 100 at 28,000 comments and 300 at 570,000).
Preconditioning with the Hessian diagonal takes about 25 passes at either size, so this module has its own solver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions import text
from keymood.models.linear import sparse_entries
from keymood.models.network import logistic
from keymood.session import materialize

INTERCEPT = ""

_WEIGHT_TOLERANCE = 0.0002
_LBFGS_HISTORY_SIZE = 30


def fit_word_weights(
    examples: DataFrame,
    min_examples: int = 5,
    penalty: float = 0.0005,
    max_words: int = 10_000_000,
) -> DataFrame:
    """Minimise mean cross-entropy against `label` plus `penalty` times the squared word weights.

    Returns each `word` of `cleaned` that occurs in at least `min_examples` rows, its row count, and `odds_factor`,
    by which the word multiplies the odds of being positive. The intercept is the word ''. All weights are
    fitted jointly. Every task holds the full weight vector, so more than `max_words` words raise `ValueError`.
    """
    words = F.array_append(
        F.array_distinct(F.expr(text.split_words("cleaned"))), INTERCEPT
    )
    docs = materialize(examples.select("label", words.alias("words")))
    counts = (
        docs.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("examples"))
    )
    vocabulary = materialize(
        counts.filter(
            (F.col("examples") >= min_examples) | (F.col("word") == INTERCEPT)
        )
    )
    word_count = vocabulary.count() - 1
    l2 = 2 * penalty
    if word_count > max_words:
        raise ValueError(
            f"{word_count} words are more than {max_words}; raise max_words or min_examples"
        )

    if word_count > 0:
        fitted = _fit_common_words(docs, word_count + 1, l2)
    else:
        fitted = docs.selectExpr(
            f"'{INTERCEPT}' AS word",
            "ln(try_divide(avg(label), 1 - avg(label))) AS weight",
        )
    weights = vocabulary.join(fitted, "word", "left").fillna({"weight": 0.0})
    return weights.select("word", "examples", F.exp("weight").alias("odds_factor"))


def _fit_common_words(docs: DataFrame, vocab_size: int, l2: float) -> DataFrame:
    """Return `word` and fitted `weight` for the `vocab_size` most frequent words, including the intercept."""
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=vocab_size
    ).fit(docs)
    indices = F.unwrap_udt("features")["indices"].alias("features")
    vectors = materialize(vectorizer.transform(docs).select(indices, "label"))
    words = vectorizer.vocabulary
    num_docs = docs.count()
    ridge = np.array([0.0 if word == INTERCEPT else l2 for word in words])

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient, hessian_diag = _sum_derivatives(vectors, weights) / num_docs
        return gradient + ridge * weights, hessian_diag + l2

    # The L2 penalty alone keeps every weight within |gradient| / l2 of the optimum; the data tightens this further.
    weights = _minimize_lbfgs(
        compute_derivatives,
        np.zeros(len(words)),
        gradient_limit=10 * _WEIGHT_TOLERANCE * l2,
    )
    return docs.sparkSession.createDataFrame(
        pa.table({"word": words, "weight": weights})
    )


def _sum_derivatives(vectors: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient and Hessian diagonal of the total loss in one pass over the examples."""
    broadcast_weights = vectors.sparkSession.sparkContext.broadcast(weights)
    num_features = len(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, hessian_diag = np.zeros((2, num_features))
        for batch in batches:
            rows, features, _ = sparse_entries(batch["features"])
            p = logistic(
                np.bincount(rows, broadcast_weights.value[features], batch.num_rows)
            )
            np.add.at(gradient, features, (p - batch["label"].to_numpy())[rows])
            np.add.at(hessian_diag, features, (p * (1 - p))[rows])
        nonzero = np.flatnonzero(np.logical_or(gradient, hessian_diag))
        yield pa.record_batch(
            {
                "feature": nonzero,
                "slope": gradient[nonzero],
                "curvature": hessian_diag[nonzero],
            }
        )

    partial_sums = vectors.mapInArrow(
        sum_partition, "feature BIGINT, slope DOUBLE, curvature DOUBLE"
    )
    features, *sums = (
        partial_sums.groupBy("feature").sum("slope", "curvature").toArrow().columns
    )
    broadcast_weights.destroy()
    derivatives = np.zeros((2, num_features))
    derivatives[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return derivatives


def _minimize_lbfgs(
    compute_derivatives: Callable, weights: np.ndarray, gradient_limit: float
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, preconditioning each step with the Hessian diagonal."""
    gradient, hessian_diag = compute_derivatives(weights)
    history, scale = [], 0.25
    while np.linalg.norm(gradient) > gradient_limit:
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        step = scale * step / hessian_diag
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s
        next_gradient, hessian_diag = compute_derivatives(weights + step)
        # Backtrack on overshoot: the directional derivative has turned positive and exceeds 90% of its initial size.
        while next_gradient @ step > -0.9 * gradient @ step:
            step = step * (gradient @ step) / ((gradient - next_gradient) @ step)
            next_gradient, hessian_diag = compute_derivatives(weights + step)
        y = next_gradient - gradient
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, y)]
        weights = weights + step
        gradient = next_gradient
        scale = step @ y / (y @ (y / hessian_diag))
    return weights
