"""A linear sentiment classifier over hashed unigrams and bigrams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions import text
from keymood.functions.sql_text import bind
from keymood.models.versions import Arrays, load_weights
from keymood.operators.keyed import evaluate_once

LINEAR_WEIGHTS_SCHEMA = "max_ngram BIGINT, intercept DOUBLE, coefficients ARRAY<DOUBLE>"

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_FEATURES = 2**18

# Clipping logits to this magnitude keeps probabilities strictly between 0 and 1 in double precision.
MAX_LOGIT = 30.0


def with_features(df: DataFrame, max_ngram: int = 2) -> DataFrame:
    """Add `features`: the distinct hashes of the unigrams in `cleaned`, and of its bigrams if `max_ngram` is 2."""
    if max_ngram not in (1, 2):
        raise ValueError(f"max_ngram must be 1 or 2, not {max_ngram}")
    hashes = [
        f"transform(words, word -> pmod(hash(word), {NUM_FEATURES}))",
        f"transform(slice(words, 2, size(words)), (word, i) -> pmod(hash(words[i], word), {NUM_FEATURES}))",
    ]
    distinct_hashes = f"array_distinct({' || '.join(hashes[:max_ngram])})"
    features = F.expr(
        bind(
            "words",
            text.split_words_and_punctuation("coalesce(cleaned, '')"),
            distinct_hashes,
        )
    )
    # Spark cannot plan a Python UDF if these nested lambdas are inlined into its argument.
    return evaluate_once(df.withColumn("features", features), "features")


def sparse_entries(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of feature lists to sparse COO format: row indices, feature indices and values.

    Each row is L2-normalised, because a label is a mean over opinion words rather than a sum.
    """
    rows = pc.list_parent_indices(features).to_numpy()
    return rows, features.flatten().to_numpy(), 1 / np.sqrt(np.bincount(rows)[rows])


class LinearClassifier:
    """Scores batch and streaming DataFrames with one version of the linear model."""

    def __init__(self, weights: Arrays):
        self._max_ngram = int(weights["max_ngram"])
        self._intercept = float(weights["intercept"])
        self._coefficients = SparkSession.active().sparkContext.broadcast(
            weights["coefficients"]
        )

    @classmethod
    def load(cls, versions: DataFrame) -> "LinearClassifier":
        """Load the best saved version, falling back to the latest and then the final one."""
        return cls(load_weights(versions))

    def release(self) -> None:
        """Destroy the broadcast weights to free executor memory. The model cannot score afterwards."""
        self._coefficients.destroy()

    def with_logit(
        self, df: DataFrame, output_col: str = "logit", precise: bool = True
    ) -> DataFrame:
        coefficients = self._coefficients
        intercept = self._intercept

        @F.arrow_udf("DOUBLE")
        def linear_logit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                rows, features, values = sparse_entries(vectors)
                dot_products = np.bincount(
                    rows, coefficients.value[features] * values, len(vectors)
                )
                yield pa.array(np.clip(dot_products + intercept, -MAX_LOGIT, MAX_LOGIT))

        featurized = with_features(df, self._max_ngram)
        return evaluate_once(
            featurized.withColumn(output_col, linear_logit_udf("features")).drop(
                "features"
            ),
            output_col,
        )
