"""A context-aware noun tagger trained on texts annotated with part-of-speech (POS) tags.

The model is a logistic regression over hashed features of each word and its neighbours: word identity, suffixes and
dictionary POS tag. The dictionary tag is only one feature, so `book` can be a noun in one context but not in another.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions import nouns, text
from keymood.functions.sql_text import Lookup, bind
from keymood.models.linear import NUM_FEATURES
from keymood.models.linear_training import Learner, learn, shard_examples
from keymood.models.versions import Arrays, Version, load_weights
from keymood.operators.keyed import evaluate_once
from keymood.operators.word_lists import WordLists
from keymood.session import cached

_NUM_EPOCHS = 3

# Each tuple lists the SQL expressions hashed into one feature of `word`, the token at index `i` of `words` and `kinds`.
_FEATURE_TEMPLATES = (
    ("word",),
    ("kinds[i]",),
    ("right(word, 1)",),
    ("right(word, 3)",),
    ("right(word, 4)",),
    ("get(words, i - 1)",),
    ("get(words, i + 1)",),
    ("get(kinds, i - 1)",),
    ("get(kinds, i + 1)",),
    ("get(kinds, i - 1)", "kinds[i]"),
    ("kinds[i]", "get(kinds, i + 1)"),
    ("get(kinds, i - 1)", "word"),
    ("word", "get(kinds, i + 1)"),
    ("get(kinds, i - 2)", "get(kinds, i - 1)"),
    ("get(kinds, i - 1)", "get(kinds, i + 1)"),
    ("get(kinds, i + 1)", "get(kinds, i + 2)"),
)


def train_tagger(tagged_texts: DataFrame, word_lists: WordLists) -> Version:
    """Train on rows with a unique `text_id` and `tokens` (`word`, `tag`). Untagged words only provide context."""
    df = _with_token_features(
        shard_examples(tagged_texts.select("text_id", "tokens"), "text_id"),
        "tokens.word",
        word_lists,
    )
    examples = df.selectExpr(
        "inline(zip_with(tokens, _cues, (token, features) -> struct(token.tag, features)))"
    )
    labelled = examples.dropna(subset="tag").selectExpr(
        "features", "double(startswith(tag, 'NN')) AS label"
    )
    with cached(labelled) as shards:
        return learn([Learner()], shards, passes=_NUM_EPOCHS)[0].as_version()


class NounTagger:
    """A trained tagger for batch and streaming DataFrames. `word_lists` should match those used in training."""

    def __init__(self, weights: Arrays, word_lists: WordLists):
        self._intercept = float(weights["intercept"])
        self._lists = word_lists
        self._coefficients = SparkSession.active().sparkContext.broadcast(
            weights["coefficients"]
        )

    @classmethod
    def load(cls, versions: DataFrame, word_lists: WordLists) -> "NounTagger":
        """Load the tagger from the linear weights saved in a `ModelStore`."""
        return cls(load_weights(versions), word_lists)

    def tag(self, df: DataFrame, words: str, output_col: str) -> DataFrame:
        """Add `output_col`, a boolean array marking which elements of the SQL array `words` are nouns in context."""
        coefficients = self._coefficients
        intercept = self._intercept

        @F.arrow_udf("ARRAY<BOOLEAN>")
        def is_noun_udf(features: pa.Array) -> pa.Array:
            weights = coefficients.value[
                features.flatten().flatten().to_numpy()
            ].reshape(-1, len(_FEATURE_TEMPLATES))
            ends = np.cumsum(pc.list_value_length(features).fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(
                np.append(0, ends),
                weights.sum(axis=1) / len(_FEATURE_TEMPLATES) ** 0.5 + intercept > 0,
            )

        return (
            _with_token_features(df, words, self._lists)
            .withColumn(output_col, is_noun_udf("_cues"))
            .drop("_cues")
        )

    def extract_nouns(
        self, df: DataFrame, input_col: str = "cleaned", output_col: str = "nouns"
    ) -> DataFrame:
        """Add an array of the nouns in a cleaned text, preserving order and duplicates. Null text yields null."""
        tagged = self.tag(
            df.withColumn(
                "_words", F.expr(text.split_words_and_punctuation(f"`{input_col}`"))
            ),
            "_words",
            "_are_nouns",
        )
        return tagged.withColumn(
            output_col, F.expr("filter(_words, (word, i) -> _are_nouns[i])")
        ).drop("_words", "_are_nouns")


def _with_token_features(df: DataFrame, words: str, word_lists: WordLists) -> DataFrame:
    """Add `_cues`, each word's feature hashes. `kinds` holds each word's dictionary POS tag, or else its suffix."""

    def build_features(tokens: str, lookup_pos_tag: Lookup) -> str:
        symbol_class = "translate(left(word, 1), '123456789', '000000000')"
        fallback_class = (
            f"IF({nouns.has_letter('word')}, '-' || right(word, 2), {symbol_class})"
        )
        word_classes = f"transform(words, word -> coalesce({lookup_pos_tag('word')}, {fallback_class}))"
        hash_inputs = (
            ", ".join(f"coalesce({expr}, '')" for expr in template)
            for template in _FEATURE_TEMPLATES
        )
        hashes = ", ".join(
            f"pmod(hash({index}, {args}), {NUM_FEATURES})"
            for index, args in enumerate(hash_inputs)
        )
        return bind(
            "words",
            tokens,
            bind(
                "kinds", word_classes, f"transform(words, (word, i) -> array({hashes}))"
            ),
        )

    return evaluate_once(
        word_lists.word_classes.derive(df, "_cues", words, build_features, "pos_tag"),
        "_cues",
    )
