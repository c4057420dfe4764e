"""Normalisation of informal comment text, as a pipeline of stages that can also run individually."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions import entities, text
from keymood.functions.sql_text import Lookup, bind
from keymood.operators.keyed import evaluate_once
from keymood.operators.word_lists import WordLists, WordTable


@dataclass(frozen=True)
class _TextStage:
    """A stage that transforms the whole string."""

    rule: Callable[[str], str]

    def sql(self, expr: str) -> str:
        return self.rule(expr)

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, F.expr(self.rule(f"`{column}`")))


@dataclass(frozen=True)
class _WordStage:
    """A stage that tokenizes the text and looks up each token in one column of a word table."""

    split: Callable[[str], str]
    rule: Callable[[str, Lookup], str]
    table: WordTable
    looked_up: str

    def sql(self, expr: str) -> str:
        return self.rule(self.split(expr), self.table.inline(self.looked_up))

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        return self.table.derive(
            df, column, self.split(f"`{column}`"), self.rule, self.looked_up
        )


def _contraction_stage(lists: WordLists) -> _WordStage:
    return _WordStage(
        text.words_and_gaps, text.expand_contractions, lists.contractions, "replacement"
    )


def _emoji_stage(lists: WordLists) -> _TextStage:
    return _TextStage(
        lambda expr: text.replace_emoji(expr, lists.emoji.as_dict("replacement"))
    )


def _stopword_stage(lists: WordLists) -> _WordStage:
    def remove_stopwords(tokens: str, is_dropped: Lookup) -> str:
        return f"array_join({text.filter_stopwords(tokens, is_dropped)}, ' ')"

    return _WordStage(text.tokens, remove_stopwords, lists.lexicon, "is_dropped")


# In execution order. Callable entries are factories that build a stage from the word lists.
_STAGES = {
    "unescape_html": _TextStage(entities.unescape_html),
    "lowercase_text": _TextStage(text.lowercase),
    "expand_contractions": _contraction_stage,
    "strip_urls": _TextStage(text.strip_urls),
    "strip_tags": _TextStage(text.strip_tags),
    "emoji_to_words": _emoji_stage,
    "expand_shortcodes": _TextStage(text.expand_shortcodes),
    "strip_punctuation": _TextStage(text.strip_punctuation),
    "collapse_whitespace": _TextStage(text.collapse_whitespace),
    "remove_stopwords": _stopword_stage,
}
STAGES = tuple(_STAGES)


def clean_text(
    df: DataFrame,
    lists: WordLists | None = None,
    column: str = "body",
    out: str = "cleaned",
    stages: Collection[str] = STAGES,
) -> DataFrame:
    """Apply the selected stages to `column` and add the result as `out`. Stages always run in `STAGES` order.

    Nulls are preserved and the result may be an empty string. `lists` is required by the contraction,
    emoji and stopword stages.
    """
    cleaned = df.withColumn("_cleaning", F.col(column))
    for stage in _resolve_stages(stages, lists):
        cleaned = stage.apply(cleaned, "_cleaning")
    return (
        evaluate_once(cleaned, "_cleaning")
        .withColumn(out, F.col("_cleaning"))
        .drop("_cleaning")
    )


def clean_text_sql(expr: str, lists: WordLists) -> str:
    """Build a single SQL expression that applies all stages to `expr`."""
    for stage in _resolve_stages(STAGES, lists):
        expr = bind("so_far", expr, stage.sql("so_far"))
    return expr


def needs_word_lists(stages: Collection[str]) -> bool:
    return any(callable(_STAGES[name]) for name in stages)


def _resolve_stages(
    names: Collection[str], lists: WordLists | None
) -> list[_TextStage | _WordStage]:
    selected = set(names)
    if unknown := selected - set(STAGES):
        raise ValueError(
            f"unknown cleaning stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    if "remove_stopwords" in selected:
        # Stopword removal already joins the tokens with single spaces.
        selected.discard("collapse_whitespace")
    if lists is None and needs_word_lists(selected):
        raise ValueError(
            "the stages for contractions, emoji and stopwords need word lists"
        )
    return [
        stage(lists) if callable(stage) else stage
        for name, stage in _STAGES.items()
        if name in selected
    ]
