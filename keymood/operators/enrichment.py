"""Enrich raw comments with cleaned text, a weak sentiment label and keywords."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions import labels, nouns, text
from keymood.functions.measures import NEUTRAL
from keymood.functions.sql_text import bind
from keymood.functions.times import utc_day
from keymood.operators.cleaning import clean_text, clean_text_sql
from keymood.operators.keyed import evaluate_once
from keymood.operators.word_lists import WordLists

# The forum's placeholder bodies for comments deleted by their author or removed by a moderator.
DELETED, REMOVED = "[deleted]", "[removed]"

KEYWORD_SEPARATOR = ", "

# Keyword extraction strategy: a named rule, or a function that adds the `nouns` array (e.g. a trained tagger).
Keywords = Literal["nouns", "long_tokens"] | Callable[[DataFrame], DataFrame]

FUNNEL_CLASSES = ("null_body", "deleted", "removed", "emptied", "no_nouns", "counted")


def drop_deleted(comments: DataFrame) -> DataFrame:
    """Drop comments whose body is null or exactly a deletion marker."""
    return comments.filter(_has_body())


def label_sentiment(
    df: DataFrame,
    lists: WordLists,
    column: str = "cleaned",
    out: str = "sentiment",
    rules: Literal["basic", "full"] = "full",
) -> DataFrame:
    """Add a label from 0 (negative) to 1 (positive); text without opinion words gets 0.5."""
    text_col = f"`{column}`"
    if rules == "basic":
        return lists.lexicon.derive(
            df, out, text.split_words(text_col), labels.basic_label, "polarity_milli"
        )
    if rules == "full":
        tokens = text.split_words_and_punctuation(text_col)
        return lists.lexicon.derive(
            df, out, tokens, labels.full_label, "polarity_milli", "intensity_pct"
        )
    raise ValueError(f"rules must be 'basic' or 'full', not {rules!r}")


def extract_nouns(
    df: DataFrame, lists: WordLists, column: str = "cleaned", out: str = "nouns"
) -> DataFrame:
    """Add an array of the text's nouns, using the part-of-speech dictionary and falling back to suffix rules."""
    return lists.lexicon.derive(
        df, out, text.split_words_and_punctuation(f"`{column}`"), nouns.nouns, "is_noun"
    )


def extract_long_tokens(
    df: DataFrame, column: str = "cleaned", out: str = "nouns", min_length: int = 3
) -> DataFrame:
    """Add a keyword array of tokens with at least `min_length` characters. No word list is required."""
    return df.withColumn(
        out, F.expr(nouns.long_tokens(text.tokens(f"`{column}`"), min_length))
    )


def join_keywords(
    df: DataFrame, column: str = "nouns", count_as: str | None = None
) -> DataFrame:
    """Join a keyword array into the comma-separated string used in processed records, optionally adding its size."""
    count_cols = {count_as: F.array_size(column)} if count_as else {}
    return df.withColumns(
        {column: F.array_join(column, KEYWORD_SEPARATOR), **count_cols}
    )


def enrich_comments(
    comments: DataFrame,
    lists: WordLists,
    rules: Literal["basic", "full"] = "full",
    keywords: Keywords = "nouns",
) -> DataFrame:
    """Drop deleted comments and replace `body` with `cleaned`, `sentiment` and `nouns`."""
    return _enrich(drop_deleted(comments), lists, rules, keywords).drop("body")


def enrichment_funnel(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Count, per day, the messages that drop out at each enrichment step and those that reach keyword counting."""
    body = F.col("body")
    drop_reason = (
        F.when(body.isNull(), "null_body")
        .when(body == DELETED, "deleted")
        .when(body == REMOVED, "removed")
    )
    enriched = _enrich(
        comments.withColumns(
            {"dropped_as": drop_reason, "body": F.when(_has_body(), body)}
        ),
        lists,
    )
    status = (
        F.when(F.col("cleaned") == "", "emptied")
        .when(F.col("nouns") == "", "no_nouns")
        .otherwise("counted")
    )
    outcome = F.coalesce("dropped_as", status)
    counts_by_id = enriched.groupBy(utc_day("created_utc").alias("day"), "id").agg(
        F.count("*").alias("messages"),
        *(F.count_if(outcome == name).alias(name) for name in FUNNEL_CLASSES),
        F.count_if((outcome == "counted") & (F.col("sentiment") == NEUTRAL)).alias(
            "neutral"
        ),
    )
    return counts_by_id.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("distinct_ids"),
        *(F.sum(name).alias(name) for name in (*FUNNEL_CLASSES, "neutral")),
    )


def register_sql_functions(spark: SparkSession, lists: WordLists) -> None:
    """Register `clean_text`, `score_sentiment` and `extract_nouns` as temporary functions in this session.

    They are SQL functions built from the same rules as the DataFrame operators, so they run in the JVM.
    The last two expect cleaned text.
    """
    lookup = lists.lexicon.inline
    tokens = text.split_words_and_punctuation("content")
    label = labels.full_label(
        "tokens", lookup("polarity_milli"), lookup("intensity_pct")
    )
    definitions = {
        "clean_text": ("STRING", clean_text_sql("content", lists)),
        "score_sentiment": ("DOUBLE", bind("tokens", tokens, label)),
        "extract_nouns": (
            "STRING",
            f"array_join({nouns.nouns(tokens, lookup('is_noun'))}, '{KEYWORD_SEPARATOR}')",
        ),
    }
    for name, (return_type, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(content STRING) RETURNS {return_type} RETURN {body}"
        )


def _has_body() -> Column:
    return ~F.col("body").isin(DELETED, REMOVED)


def _enrich(
    comments: DataFrame,
    lists: WordLists,
    rules: str = "full",
    keywords: Keywords = "nouns",
) -> DataFrame:
    extract = {
        "nouns": lambda df: extract_nouns(df, lists),
        "long_tokens": extract_long_tokens,
    }.get(keywords, keywords)
    if not callable(extract):
        raise ValueError(
            f"keywords must be 'nouns', 'long_tokens' or a function, not {keywords!r}"
        )
    labelled = label_sentiment(clean_text(comments, lists), lists, rules=rules)
    return evaluate_once(join_keywords(extract(labelled)), "sentiment", "nouns")
