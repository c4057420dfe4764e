"""Keyword mention extraction from processed comments, and the base aggregations used by other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.keywords import (
    canonical_form,
    distinct_keywords,
    split_keywords,
    trim_keyword,
)
from keymood.functions.measures import NEUTRAL, is_probability, percent
from keymood.functions.sql_text import bind
from keymood.operators.keyed import latest_per_key
from keymood.operators.running import with_running_sums

# Placeholder author for comments from deleted accounts.
ANONYMOUS = "[deleted]"


def has_text() -> Column:
    return F.expr("cleaned != ''")


def is_labelled() -> Column:
    return has_text() & is_probability("sentiment")


def named_author() -> Column:
    """Return the author, or null for an anonymous comment."""
    return F.when(F.col("author") != ANONYMOUS, F.col("author"))


def filter_scorable_rows(processed: DataFrame) -> DataFrame:
    """Keep rows with non-empty cleaned text for model scoring."""
    return processed.filter(has_text())


def filter_training_rows(processed: DataFrame) -> DataFrame:
    """Keep rows with non-empty cleaned text and a label in [0, 1]."""
    return processed.filter(is_labelled())


def get_latest_versions(processed: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `id` and the given columns for the latest version of each comment. Only those columns are shuffled."""
    return latest_per_key(
        processed.select("id", "seq", *columns), ["id"], ["seq"]
    ).drop("seq")


def classify_sentiment(
    df: DataFrame, column: str = "sentiment", inclusive: bool = True
) -> DataFrame:
    """Add `is_positive`. The counters treat exactly 0.5 as positive (`inclusive`); the dashboard does not."""
    return df.withColumn(
        "is_positive", F.expr(f"`{column}` {'>=' if inclusive else '>'} {NEUTRAL}")
    )


def explode_keywords(df: DataFrame, column: str = "nouns") -> DataFrame:
    """Explode a comma-separated column into one row per token, with a zero-based `pos` and lower-cased `keyword`.

    Empty tokens are dropped before trimming, so a whitespace-only token yields the keyword ''. Duplicates are kept.
    """
    exploded = df.selectExpr(
        f"* EXCEPT (`{column}`)",
        f"posexplode({split_keywords(f'`{column}`')}) AS (pos, keyword)",
    )
    return exploded.withColumn("keyword", F.expr(trim_keyword("keyword")))


def keyword_mentions(processed: DataFrame) -> DataFrame:
    """Explode labelled rows into one row per mention, with `pos`, `keyword` and `is_positive`."""
    return explode_keywords(classify_sentiment(filter_training_rows(processed))).drop(
        "cleaned"
    )


def get_latest_keyword_sets(processed: DataFrame, *columns: str) -> DataFrame:
    """Return `id`, `sentiment`, `is_positive` and distinct `keywords` for the latest version of each comment.

    Comments whose latest version has no mentions are dropped.
    """
    latest = get_latest_versions(
        processed,
        "sentiment",
        F.when(is_labelled(), F.col("nouns")).alias("nouns"),
        *columns,
    )
    classified = classify_sentiment(latest.filter(F.col("nouns").rlike("[^,]")))
    return classified.withColumn("keywords", F.expr(distinct_keywords("nouns"))).drop(
        "nouns"
    )


def comment_keywords(processed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per latest comment version and keyword, deduplicating redeliveries and repeated keywords."""
    keyword_sets = get_latest_keyword_sets(processed, *columns)
    # The arrays are never empty; explode_outer only stops Spark from recomputing each one for an emptiness check.
    return keyword_sets.withColumn("keyword", F.explode_outer("keywords")).drop(
        "keywords"
    )


def tally(mentions: DataFrame, *keys: str | Column, **extra_aggs: Column) -> DataFrame:
    """Count `positive` and `total` rows per key, followed by any extra aggregates."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return mentions.groupBy(*keys).agg(
        F.expr("count_if(is_positive) AS positive"),
        F.expr("count(*) AS total"),
        *aliased_aggs,
    )


def sum_counts(counts: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Sum partial `positive` and `total` counts per key, followed by any extra aggregates."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return counts.groupBy(*keys).agg(
        F.expr("sum(positive) AS positive"),
        F.expr("sum(total) AS total"),
        *aliased_aggs,
    )


def with_percent_positive(counts: DataFrame) -> DataFrame:
    return counts.withColumn("percent_positive", percent("positive", "total"))


def with_sentiment_ratio(counts: DataFrame) -> DataFrame:
    """Add `negative` and `percent_positive`, derived from the `positive` and `total` counts."""
    return with_percent_positive(
        counts.withColumn("negative", F.try_subtract("total", "positive"))
    )


def keyword_sentiment(mentions: DataFrame) -> DataFrame:
    """Return all-time positive and total mention counts per keyword, with the positive percentage."""
    return with_percent_positive(tally(mentions, "keyword"))


def running_keyword_sentiment(
    mentions: DataFrame,
    initial_counts: DataFrame | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Add running `positive`, `total` and `percent_positive` per keyword to each mention, in (seq, pos) order.

    `initial_counts` holds the starting counts per keyword. If `log`, the source table of the mentions, is
    given, range boundaries are sampled from its `seq` column alone, so the mentions are computed only once.
    """
    df, value_exprs = mentions, {"positive": "bigint(is_positive)", "total": "1L"}
    if initial_counts is not None:
        # These rows have a null seq, so they sort before every mention.
        df = mentions.unionByName(
            initial_counts.select("keyword", *value_exprs), allowMissingColumns=True
        )
        value_exprs = {
            name: f"coalesce({name}, {increment})"
            for name, increment in value_exprs.items()
        }
    running_counts = with_running_sums(
        df, "keyword", ["seq", "pos"], value_exprs, mentions if log is None else log
    )
    return with_percent_positive(
        running_counts
        if initial_counts is None
        else running_counts.dropna(subset="seq")
    )


def canonical_keyword_totals(processed: DataFrame) -> DataFrame:
    """Count distinct comments and merged spellings per canonical keyword, using each comment's latest version."""
    forms_sql = f"sort_array(transform(keywords, keyword -> struct({canonical_form('keyword')} AS canonical, keyword)))"
    # Flag the first spelling of each canonical form so that a comment is counted only once per form.
    flagged_sql = "struct(form.canonical, form.keyword, NOT form.canonical <=> get(forms, i - 1).canonical AS is_first)"
    spellings_sql = f"inline_outer({bind('forms', forms_sql, f'transform(forms, (form, i) -> {flagged_sql})')})"
    spellings = (
        get_latest_keyword_sets(processed)
        .selectExpr("is_positive", spellings_sql)
        .filter("canonical != ''")
    )
    per_spelling = spellings.groupBy("canonical", "keyword").agg(
        F.expr("count_if(is_first AND is_positive) AS positive"),
        F.expr("count_if(is_first) AS total"),
    )
    totals = with_percent_positive(
        sum_counts(per_spelling, "canonical", spellings=F.count("*"))
    )
    return totals.select(
        "canonical", "positive", "total", "percent_positive", "spellings"
    )
