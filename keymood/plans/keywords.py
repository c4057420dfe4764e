"""Batch jobs that count keyword mentions."""

from pyspark.sql import DataFrame, SparkSession

from keymood.batch import count_keyword_sentiment
from keymood.functions.times import DAY
from keymood.operators import mentions
from keymood.plans.inputs import read_bodies, read_mentions
from keymood.session import new_scratch_path
from keymood.sources.incremental import DailyKeywordTotals
from keymood.sources.tables import read_table, read_word_lists
from keymood.streaming.runner import split_by_range


def keyword_sentiment(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the percentage of positive mentions per keyword from raw comments and write it to a table."""
    comments = read_bodies(spark, tables_dir)
    word_lists = read_word_lists(spark, tables_dir)
    return count_keyword_sentiment(
        comments, word_lists, output or new_scratch_path(spark, "keyword_sentiment")
    )


def keyword_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every keyword mention in the processed log with its `is_positive` flag."""
    return read_mentions(spark, tables_dir).select(
        "seq", "pos", "keyword", "is_positive"
    )


def keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all-time positive and negative mentions per keyword in the processed log."""
    totals = mentions.with_sentiment_ratio(
        mentions.tally(read_mentions(spark, tables_dir), "keyword")
    )
    return totals.select("keyword", "positive", "negative", "total", "percent_positive")


def canonical_keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct comments per canonical keyword, using the latest version of each comment."""
    return mentions.canonical_keyword_totals(
        read_table(spark, tables_dir, "processed_comments")
    )


def running_keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each keyword's cumulative counts after every mention."""
    processed_log = read_table(spark, tables_dir, "processed_comments")
    running_totals = mentions.running_keyword_sentiment(
        keyword_mentions(spark, tables_dir), log=processed_log
    )
    return running_totals.select(
        "seq", "pos", "keyword", "positive", "total", "percent_positive"
    )


def merge_keyword_totals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored all-time keyword counts, a few days per batch, skipping days already merged."""
    totals = DailyKeywordTotals(
        spark, output or new_scratch_path(spark, "daily_keyword_totals")
    )
    processed_log = read_table(spark, tables_dir, "processed_comments")
    for batch in split_by_range(processed_log, "created_utc", unit=DAY):
        totals.merge(batch)
    return totals.read()
