"""Jobs that estimate keyword metrics from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators import sketches
from keymood.plans.inputs import read_mentions
from keymood.session import new_scratch_path
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters (keywords with at least 0.5% of all mentions) using memory independent of vocabulary size."""
    return sketches.heavy_keywords(read_mentions(spark, tables_dir))


def approx_keyword_lookups(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of all mentions and estimate each requested keyword's counts from the sketch alone."""
    sketch = sketches.count_min_sketch(read_mentions(spark, tables_dir))
    stored = write_version(sketch, output or new_scratch_path(spark, "keyword_sketch"))
    return sketches.estimate_from_sketch(
        stored, read_table(spark, tables_dir, "lookup_requests")
    )


def approx_keyword_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and subreddits that mention each keyword."""
    return sketches.keyword_reach(read_mentions(spark, tables_dir))


def approx_vocabulary_growth(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate vocabulary growth, which determines counter state size."""
    daily = sketches.daily_vocabulary_sketches(read_mentions(spark, tables_dir))
    return sketches.vocabulary_growth(
        write_version(daily, output or new_scratch_path(spark, "daily_vocabulary"))
    )


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per keyword, to distinguish polarising keywords from neutral ones."""
    return sketches.sentiment_quantiles(read_mentions(spark, tables_dir))
