"""Keyword reports over the processed log: trends, rankings, subreddit breakdowns and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators import communities, rankings, trends
from keymood.operators.associations import KeywordBaskets
from keymood.operators.mentions import comment_keywords, get_latest_keyword_sets
from keymood.plans.inputs import read_mentions
from keymood.sources.tables import read_table


def keyword_hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each keyword's sentiment by hour and over a trailing 24-hour window."""
    return trends.hourly_trend(read_mentions(spark, tables_dir))


def trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 fastest-growing keywords per day, with their sentiment counts."""
    return trends.trending_keywords(
        comment_keywords(_processed(spark, tables_dir), "created_utc")
    )


def keyword_sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test each keyword for a significant day-over-day change in its positive share."""
    return trends.detect_sentiment_shifts(
        comment_keywords(_processed(spark, tables_dir), "created_utc")
    )


def best_and_worst_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the 50 most positive and 50 most negative keywords by Wilson lower bound, to penalise small samples."""
    return rankings.rank_keywords_by_sentiment(
        comment_keywords(_processed(spark, tables_dir))
    )


def weighted_keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight keyword sentiment by votes and by author, so that prolific authors do not dominate."""
    processed = _processed(spark, tables_dir)
    return rankings.weighted_sentiment(
        comment_keywords(processed, "author", "score", "controversiality")
    )


def keyword_example_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most positive and three most negative comments for each keyword."""
    return rankings.example_comments(
        comment_keywords(_processed(spark, tables_dir), "score")
    )


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest sentiment words missing from the lexicon, based on the labels of the comments that contain them."""
    return rankings.find_lexicon_candidates(
        _processed(spark, tables_dir), read_table(spark, tables_dir, "word_lexicon")
    )


def subreddit_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each subreddit's ten most mentioned keywords, with subreddit-level and overall sentiment."""
    return communities.top_keywords(read_mentions(spark, tables_dir))


def subreddit_sentiment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up comment volume and sentiment by subreddit and day, by subreddit, and overall."""
    return communities.sentiment_rollup(_processed(spark, tables_dir))


def compare_keywords_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each compared keyword pair, count the subreddits where each keyword has the higher positive share."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return communities.community_preferences(requests, read_mentions(spark, tables_dir))


def related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each keyword's top ten co-occurring keywords, with the sentiment of the comments containing both."""
    return KeywordBaskets(
        get_latest_keyword_sets(_processed(spark, tables_dir))
    ).related()


def keyword_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster co-occurring keywords into topics and aggregate sentiment per topic."""
    return KeywordBaskets(
        get_latest_keyword_sets(_processed(spark, tables_dir))
    ).topics()


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_comments")
