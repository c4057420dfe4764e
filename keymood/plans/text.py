"""Jobs for comment text cleaning, sentiment labelling and keyword extraction, with one output row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions import text
from keymood.operators import cleaning, enrichment
from keymood.plans.inputs import read_bodies, read_cleaned_bodies
from keymood.session import ensure_min_partitions
from keymood.sources.tables import read_table, read_word_lists


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise each comment body for labelling, keyword extraction and model input."""
    return read_cleaned_bodies(spark, tables_dir, "cleaned", *cleaning.STAGES)


def unescape_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode one level of HTML entities in each comment body."""
    return read_cleaned_bodies(spark, tables_dir, "unescaped", "unescape_html")


def expand_contractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each comment body and expand contractions and slang, so that negations become separate tokens."""
    return read_cleaned_bodies(
        spark, tables_dir, "expanded", "lowercase_text", "expand_contractions"
    )


def strip_urls_and_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each comment body and remove URLs, then markup tags."""
    return read_cleaned_bodies(
        spark, tables_dir, "stripped", "lowercase_text", "strip_urls", "strip_tags"
    )


def emoji_to_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the emoji and shortcodes in each comment body to words."""
    return read_cleaned_bodies(
        spark, tables_dir, "worded", "emoji_to_words", "expand_shortcodes"
    )


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each comment body and remove stopwords except negations; `dropped` counts the removed tokens."""
    word_lists = read_word_lists(spark, tables_dir)
    stages = ["lowercase_text", "remove_stopwords"]
    cleaned = cleaning.clean_text(
        read_bodies(spark, tables_dir), word_lists, out="kept", stages=stages
    )
    dropped_count = F.array_size(F.expr(text.tokens("body"))) - F.array_size(
        F.expr(text.split_words("kept"))
    )
    return cleaned.select("seq", "kept", dropped_count.alias("dropped"))


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign weak sentiment labels to each comment body using both the basic and full rule sets."""
    word_lists = read_word_lists(spark, tables_dir)
    cleaned = cleaning.clean_text(read_bodies(spark, tables_dir), word_lists)
    with_basic_label = enrichment.label_sentiment(
        cleaned, word_lists, out="basic_sentiment", rules="basic"
    )
    return enrichment.label_sentiment(with_basic_label, word_lists).select(
        "seq", "basic_sentiment", "sentiment"
    )


def extract_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract nouns from each comment body as keywords, using the tag dictionary and suffix rules."""
    word_lists = read_word_lists(spark, tables_dir)
    nouns = enrichment.extract_nouns(
        cleaning.clean_text(read_bodies(spark, tables_dir), word_lists), word_lists
    )
    return enrichment.join_keywords(nouns.select("seq", "nouns"), count_as="noun_count")


def extract_long_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract tokens of three or more characters from the stored cleaned text as keywords."""
    tokens = enrichment.extract_long_tokens(
        read_table(spark, tables_dir, "processed_comments"), out="keywords"
    )
    return enrichment.join_keywords(
        tokens.select("seq", "keywords"), "keywords", count_as="keyword_count"
    )


def sql_text_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the SQL text functions and the `comments` temp view, then apply the functions to each comment body."""
    enrichment.register_sql_functions(spark, read_word_lists(spark, tables_dir))
    ensure_min_partitions(
        read_table(spark, tables_dir, "raw_comments")
    ).createOrReplaceTempView("comments")
    return spark.sql("""
        SELECT seq, cleaned, score_sentiment(cleaned) AS sentiment, extract_nouns(cleaned) AS nouns
        FROM (SELECT seq, clean_text(body) AS cleaned FROM comments)
        """)
