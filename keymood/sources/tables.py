"""Readers for the input tables, each stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators.word_lists import WordLists
from keymood.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_word_lists(spark: SparkSession, tables_dir: str) -> WordLists:
    """Read the word lists used for cleaning, labelling and noun extraction."""
    return WordLists(
        read_table(spark, tables_dir, "word_lexicon"),
        read_table(spark, tables_dir, "text_rewrites"),
    )
