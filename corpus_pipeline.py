"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.llm.jobs import packed_pieces, read_corpus_table
from keymood.llm.language import identify_language, train_dictionaries
from keymood.llm.mixing import mix_sources, compute_sampling_rates
from keymood.llm.pii import mask_pii
from keymood.llm.simhash import drop_near_duplicates
from keymood.session import replace_materialized


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on the labelled rows and drop documents with no letters or no clear language."""
    classified_df = identify_language(
        _with_document_struct(docs, "text"), train_dictionaries(docs)
    )
    return classified_df.filter("NOT rejected").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample so each source's share is proportional to the square root of its size. Upsampled rows keep their id."""
    return mix_sources(
        _with_document_struct(docs, "doc_id", "source", "text"),
        compute_sampling_rates(docs),
    ).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` and training sequence position of every document chunk, including duplicates."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_private_spans),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a `document` struct, so operator output cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("document"))
