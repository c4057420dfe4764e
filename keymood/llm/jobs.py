"""Predefined jobs that apply the corpus operators to full tables, each stored as `<name>.parquet` in one directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.llm import pii
from keymood.llm.cross_entropy import cross_entropy_difference
from keymood.llm.embedding_dedup import group_near_duplicate_vectors
from keymood.llm.frames import join_lookup_table
from keymood.llm.language import identify_language, train_dictionaries
from keymood.llm.main_text import extract_main_text
from keymood.llm.mixing import mix_sources, compute_sampling_rates
from keymood.llm.packing import pack_pieces
from keymood.llm.pieces import split_into_pieces
from keymood.llm.simhash import group_near_duplicates
from keymood.llm.token_counts import count_tokens

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2

_COUNTED_PII_KINDS = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def cross_entropy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality, non-toxic subset and the corpus."""
    target_labels = read_corpus_table(spark, tables_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    target_lookup = target_labels.selectExpr(
        "doc_id AS key", "true AS in_target"
    ).distinct()
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        join_lookup_table(docs, F.col("doc_id"), target_lookup), F.col("in_target")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(read_corpus_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return packing_manifest(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_dir
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each piece of `docs`, with a checksum instead of its token ids."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    pieces = split_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece of `docs` with its token `ids` and packed position, as input for `assemble_sequences`."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95, and mark one per group to keep."""
    return group_near_duplicate_vectors(
        read_corpus_table(spark, tables_dir, "embeddings")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the documents into a shuffled mixture, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def pii_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*_COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return count_tokens(
        docs, _tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    ).select("doc_id", "n_tokens")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
