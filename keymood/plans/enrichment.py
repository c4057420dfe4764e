"""Jobs that transform the raw log into processed records and maintain the processed table."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators import enrichment
from keymood.operators.encoding import comment_messages
from keymood.operators.keyed import latest_per_key
from keymood.schemas import PROCESSED_FIELDS
from keymood.session import new_scratch_path, prepare_for_json, ensure_min_partitions
from keymood.sources.incremental import ProcessedTable
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table, read_word_lists
from keymood.sources.topics import FileTopic
from keymood.streaming.enrich import read_processed_table, run_enrichment
from keymood.streaming.runner import Run, replay


def enrich_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter out deleted comments and add cleaned text, sentiment labels and nouns."""
    comments = ensure_min_partitions(read_table(spark, tables_dir, "raw_comments"))
    return enrichment.enrich_comments(comments, read_word_lists(spark, tables_dir))


def enrichment_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw messages per day by outcome: dropped, empty after cleaning, without keywords, or counted."""
    comments = ensure_min_partitions(read_table(spark, tables_dir, "raw_comments"))
    return enrichment.enrichment_funnel(comments, read_word_lists(spark, tables_dir))


def stream_enrich(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw log through the enrichment stream and return the latest processed record per comment."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "enrichment")
    raw_topic = FileTopic(spark, f"{output}/raw")
    processed_topic = FileTopic(spark, f"{output}/processed")
    word_lists = read_word_lists(spark, tables_dir)
    run = Run(f"{output}/checkpoint")
    raw_log = read_table(spark, tables_dir, "raw_comments")
    replay(
        raw_log,
        comment_messages,
        raw_topic,
        lambda: run_enrichment(raw_topic, processed_topic, word_lists, run),
    )
    return read_processed_table(processed_topic).select(
        "id", "seq", *PROCESSED_FIELDS[1:]
    )


def compact_processed_log(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the processed log, writing the latest record and version count for each comment."""
    processed_log = read_table(spark, tables_dir, "processed_comments")
    compacted = latest_per_key(processed_log, ["id"], ["seq"], count_as="versions")
    return write_version(compacted, output or new_scratch_path(spark, "compacted_log"))


def merge_enriched_comments(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the raw log and upsert it into the processed table, seeding a new table from the processed log."""
    table = ProcessedTable(spark, output or new_scratch_path(spark, "processed_table"))
    if table.is_new():
        table.merge(read_table(spark, tables_dir, "processed_comments"))
    table.merge(enrich_comments(spark, tables_dir))
    return table.read()
