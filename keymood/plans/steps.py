"""Individual pipeline steps, each run in isolation over a full table so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions.times import as_timestamp
from keymood.operators import (
    decoding,
    encoding,
    enrichment,
    event_time,
    mentions,
    predictions,
)
from keymood.plans.ingest import decode_comment_lines
from keymood.plans.inputs import (
    create_backlog_topic,
    publish_dumps,
    read_mentions,
    read_snapshots,
    restore_dumps,
    read_cleaned_bodies,
)
from keymood.schemas import TABLES
from keymood.session import new_scratch_path, prepare_for_json
from keymood.sources import dumps
from keymood.sources.stored import BatchTable
from keymood.sources.tables import read_table, read_word_lists
from keymood.sources.topics import FileTopic
from keymood.streaming.enrich import read_processed_table
from keymood.streaming.runner import Run


def read_ndjson(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Read typed comments directly from the dump files, skipping malformed lines."""
    prepare_for_json(spark)
    dumps_dir = restore_dumps(
        spark, tables_dir, output or new_scratch_path(spark, "dumps")
    )
    return dumps.read_ndjson(spark, dumps_dir, strict=False)


def cast_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid dump line's event time as integer epoch seconds and as a timestamp."""
    valid_lines = decode_comment_lines(spark, tables_dir).filter(decoding.is_accepted())
    return valid_lines.select(
        "line_id", "created_utc", as_timestamp("created_utc").alias("created_at")
    )


def publish_comments(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw log as JSON messages keyed by id, and return each message's key and decoded value."""
    prepare_for_json(spark)
    topic = FileTopic(spark, output or new_scratch_path(spark, "raw_topic"))
    topic.publish(encoding.comment_messages(_raw(spark, tables_dir)), 0)
    return decoding.decode_raw_messages(topic.read(), "key").withColumnRenamed(
        "key", "message_key"
    )


def read_topic(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Subscribe to the processed topic from its earliest message, and archive it in bounded micro-batches."""
    output = output or new_scratch_path(spark, "topic_archive")
    archive = BatchTable(spark, f"{output}/archive", TABLES["processed_comments"])
    stream = decoding.decode_processed_messages(
        create_backlog_topic(spark, tables_dir, output).follow()
    )
    Run(f"{output}/checkpoint").for_each_batch(
        stream, archive.append, archive
    ).awaitTermination()
    return archive.read()


def decode_records(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Decode messages published from the dumps, which have extra and loosely typed fields, into the raw schema."""
    raw_topic = publish_dumps(
        spark, tables_dir, output or new_scratch_path(spark, "raw_records")
    )
    return decoding.decode_raw_messages(raw_topic.read()).drop("seq")


def upsert_processed(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the processed log as upserts, and read the topic back as a table with last-write-wins semantics."""
    topic = FileTopic(spark, output or new_scratch_path(spark, "processed_topic"))
    topic.publish(encoding.processed_messages(_processed(spark, tables_dir)), 0)
    return read_processed_table(topic)


def publish_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a snapshot topic with one message of all-time counts per keyword, and read the messages back."""
    topic = FileTopic(spark, output or new_scratch_path(spark, "snapshot_topic"))
    last_mention = F.max(F.struct("seq", "pos", "created_utc"))
    totals = mentions.with_percent_positive(
        mentions.tally(read_mentions(spark, tables_dir), "keyword", last=last_mention)
    )
    topic.publish(encoding.snapshot_messages(totals.select("*", "last.*"), "event"), 0)
    return decoding.decode_published_snapshots(topic.read())


def order_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each raw message its position in event-time order."""
    return event_time.order_by_event_time(
        _raw(spark, tables_dir).select("seq", "id", "created_utc"), "event_position"
    )


def drop_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter out raw comments whose body is null, deleted or removed."""
    return enrichment.drop_deleted(_raw(spark, tables_dir))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each comment body using full Unicode case mapping."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "lowercase_text")


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lowercase URLs from each comment body."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "strip_urls")


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove markup tags from each comment body."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "strip_tags")


def expand_shortcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the shortcodes in each comment body into words."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "expand_shortcodes")


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ASCII punctuation, except `! ? / #`, with spaces in each comment body."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "strip_punctuation")


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim each comment body and collapse runs of whitespace to single spaces."""
    return read_cleaned_bodies(spark, tables_dir, "rewritten", "collapse_whitespace")


def join_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild each processed comment's keyword list from its stored text with the current tag dictionary."""
    nouns = enrichment.extract_nouns(
        _processed(spark, tables_dir), read_word_lists(spark, tables_dir)
    )
    return enrichment.join_keywords(nouns).select("seq", "nouns")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the processed comments that are eligible for model training."""
    return mentions.filter_training_rows(_processed(spark, tables_dir)).select(
        "seq", "cleaned", "sentiment"
    )


def scorable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the processed comments that are eligible for model scoring."""
    return mentions.filter_scorable_rows(_processed(spark, tables_dir)).select(
        "seq", "cleaned", "nouns"
    )


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each processed comment's keyword list into rows, including unlabelled comments."""
    return mentions.explode_keywords(
        _processed(spark, tables_dir).select("seq", "nouns")
    )


def classify_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each stored label using both the counters' inclusive threshold and the dashboard's strict one."""
    strict = mentions.classify_sentiment(
        _processed(spark, tables_dir).select("seq", "sentiment"), inclusive=False
    )
    return mentions.classify_sentiment(
        strict.withColumnRenamed("is_positive", "is_above_neutral")
    )


def sentiment_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the negative count and positive percentage for each valid snapshot."""
    return mentions.with_sentiment_ratio(
        read_snapshots(spark, tables_dir).select("seq", "keyword", "positive", "total")
    )


def recent_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 most recent predictions."""
    return predictions.recent_predictions(
        read_table(spark, tables_dir, "prediction_log")
    )


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_comments")


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_comments")
