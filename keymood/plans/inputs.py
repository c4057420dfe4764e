"""Shared helpers for reading and staging job inputs."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keymood.operators import cleaning
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.encoding import processed_messages
from keymood.operators.mentions import keyword_mentions
from keymood.operators.serving import decode_valid_snapshots
from keymood.session import prepare_for_json, ensure_min_partitions
from keymood.sources.dumps import write_dump_lines
from keymood.sources.tables import read_table, read_word_lists
from keymood.sources.topics import FileTopic, TopicSettings
from keymood.streaming.ingest import DumpPublisher
from keymood.streaming.runner import Run, replay

_BACKLOG_BATCHES = 5
_FILES_PER_BATCH = 16
_LEAST_BATCH_LIMIT = 32


def read_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `seq` and `body` columns of the raw comments."""
    return ensure_min_partitions(
        read_table(spark, tables_dir, "raw_comments").select("seq", "body")
    )


def read_cleaned_bodies(
    spark: SparkSession, tables_dir: str, out: str, *stages: str
) -> DataFrame:
    """Apply the given cleaning stages to each comment body and return `seq` with the result in column `out`."""
    word_lists = (
        read_word_lists(spark, tables_dir)
        if cleaning.needs_word_lists(stages)
        else None
    )
    return cleaning.clean_text(
        read_bodies(spark, tables_dir), word_lists, out=out, stages=stages
    ).select("seq", out)


def read_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per keyword mention in the processed log, including the comment's columns."""
    return keyword_mentions(read_table(spark, tables_dir, "processed_comments"))


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and decode the valid messages in the snapshot log."""
    prepare_for_json(spark)
    return decode_valid_snapshots(
        ensure_min_partitions(read_table(spark, tables_dir, "snapshot_messages"))
    )


def restore_dumps(spark: SparkSession, tables_dir: str, output: str) -> str:
    """Write the archived dump lines as NDJSON files under `output` and return their directory."""
    write_dump_lines(read_table(spark, tables_dir, "comment_lines"), f"{output}/dumps")
    return f"{output}/dumps"


def publish_dumps(spark: SparkSession, tables_dir: str, output: str) -> FileTopic:
    """Publish the archived dumps to the raw topic under `output` and return the topic."""
    prepare_for_json(spark)
    raw_topic = FileTopic(spark, f"{output}/raw")
    dumps_dir = restore_dumps(spark, tables_dir, output)
    DumpPublisher(raw_topic, output).start(
        dumps_dir, Run(f"{output}/checkpoints/ingest")
    ).awaitTermination()
    return raw_topic


def create_backlog_topic(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    settings: TopicSettings = TopicSettings(),
) -> FileTopic:
    """Create a topic under `output` preloaded with the processed log. By default, each trigger reads a fifth of it."""
    processed_log = read_table(spark, tables_dir, "processed_comments")
    batch_limit = settings.max_per_trigger or max(
        _LEAST_BATCH_LIMIT, math.ceil(processed_log.count() / _BACKLOG_BATCHES)
    )
    messages_per_file = min(
        settings.messages_per_file, max(1, batch_limit // _FILES_PER_BATCH)
    )
    backlog_settings = replace(
        settings, max_per_trigger=batch_limit, messages_per_file=messages_per_file
    )
    topic = FileTopic(spark, f"{output}/processed", backlog_settings)
    topic.publish(processed_messages(processed_log), 0)
    return topic


def replay_processed_log(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    start_query: Callable[[DataFrame, Run], StreamingQuery],
) -> None:
    """Publish the processed log in batches to a topic under `output`, running a streaming query after each batch."""
    topic = FileTopic(spark, f"{output}/processed")
    run = Run(f"{output}/checkpoint")
    stream = decode_processed_messages(topic.follow())
    processed_log = read_table(spark, tables_dir, "processed_comments")
    replay(
        processed_log,
        processed_messages,
        topic,
        lambda: start_query(stream, run).awaitTermination(),
    )
