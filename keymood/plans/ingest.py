"""Jobs that ingest comment dumps and profile the raw log."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.operators import decoding, event_time
from keymood.operators.salting import salted_join
from keymood.plans.inputs import publish_dumps, restore_dumps
from keymood.schemas import COMMENT_FIELDS
from keymood.session import (
    materialize,
    new_scratch_path,
    prepare_for_json,
    ensure_min_partitions,
)
from keymood.sources.dumps import read_dump_lines
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table
from keymood.streaming.ingest import DumpLoader
from keymood.streaming.runner import REPLAY_BATCHES, Run


def decode_comment_lines(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each dump line into typed columns or a rejection reason. If `strict`, fail on the first invalid line."""
    prepare_for_json(spark)
    lines = ensure_min_partitions(read_table(spark, tables_dir, "comment_lines"))
    return decoding.decode_comment_lines(lines, strict).select(
        "line_id", "status", *COMMENT_FIELDS
    )


def dump_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each dump file to detect schema drift before loading."""
    prepare_for_json(spark)
    return decoding.profile_dump_fields(
        ensure_min_partitions(read_table(spark, tables_dir, "comment_lines"))
    )


def ingest_comment_dump(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dumps to the raw topic in event-time order, and read the messages back.

    Messages with the same timestamp and ID share their lowest `seq` as `log_position`.
    """
    messages = publish_dumps(
        spark, tables_dir, output or new_scratch_path(spark, "ingest")
    ).read()
    comments = materialize(decoding.decode_raw_messages(messages, "key"))
    positions = comments.groupBy("created_utc", "key").agg(
        F.min("seq").alias("log_position")
    )
    return salted_join(comments, positions, ["created_utc", "key"]).select(
        "log_position", F.col("key").alias("message_key"), *COMMENT_FIELDS[1:]
    )


def stream_ingest_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the dumps from a watched directory into a comment table and return per-file ingestion statistics."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "dump_loader")
    dumps_dir = restore_dumps(spark, tables_dir, output)
    files_per_batch = math.ceil(
        len(read_dump_lines(spark, dumps_dir).inputFiles()) / REPLAY_BATCHES
    )
    loader = DumpLoader(spark, output)
    loader.start(
        dumps_dir, Run(f"{output}/checkpoint"), files_per_batch
    ).awaitTermination()
    return loader.ledger()


def comments_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count comments in the raw log per second of event time."""
    return event_time.comments_per_second(read_table(spark, tables_dir, "raw_comments"))


def backfill_time_slices(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the raw log as time-ordered hourly partitions for replay. A rerun replaces the partitions."""
    ordered = event_time.assign_time_slices(
        read_table(spark, tables_dir, "raw_comments")
    )
    slices = write_version(
        ordered,
        output or new_scratch_path(spark, "time_slices"),
        partition_by=["slice_start"],
    )
    return slices.select("seq", "id", "created_utc", "slice_start", "replay_position")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raw log messages that arrived more than a minute late, to help choose a watermark delay."""
    return event_time.find_late_arrivals(read_table(spark, tables_dir, "raw_comments"))
