"""Jobs that build the serving table from the snapshot log, answer lookups and audit both."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.operators import decoding, lookups, serving
from keymood.operators.mentions import with_percent_positive
from keymood.plans.inputs import read_mentions, read_snapshots
from keymood.session import new_scratch_path, prepare_for_json, ensure_min_partitions
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table
from keymood.sources.topics import FileTopic
from keymood.streaming.runner import Run, replay, await_queries
from keymood.streaming.serving import ServingTable, SnapshotHistory

_SNAPSHOT_COLUMNS = ("seq", "keyword", "positive", "total", "snapshot_time")


def decode_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the snapshot log and return the valid messages. Rejected messages are also stored, with the reason."""
    prepare_for_json(spark)
    decoded = decoding.decode_snapshots(
        ensure_min_partitions(read_table(spark, tables_dir, "snapshot_messages"))
    )
    rejected_payload = F.when(~decoding.is_accepted(), F.col("payload")).alias(
        "payload"
    )
    with_status = decoded.select(*_SNAPSHOT_COLUMNS, "status", rejected_payload)
    stored = write_version(
        with_status, output or new_scratch_path(spark, "decoded_snapshots")
    )
    return stored.filter(decoding.is_accepted()).select(*_SNAPSHOT_COLUMNS)


def canonicalize_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the canonical form of each distinct requested keyword."""
    return serving.canonicalize_keywords(
        _read_requests(spark, tables_dir).select("keyword").dropna().distinct()
    )


def latest_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the serving table: the latest snapshot per canonical keyword, by arrival order."""
    return write_version(
        _read_latest_snapshots(spark, tables_dir),
        output or new_scratch_path(spark, "serving_table"),
    )


def fresh_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the keywords whose latest snapshot is at most an hour old as of the end of the log."""
    fresh = with_percent_positive(
        serving.filter_fresh_snapshots(
            _read_latest_snapshots(spark, tables_dir),
            _max_received_at(spark, tables_dir),
        )
    )
    return fresh.select(
        "canonical", "positive", "total", "percent_positive", "snapshot_time"
    )


def lookup_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each lookup request from the serving table as of the end of the log."""
    as_of = _max_received_at(spark, tables_dir)
    return lookups.lookup_keywords(
        _read_latest_snapshots(spark, tables_dir),
        _read_requests(spark, tables_dir),
        as_of,
    )


def compare_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the positive percentage and mention count for the keywords in each comparison."""
    as_of = _max_received_at(spark, tables_dir)
    return lookups.compare_keywords(
        _read_latest_snapshots(spark, tables_dir),
        _read_requests(spark, tables_dir),
        as_of,
    )


def lookup_trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each lookup from the mentions in a trailing window ending at request time, instead of all-time counts."""
    return lookups.lookup_trailing_window(
        read_mentions(spark, tables_dir), _read_requests(spark, tables_dir)
    )


def lookup_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each keyword's request count and hit rate: the share with a fresh result at request time."""
    return lookups.hit_rates(
        lookups.lookup_as_of(
            read_snapshots(spark, tables_dir), _read_requests(spark, tables_dir)
        )
    )


def keyword_spelling_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find spellings that overwrite each other in the serving table, and how many mentions that hides."""
    return serving.find_spelling_collisions(read_snapshots(spark, tables_dir))


def snapshot_counter_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the snapshot log for counts that decreased because of a scorer restart or a late message."""
    return serving.find_counter_drops(read_snapshots(spark, tables_dir))


def stream_latest_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the snapshot log through the streaming job that maintains the serving table, and return the table."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "serving_stream")
    topic = FileTopic(spark, f"{output}/snapshots")
    run = Run(f"{output}/checkpoints")
    job = ServingTable(spark, output)
    log = read_table(spark, tables_dir, "snapshot_messages")
    replay(log, _as_messages, topic, lambda: await_queries(*job.start(topic, run)))
    return job.table.read()


def serve_keyword_lookups(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the snapshot log and write each lookup's result as of its request time."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "lookup_service")
    topic = FileTopic(spark, f"{output}/snapshots")
    run = Run(f"{output}/checkpoint")
    job = SnapshotHistory(spark, output)
    log = read_table(spark, tables_dir, "snapshot_messages")
    replay(log, _as_messages, topic, lambda: job.start(topic, run).awaitTermination())
    return write_version(
        job.answer(_read_requests(spark, tables_dir)), f"{output}/answers"
    )


def _read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")


def _read_latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_snapshots(
        read_snapshots(spark, tables_dir).select(*_SNAPSHOT_COLUMNS)
    )


def _max_received_at(spark: SparkSession, tables_dir: str) -> Column:
    return (
        read_table(spark, tables_dir, "snapshot_messages")
        .agg(F.max("received_at"))
        .scalar()
    )


def _as_messages(log: DataFrame) -> DataFrame:
    return log.withColumnRenamed("payload", "value")
