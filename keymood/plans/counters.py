"""Jobs that replay the processed log through the streaming keyword counters and return their final state."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators.decoding import decode_published_snapshots
from keymood.operators.encoding import Clock
from keymood.plans.inputs import create_backlog_topic, replay_processed_log
from keymood.session import new_scratch_path
from keymood.sources.topics import FileTopic, TopicSettings
from keymood.streaming import counters
from keymood.streaming.runner import Run


def stream_keyword_totals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain all-time counts per keyword in a table that persists across restarts."""
    return _run_counter_job(
        counters.KeywordTotals,
        spark,
        tables_dir,
        output or new_scratch_path(spark, "keyword_totals"),
    )


def stream_revised_keyword_totals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain keyword counts, retracting a comment's previous mentions when a new version arrives."""
    return _run_counter_job(
        counters.RevisedKeywordTotals,
        spark,
        tables_dir,
        output or new_scratch_path(spark, "revised_totals"),
    )


def stream_sliding_keyword_sentiment(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate keyword sentiment over 60-minute event-time windows that slide every 15 minutes."""
    return _run_counter_job(
        counters.SlidingSentiment,
        spark,
        tables_dir,
        output or new_scratch_path(spark, "sliding_sentiment"),
    )


def stream_keyword_spells(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each keyword's mentions with a maximum inactivity gap of one hour."""
    return _run_counter_job(
        counters.KeywordSessions,
        spark,
        tables_dir,
        output or new_scratch_path(spark, "keyword_spells"),
    )


def stream_keyword_changelog(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    clock: Clock = "event",
) -> DataFrame:
    """Publish cumulative keyword counts after every mention, using the stored labels, and return all snapshots."""
    output = output or new_scratch_path(spark, "keyword_changelog")
    snapshot_topic = FileTopic(spark, f"{output}/snapshots")
    replay_processed_log(
        spark,
        tables_dir,
        output,
        counters.KeywordChangelog(snapshot_topic, output, clock).start,
    )
    return decode_published_snapshots(snapshot_topic.read())


def drain_topic_backlog(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Count a topic's full backlog in ordered, size-limited batches and return a progress record per message.

    `settings` specifies the topic options and the batch size limit, which defaults to a fifth of the backlog.
    """
    output = output or new_scratch_path(spark, "backlog")
    job = counters.BacklogCounter(
        create_backlog_topic(spark, tables_dir, output, settings), output
    )
    job.start(Run(f"{output}/checkpoint")).awaitTermination()
    return job.receipts.read()


def _run_counter_job(
    job_class: type, spark: SparkSession, tables_dir: str, output: str
) -> DataFrame:
    job = job_class(spark, output)
    replay_processed_log(spark, tables_dir, output, job.start)
    return job.table.read()
