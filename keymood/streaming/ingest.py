"""Exactly-once ingestion of NDJSON dump files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.operators.decoding import decode_comment_lines, is_accepted
from keymood.operators.encoding import dump_line_value
from keymood.operators.event_time import comments_per_second, order_by_event_time
from keymood.schemas import COMMENT, COMMENT_FIELDS
from keymood.session import cached
from keymood.sources.dumps import stream_dump_lines
from keymood.sources.stored import BatchTable
from keymood.sources.topics import Topic
from keymood.streaming.runner import Run

# Each micro-batch gets its own sequence range, so `seq` increases monotonically without rereading the log.
SEQ_PER_LOAD = 2**40

_QUARANTINE_SCHEMA = "file_name STRING, reason STRING, line STRING"
_RATES_SCHEMA = "created_utc BIGINT, utc_time STRING, comment_count BIGINT"
_FILE_STATS_SCHEMA = "file_name STRING, line_count BIGINT, accepted BIGINT, rejected BIGINT, first_utc BIGINT, last_utc BIGINT"


class DumpPublisher:
    """Publishes dump lines to the raw topic, keyed by id.

    Files discovered in the same trigger form one micro-batch, published in (created_utc, id) order. Invalid
    lines go to `quarantine`, and `rates` records the number of published comments per second of event time.
    """

    def __init__(self, sink: Topic, output: str):
        self._sink = sink
        self.quarantine = BatchTable(
            sink.spark, f"{output}/quarantine", _QUARANTINE_SCHEMA
        )
        self.rates = BatchTable(
            sink.spark, f"{output}/comments_per_second", _RATES_SCHEMA
        )

    def start(self, dumps: str, run: Run) -> StreamingQuery:
        return run.for_each_batch(
            stream_dump_lines(self._sink.spark, dumps), self._publish, self._sink
        )

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        decoded = decode_comment_lines(
            lines.withColumn("line_no", F.monotonically_increasing_id())
        )
        line = (
            F.when(is_accepted(), dump_line_value())
            .otherwise(F.col("line"))
            .alias("line")
        )
        with cached(
            decoded.select("file_name", "line_no", "status", "id", "created_utc", line)
        ) as records:
            accepted = records.filter(is_accepted())
            messages = order_by_event_time(
                accepted, "position", tie_break="line_no"
            ).select(
                (F.col("position") + batch_id * SEQ_PER_LOAD).alias("seq"),
                F.col("id").alias("key"),
                F.col("line").alias("value"),
            )
            self._sink.publish(messages, batch_id)
            self.quarantine.append(_select_rejected_lines(records), batch_id)
            self.rates.append(comments_per_second(accepted), batch_id)


class DumpLoader:
    """Appends parsed comments from dump files to `comments`, quarantines invalid lines and records file statistics."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.comments = BatchTable(spark, f"{output}/comments", COMMENT)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)
        self._entries = BatchTable(spark, f"{output}/ledger", _FILE_STATS_SCHEMA)

    def start(
        self, dumps: str, run: Run, files_per_batch: int | None = None
    ) -> StreamingQuery:
        return run.for_each_batch(
            stream_dump_lines(self._spark, dumps, files_per_batch),
            self._load,
            self.comments,
        )

    def ledger(self) -> DataFrame:
        """Return the total, accepted and rejected line counts and the event-time range of each dump file."""
        return _aggregate_file_stats(self._entries.read())

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        decoded = decode_comment_lines(lines).withColumn(
            "line", F.when(~is_accepted(), F.col("line"))
        )
        with cached(decoded.drop("fields")) as records:
            self.comments.append(
                records.filter(is_accepted()).select(*COMMENT_FIELDS), batch_id
            )
            self.quarantine.append(_select_rejected_lines(records), batch_id)
            line_stats = records.select(
                "file_name",
                is_accepted().cast("int").alias("accepted"),
                (~is_accepted()).cast("int").alias("rejected"),
                F.col("created_utc").alias("first_utc"),
                F.col("created_utc").alias("last_utc"),
            )
            self._entries.append(_aggregate_file_stats(line_stats), batch_id)


def _select_rejected_lines(records: DataFrame) -> DataFrame:
    return records.filter(~is_accepted()).select(
        "file_name", F.col("status").alias("reason"), "line"
    )


def _aggregate_file_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("file_name").agg(
        (F.sum("accepted") + F.sum("rejected")).alias("line_count"),
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.min("first_utc").alias("first_utc"),
        F.max("last_utc").alias("last_utc"),
    )
