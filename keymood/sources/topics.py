"""File-backed and Kafka topics for passing messages between jobs.

Both implementations read and write rows of `schemas.MESSAGE`. A publisher must supply `seq` and `value`; `pos`,
`key` and `received_at` are optional.
"""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.schemas import MESSAGE
from keymood.sources.folders import Folder
from keymood.sources.stored import BatchTable

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class TopicSettings:
    """Read and write settings for a topic.

    `max_per_trigger` limits the messages per micro-batch. A file topic reads whole files, at least one per trigger, so
    the limit holds if the publisher's `messages_per_file` does not exceed the reader's. `reading` and `writing` are
    options passed to Spark's reader and writer, such as `kafka.linger.ms` or `compression`.
    """

    max_per_trigger: int | None = None
    messages_per_file: int = 250_000
    reading: Mapping[str, str] = field(default_factory=dict)
    writing: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (
            self.messages_per_file < 1
            or self.max_per_trigger is not None
            and self.max_per_trigger < 1
        ):
            raise ValueError("a file and a micro-batch must hold at least one message")

    @property
    def file_limit(self) -> int:
        """`messages_per_file`, capped at `max_per_trigger` if set."""
        return min(
            self.messages_per_file, self.max_per_trigger or self.messages_per_file
        )


class Topic(Protocol):
    spark: SparkSession

    def publish(
        self, messages_df: DataFrame, batch_id: int, in_order: bool = True
    ) -> None:
        """Append a batch of messages. Disable `in_order` if consumers do not require ordering within the batch."""

    def batches(self) -> list[int]:
        """Return the batch IDs that the topic has recorded and will not publish again."""

    def size(self) -> int:
        """Return the number of messages currently in the topic."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def follow(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""


class FileTopic:
    """A file-backed topic. Republished batches are ignored, giving exactly-once delivery.

    Spark's file source processes files by modification time. Each file holds a contiguous range of messages and
    modification times follow message order, so ordering is preserved across micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: TopicSettings = TopicSettings()
    ):
        self.spark = spark
        self._log = BatchTable(spark, path, MESSAGE)
        self._settings = settings
        self._counted: set[int] = set()
        self._size = 0

    def publish(
        self, messages_df: DataFrame, batch_id: int, in_order: bool = True
    ) -> None:
        def write_batch(path: str) -> None:
            folder = Folder(self.spark, path)
            df = _with_defaults(messages_df)
            self._write_files(
                df.sortWithinPartitions("seq", "pos") if in_order else df, path
            )
            file_names = (
                self._put_in_order(path) if in_order else _list_part_files(folder)
            )
            previous_mtime = Folder(
                self.spark, self._log.location(self._log.next_batch() - 1)
            ).last_modified()
            folder.date_in_order(
                file_names, max(previous_mtime + 1, time.time_ns() // 10**6)
            )

        self._log.write_once(write_batch, batch_id)

    def batches(self) -> list[int]:
        return self._log.batches()

    def size(self) -> int:
        if new_batch_ids := set(self.batches()) - self._counted:
            self._size += self._log.read(sorted(new_batch_ids)).count()
            self._counted |= new_batch_ids
        return self._size

    def read(self) -> DataFrame:
        return self._log.read()

    def follow(self) -> DataFrame:
        max_messages = self._settings.max_per_trigger
        rate_limit = (
            {"maxFilesPerTrigger": max_messages // self._settings.file_limit}
            if max_messages
            else {}
        )
        return self._log.follow({**rate_limit, **self._settings.reading})

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.options(
            **{"maxRecordsPerFile": self._settings.file_limit, **self._settings.writing}
        ).parquet(path)

    def _put_in_order(self, path: str) -> list[str]:
        """Return the new file names in message order. Rewrite with a global sort only if their ranges overlap."""
        folder = Folder(self.spark, path)
        if len(file_names := _list_part_files(folder)) < 2:
            return file_names
        reader = self.spark.read.schema(MESSAGE)
        sort_key = F.struct("seq", "pos")
        by_file = reader.parquet(f"{path}/*").groupBy("_metadata.file_name")
        file_ranges = by_file.agg(
            F.min(sort_key).alias("start"), F.max(sort_key).alias("end")
        ).collect()
        file_ranges.sort(key=lambda row: (row.start, row.end))
        if all(
            previous.end <= current.start for previous, current in pairwise(file_ranges)
        ):
            return [row.file_name for row in file_ranges]
        with folder.set_aside() as unsorted_path:
            self._write_files(
                reader.parquet(f"{unsorted_path}/*").orderBy("seq", "pos"), path
            )
        return _list_part_files(folder)


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        settings: TopicSettings = TopicSettings(),
    ):
        self.spark = spark
        common_options = {"kafka.bootstrap.servers": servers}
        rate_limit = (
            {"maxOffsetsPerTrigger": str(settings.max_per_trigger)}
            if settings.max_per_trigger
            else {}
        )
        reader_defaults = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **rate_limit,
        }
        writer_defaults = {
            "topic": name,
            "kafka.compression.type": "lz4",
            "kafka.acks": "all",
        }
        self.reader_options = {**common_options, **reader_defaults, **settings.reading}
        self.writer_options = {**common_options, **writer_defaults, **settings.writing}

    def publish(
        self, messages_df: DataFrame, batch_id: int, in_order: bool = True
    ) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.writer_options
        ).save()

    def batches(self) -> list[int]:
        return []

    def size(self) -> int:
        return self.read().count()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options).load()
        )

    def follow(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.reader_options).load()
        )


def open_topic(
    spark: SparkSession, location: str, settings: TopicSettings = TopicSettings()
) -> Topic:
    """Open a Kafka topic if `location` is `kafka://<servers>/<name>`, otherwise a file topic at that path."""
    if not location.startswith(KAFKA_SCHEME):
        return FileTopic(spark, location, settings)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, got {location!r}")
    return KafkaTopic(spark, servers, name, settings)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Build Kafka records with `seq` and `pos` headers, since offsets only define order within a partition."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("seq", "pos")
    )
    return _with_defaults(messages_df).select(
        "key", "value", F.array(*headers).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers have no `seq` header and are ordered by offset, then partition.
    """

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    fallback_seq = F.shiftleft("offset", 16) + F.col("partition")
    return records_df.select(
        F.coalesce(get_header("seq").cast("bigint"), fallback_seq).alias("seq"),
        F.coalesce(get_header("pos").cast("int"), F.lit(0)).alias("pos"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.col("timestamp").alias("received_at"),
    )


def _list_part_files(folder: Folder) -> list[str]:
    """List Spark part files, sorted by task number and then by each task's file counter."""
    matches = (re.match(r"part-(\d+)-.*c(\d+)\.", name) for name in folder.names())
    return [
        match.string
        for match in sorted(
            filter(None, matches), key=lambda match: tuple(map(int, match.groups()))
        )
    ]


def _with_defaults(messages_df: DataFrame) -> DataFrame:
    def column_or(name: str, default: str) -> str:
        return name if name in messages_df.columns else f"{default} AS {name}"

    return messages_df.selectExpr(
        "seq",
        column_or("pos", "0"),
        column_or("key", "string(NULL)"),
        "value",
        column_or("received_at", "now()"),
    )
