"""Snapshot topic consumers that serve keyword lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.operators.decoding import decode_snapshots, is_accepted
from keymood.operators.lookups import lookup_as_of, lookup_keywords
from keymood.operators.serving import latest_snapshots
from keymood.session import cached
from keymood.sources.stored import BatchTable, KeyedTable
from keymood.sources.topics import Topic
from keymood.streaming.runner import Run

_ORDER = ("seq", "pos")
_SNAPSHOT_SCHEMA = "keyword STRING, positive BIGINT, total BIGINT, snapshot_time DOUBLE"
_SNAPSHOT_FIELDS = ("keyword", "positive", "total", "snapshot_time")
_SKIPPED_SCHEMA = "seq BIGINT, reason STRING, payload STRING"


class ServingTable:
    """Stores the latest snapshot per canonical keyword in `table`, and invalid messages in `skipped`."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"canonical STRING, seq BIGINT, {_SNAPSHOT_SCHEMA}, updates BIGINT"
        self.table = KeyedTable(spark, f"{output}/served", schema, ["canonical"])
        self.skipped = BatchTable(spark, f"{output}/skipped", _SKIPPED_SCHEMA)

    def start(self, snapshots: Topic, run: Run) -> list[StreamingQuery]:
        """Start one query per table, since a stateful query has a single output."""
        decoded = decode_snapshots(snapshots.follow(), "value")
        accepted = decoded.filter(is_accepted()).select(*_ORDER, *_SNAPSHOT_FIELDS)
        latest = latest_snapshots(accepted, _ORDER, count_as="updates").drop("pos")
        return [
            run.part("served").upsert_into(latest, self.table),
            run.part("skipped").for_each_batch(
                _select_skipped_messages(decoded), self.skipped.append, self.skipped
            ),
        ]

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up the requested keywords at the current wall-clock time."""
        return lookup_keywords(self.table.read(), requests, F.current_timestamp())


class SnapshotHistory:
    """Stores every accepted snapshot with its arrival time to support point-in-time lookups."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"seq BIGINT, pos INT, received_at TIMESTAMP, {_SNAPSHOT_SCHEMA}"
        self.history = BatchTable(spark, f"{output}/history", schema)
        self.skipped = BatchTable(spark, f"{output}/skipped", _SKIPPED_SCHEMA)

    def start(self, snapshots: Topic, run: Run) -> StreamingQuery:
        return run.for_each_batch(
            decode_snapshots(snapshots.follow(), "value"), self._record, self.history
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up the requested keywords in the snapshots received as of each request's timestamp."""
        return lookup_as_of(self.history.read(), requests, _ORDER)

    def _record(self, decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            self.history.append(
                decoded.filter(is_accepted()).select(
                    *_ORDER, "received_at", *_SNAPSHOT_FIELDS
                ),
                batch_id,
            )
            self.skipped.append(_select_skipped_messages(decoded), batch_id)


def _select_skipped_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~is_accepted()).select(
        "seq", F.col("status").alias("reason"), F.col("value").alias("payload")
    )
