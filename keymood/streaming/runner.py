"""Utilities for starting, retrying and backfilling streaming queries."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.session import is_local
from keymood.sources.folders import Folder
from keymood.sources.stored import BatchTable, KeyedTable
from keymood.sources.topics import Topic

logger = logging.getLogger(__name__)

REPLAY_BATCHES = 3

_QUERY_START_LOCK = threading.Lock()

_STREAM_SETTINGS = {
    # Lets AQE coalesce a small micro-batch into a few partitions when it is cached and then written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # State grows with the vocabulary, so keep it off-heap and checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval`, such as "10 seconds", the job processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return settings with a separate checkpoint subdirectory for one query of a multi-query job."""
        return Run(f"{self.checkpoint}/{name}", self.interval)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        sink: Topic | BatchTable | KeyedTable | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its id to `process_batch`, which writes to `sink`."""
        if (
            sink is not None
            and sink.batches()
            and not Folder(stream.sparkSession, self.checkpoint).names()
        ):
            # Batch ids would restart at 0, and the sink would skip the new batches as replays.
            raise ValueError(
                f"the checkpoint {self.checkpoint} is new, but its output was written by an earlier run"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _stream_defaults(stream.sparkSession):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def upsert_into(self, aggregated: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Materialize a streaming aggregation in `table` by upserting the rows changed in each micro-batch."""

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            if batch_id in table.batches():
                # This batch was written before a restart, but must still be evaluated to update Spark's state store.
                changes.write.format("noop").mode("append").save()
            table.upsert(changes, batch_id)

        return self.for_each_batch(aggregated, upsert_batch, table, "update")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run_with_retries(
    start_query: Callable[[], StreamingQuery], max_retries: int = 3, delay: float = 30
) -> None:
    """Run a query to completion, restarting it `delay` seconds after a failure, up to `max_retries` times."""
    for retries_left in range(max_retries, -1, -1):
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException:
            if not retries_left:
                raise
            logger.exception("the stream failed; resuming in %s seconds", delay)
            time.sleep(delay)


def split_by_range(
    df: DataFrame, column: str, num_splits: int = REPLAY_BATCHES, unit: int = 1
) -> list[DataFrame]:
    """Split `df` into `num_splits` similarly sized DataFrames by ascending ranges of an integer column.

    Boundaries are aligned to multiples of `unit`. Each split is a range filter, so there is no shuffle and
    each scan skips the other splits' row groups.
    """
    quantiles = df.approxQuantile(
        column, [i / num_splits for i in range(1, num_splits)], 0.01
    ) or [0] * (num_splits - 1)
    bound_checks = [
        F.lit(True),
        *(F.col(column) >= int(bound) // unit * unit for bound in quantiles),
        F.lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(bound_checks)
    ]


def replay(
    log: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    topic: Topic,
    catch_up: Callable[[], object],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by publishing a stored log in `seq` order, calling `catch_up` after each batch."""
    for batch_id, batch in enumerate(split_by_range(log, "seq", num_batches)):
        topic.publish(encode(batch), batch_id)
        catch_up()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs while a query starts and copies the session config."""
    defaults = dict(_STREAM_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
