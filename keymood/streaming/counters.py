"""Streaming keyword aggregations over processed comments.

All jobs share one interface: construct the job with an output directory, `start` it on the decoded
stream, and read its `table`. Simple aggregations use Spark's state store. The other jobs need ordered
rows per keyword or retractions, which per-key state would process in a single task per keyword. They
instead apply batch operators to each micro-batch and the stored rows it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.functions.keywords import split_keywords
from keymood.functions.times import HOUR
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.encoding import Clock, snapshot_messages
from keymood.operators.keyed import latest_per_key
from keymood.operators.mentions import (
    sum_counts,
    classify_sentiment,
    explode_keywords,
    is_labelled,
    keyword_mentions,
    running_keyword_sentiment,
    tally,
    with_percent_positive,
)
from keymood.operators.trends import (
    merge_sessions,
    sliding_counts,
    build_partial_sessions,
)
from keymood.session import cached, create_small_df
from keymood.sources.stored import BatchTable, KeyedTable
from keymood.sources.topics import Topic
from keymood.streaming.runner import Run

_COUNTS = "positive BIGINT, total BIGINT"
_COUNTS_WITH_PERCENT = f"{_COUNTS}, percent_positive DOUBLE"


class KeywordTotals:
    """Maintains all-time counts per keyword, with the latest sequence number and event time of its mentions."""

    def __init__(self, spark: SparkSession, output: str):
        schema = (
            f"keyword STRING, {_COUNTS_WITH_PERCENT}, last_seq BIGINT, last_utc BIGINT"
        )
        self.table = KeyedTable(spark, f"{output}/totals", schema, ["keyword"])

    def start(self, processed: DataFrame, run: Run) -> StreamingQuery:
        counts = tally(
            keyword_mentions(processed),
            "keyword",
            last_seq=F.max("seq"),
            last_utc=F.max("created_utc"),
        )
        return run.upsert_into(with_percent_positive(counts), self.table)


class SlidingSentiment:
    """Maintains counts per keyword over one-hour windows that slide every 15 minutes.

    Late rows update their windows. Set `max_lateness`, in seconds, to bound state by dropping rows later than that.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_lateness: int | None = None
    ):
        schema = f"keyword STRING, window_start BIGINT, {_COUNTS_WITH_PERCENT}"
        self.table = KeyedTable(
            spark, f"{output}/windows", schema, ["keyword", "window_start"]
        )
        self._max_lateness = max_lateness

    def start(self, processed: DataFrame, run: Run) -> StreamingQuery:
        return run.upsert_into(
            sliding_counts(
                keyword_mentions(processed), max_lateness=self._max_lateness
            ),
            self.table,
        )


class KeywordChangelog:
    """Publishes a keyword's cumulative counts after each of its mentions; `table` holds the latest counts.

    `to_mentions` converts processed rows to mentions, using either stored labels or model predictions.
    """

    def __init__(
        self,
        sink: Topic,
        output: str,
        clock: Clock = "event",
        to_mentions: Callable[[DataFrame], DataFrame] = keyword_mentions,
    ):
        self.table = KeyedTable(
            sink.spark, f"{output}/counters", f"keyword STRING, {_COUNTS}", ["keyword"]
        )
        self._sink = sink
        self._clock = clock
        self._to_mentions = to_mentions

    def start(self, processed: DataFrame, run: Run) -> StreamingQuery:
        return run.for_each_batch(processed, self._count, self._sink)

    def _count(self, processed: DataFrame, batch_id: int) -> None:
        columns = ["seq", "pos", "keyword", "is_positive", "created_utc"]
        with (
            cached(self._to_mentions(processed).select(*columns)) as mentions,
            cached(
                self.table.read(
                    before=batch_id, matching=mentions.select("keyword").distinct()
                )
            ) as stored,
        ):
            snapshots = snapshot_messages(
                running_keyword_sentiment(mentions, stored), self._clock
            )
            # Consumers keep the snapshot with the highest position, regardless of arrival order.
            self._sink.publish(snapshots, batch_id, in_order=False)
            self.table.upsert(
                sum_counts(stored.unionByName(tally(mentions, "keyword")), "keyword"),
                batch_id,
            )


class RevisedKeywordTotals:
    """Maintains counts per keyword over the latest version of each comment, retracting superseded versions."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = KeyedTable(
            spark,
            f"{output}/totals",
            f"keyword STRING, {_COUNTS_WITH_PERCENT}",
            ["keyword"],
        )
        version_schema = "id STRING, seq BIGINT, is_positive BOOLEAN, nouns STRING"
        self._counted = KeyedTable(
            spark, f"{output}/counted_versions", version_schema, ["id"]
        )

    def start(self, processed: DataFrame, run: Run) -> StreamingQuery:
        nouns = F.when(is_labelled(), F.col("nouns")).alias("nouns")
        versions = classify_sentiment(processed).select(
            "id", "seq", "is_positive", nouns
        )
        return run.for_each_batch(versions, self._revise, self.table)

    def _revise(self, versions: DataFrame, batch_id: int) -> None:
        with (
            cached(latest_per_key(versions, ["id"], ["seq"])) as incoming,
            cached(
                self._counted.read(before=batch_id, matching=incoming.select("id"))
            ) as old,
        ):
            new = latest_per_key(old.unionByName(incoming), ["id"], ["seq"])
            with cached(
                sum_counts(
                    _signed_mentions(new, 1).unionByName(_signed_mentions(old, -1)),
                    "keyword",
                )
            ) as deltas:
                stored = self.table.read(
                    before=batch_id, matching=deltas.select("keyword")
                ).drop("percent_positive")
                totals = with_percent_positive(
                    sum_counts(stored.unionByName(deltas), "keyword")
                )
                self.table.upsert(
                    totals.withColumn("deleted", F.col("total") == 0), batch_id
                )
            self._counted.upsert(new, batch_id)


class KeywordSessions:
    """Groups a keyword's mentions at most `gap` seconds apart into sessions. Late rows extend or merge sessions."""

    def __init__(self, spark: SparkSession, output: str, gap: int = HOUR):
        schema = f"keyword STRING, first_utc BIGINT, last_utc BIGINT, {_COUNTS}"
        self.table = KeyedTable(
            spark, f"{output}/spells", schema, ["keyword", "first_utc"]
        )
        self._gap = gap

    def start(self, processed: DataFrame, run: Run) -> StreamingQuery:
        mentions = keyword_mentions(processed).select(
            "keyword", "created_utc", "is_positive"
        )
        return run.for_each_batch(mentions, self._extend, self.table)

    def _extend(self, mentions: DataFrame, batch_id: int) -> None:
        with (
            cached(build_partial_sessions(mentions, self._gap)) as partials,
            cached(self._within_reach(partials, batch_id)) as stored,
        ):
            merged = merge_sessions(stored.unionByName(partials), self._gap)
            previous = stored.selectExpr(
                *self.table.keys, "total AS old_total", "last_utc AS old_last_utc"
            )
            # A session changes only by gaining mentions; a null total means it was merged into another session.
            changed = merged.join(previous, self.table.keys, "full").filter(
                "NOT total <=> old_total"
            )
            tombstone_columns = {
                "deleted": F.col("total").isNull(),
                "last_utc": F.coalesce("last_utc", "old_last_utc"),
            }
            self.table.upsert(
                changed.withColumns(tombstone_columns).drop(
                    "old_total", "old_last_utc"
                ),
                batch_id,
            )

    def _within_reach(self, partials: DataFrame, batch_id: int) -> DataFrame:
        """Read stored sessions for the keywords in `partials` that are within `gap` of its overall time range."""
        min_utc, max_utc = (
            utc or 0
            for utc in partials.agg(F.min("first_utc"), F.max("last_utc")).first()
        )
        lower_bound = max(min_utc - self._gap, -(2**63))
        upper_bound = min(max_utc + self._gap, 2**63 - 1)
        overlaps = (F.col("last_utc") >= lower_bound) & (
            F.col("first_utc") <= upper_bound
        )
        return self.table.read(
            before=batch_id,
            matching=partials.select("keyword").distinct(),
            where=overlaps,
        )


class BacklogCounter:
    """Counts keywords while consuming a topic's backlog, and records progress after each micro-batch.

    `progress` has one row per non-empty micro-batch, and `receipts` has one row per message.
    """

    def __init__(self, source: Topic, output: str):
        spark = source.spark
        metrics_schema = "batch_no BIGINT, waiting BIGINT, counted BIGINT"
        self.table = KeyedTable(
            spark, f"{output}/counters", f"keyword STRING, {_COUNTS}", ["keyword"]
        )
        self.progress = BatchTable(
            spark, f"{output}/progress", f"{metrics_schema}, consumed BIGINT"
        )
        self.receipts = BatchTable(
            spark,
            f"{output}/receipts",
            f"seq BIGINT, id STRING, mentions BIGINT, {metrics_schema}",
        )
        self._source = source

    def start(self, run: Run) -> StreamingQuery:
        processed = decode_processed_messages(self._source.follow())
        projected = processed.select("seq", "id", "cleaned", "sentiment", "nouns")
        return run.for_each_batch(projected, self._count, self.table)

    def _count(self, processed: DataFrame, batch_id: int) -> None:
        keyword_count = F.when(
            is_labelled(), F.expr(f"array_size({split_keywords('nouns')})")
        )
        with cached(
            processed.withColumn(
                "mentions", F.coalesce(keyword_count, F.lit(0)).cast("long")
            )
        ) as messages:
            with cached(tally(keyword_mentions(messages), "keyword")) as batch_counts:
                stored = self.table.read(
                    before=batch_id, matching=batch_counts.select("keyword")
                )
                self.table.upsert(
                    sum_counts(stored.unionByName(batch_counts), "keyword"), batch_id
                )
            message_count, mention_count = messages.agg(
                F.count("*"), F.sum("mentions")
            ).first()
            if not message_count:
                return
            previous = self.progress.read(
                self.progress.batches(before=batch_id)[-1:]
            ).first()
            deltas = {
                "batch_no": 1,
                "counted": mention_count,
                "consumed": message_count,
            }
            metrics = {
                name: delta + (previous[name] if previous else 0)
                for name, delta in deltas.items()
            }
            metrics["waiting"] = self._source.size() - metrics["consumed"]
            metric_exprs = (
                f"{metrics[name]}L AS {name}"
                for name in ("batch_no", "waiting", "counted")
            )
            self.receipts.append(
                messages.selectExpr("seq", "id", "mentions", *metric_exprs), batch_id
            )
            self.progress.append(
                create_small_df(self._source.spark, [metrics], self.progress.schema),
                batch_id,
            )


def _signed_mentions(versions: DataFrame, sign: int) -> DataFrame:
    positive = F.when(F.col("is_positive"), sign).otherwise(0)
    return explode_keywords(versions).select(
        "keyword", positive.alias("positive"), F.lit(sign).alias("total")
    )
