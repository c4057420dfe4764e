"""The serving table of keyword snapshots, and audits of its source log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.keywords import canonical_form
from keymood.functions.times import MICROS_PER_SECOND, MINUTE
from keymood.operators.decoding import decode_snapshots, is_accepted
from keymood.operators.keyed import latest_per_key
from keymood.operators.mentions import tally
from keymood.operators.running import with_running_aggregates
from keymood.operators.salting import salted_join
from keymood.session import materialize

DEFAULT_MINUTES = 60


def decode_valid_snapshots(messages: DataFrame, column: str = "payload") -> DataFrame:
    """Decode snapshot log messages and keep the valid ones."""
    return (
        decode_snapshots(messages, column).filter(is_accepted()).drop(column, "status")
    )


def canonicalize_keywords(df: DataFrame, column: str = "keyword") -> DataFrame:
    """Add `canonical`, the normalized keyword used as the storage and lookup key."""
    return df.withColumn("canonical", F.expr(canonical_form(f"`{column}`")))


def latest_snapshots(
    snapshots: DataFrame,
    order_by: Sequence[str] = ("seq",),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest snapshot per canonical keyword. Spellings overwrite each other and are not summed."""
    return latest_per_key(
        canonicalize_keywords(snapshots), ["canonical"], order_by, count_as
    )


def build_serving_table(mentions: DataFrame, now: Column) -> DataFrame:
    """Build the serving table as if all mentions were published in event-time order, with snapshot time `now`."""
    counts = tally(
        mentions, "keyword", last_mention=F.max(F.struct("created_utc", "id", "pos"))
    )
    serving_table = latest_snapshots(counts, ["last_mention", "keyword"])
    return serving_table.drop("last_mention").withColumn(
        "snapshot_time", F.unix_micros(now) / MICROS_PER_SECOND
    )


def is_fresh(now: Column, minutes: int | str) -> Column:
    """Check whether `snapshot_time` is at most `minutes` (a number or a column name) before the timestamp `now`."""
    return (
        F.col("snapshot_time")
        >= (F.unix_micros(now) - F.expr(f"{minutes} * {MINUTE * MICROS_PER_SECOND}L"))
        / MICROS_PER_SECOND
    )


def filter_fresh_snapshots(
    serving_table: DataFrame, now: Column, minutes: int = DEFAULT_MINUTES
) -> DataFrame:
    """Keep the serving table rows that are still fresh. Their counts remain all-time counts."""
    return serving_table.filter(is_fresh(now, minutes))


def find_spelling_collisions(snapshots: DataFrame) -> DataFrame:
    """The spellings that share a canonical form, which of them is served, and how many mentions that hides."""
    latest = latest_per_key(
        snapshots.select("keyword", "seq", "positive", "total"), ["keyword"], ["seq"]
    )
    spellings = materialize(canonicalize_keywords(latest))
    decimal_total = F.col("total").cast("decimal(20,0)")
    per_canonical = spellings.groupBy("canonical").agg(
        F.count("*").alias("spellings"),
        F.max("seq").alias("served_seq"),
        (F.sum(decimal_total) - F.max_by(decimal_total, "seq"))
        .try_cast("bigint")
        .alias("hidden_total"),
    )
    collisions = salted_join(
        spellings, per_canonical.filter(F.col("spellings") > 1), ["canonical"]
    )
    is_served = (F.col("seq") == F.col("served_seq")).alias("is_served")
    return collisions.select(
        "keyword", "canonical", "positive", "total", is_served, "hidden_total"
    )


def find_counter_drops(snapshots: DataFrame) -> DataFrame:
    """Find snapshots whose total is lower than the keyword's previous total, and label the likely cause."""
    history = materialize(snapshots.select("seq", "keyword", "total", "snapshot_time"))
    aggregates = {
        "previous": (F.max, "struct(seq, total, snapshot_time)"),
        "peak_total": (F.max, "total"),
    }
    with_previous = with_running_aggregates(
        history, ["keyword"], ["seq"], aggregates, include_current=False
    )
    cause = F.when(
        F.col("snapshot_time") < F.col("previous.snapshot_time"), "late"
    ).otherwise("reset")
    return with_previous.filter(F.col("total") < F.col("previous.total")).select(
        "seq",
        "keyword",
        "total",
        F.col("previous.total").alias("previous_total"),
        "peak_total",
        cause.alias("cause"),
    )
