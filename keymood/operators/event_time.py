"""Event-time counts, ordering and late-arrival detection for comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions.times import HOUR, MINUTE, period_start, format_utc
from keymood.operators.running import with_row_numbers, with_running_aggregates
from keymood.operators.salting import HotKeys


def comments_per_second(comments: DataFrame) -> DataFrame:
    """Count comments per second of event time, adding a formatted UTC timestamp."""
    counts = comments.groupBy("created_utc").agg(F.count("*").alias("comment_count"))
    return counts.select(
        "created_utc", format_utc("created_utc").alias("utc_time"), "comment_count"
    )


def order_by_event_time(
    comments: DataFrame, out: str, tie_break: str = "seq"
) -> DataFrame:
    """Sort all comments by `created_utc`, `id` and `tie_break`, adding a 1-based row number as `out`."""
    return with_row_numbers(comments, [], ["created_utc", "id", tie_break], out)


def assign_time_slices(comments: DataFrame, slice_seconds: int = HOUR) -> DataFrame:
    """Add `slice_start` and `replay_position`, and sort the rows so that output files follow that order.

    A large slice spans several files, whose names sort in replay order.
    """
    numbered = order_by_event_time(comments, "replay_position")
    sliced = numbered.withColumn(
        "slice_start", period_start("created_utc", slice_seconds)
    )
    return sliced.sortWithinPartitions("slice_start", "replay_position")


def find_late_arrivals(comments: DataFrame, max_delay: int = MINUTE) -> DataFrame:
    """Return messages more than `max_delay` seconds behind the maximum event time seen before they arrived.

    `is_repeat` flags those whose id was already seen: edits and redeliveries.
    """
    arrivals = comments.select("seq", "id", "created_utc")
    with_max = with_running_aggregates(
        arrivals, [], ["seq"], {"newest": (F.max, "created_utc")}, include_current=False
    )
    late = with_max.withColumn(
        "lateness", F.col("newest") - F.col("created_utc")
    ).filter(F.col("lateness") > max_delay)
    first_arrivals = arrivals.groupBy("id").agg(F.min("seq").alias("first_seq"))
    joined = HotKeys(arrivals, ["id"]).join(late, first_arrivals)
    return joined.select(
        "seq",
        "id",
        "created_utc",
        "lateness",
        (F.col("first_seq") < F.col("seq")).alias("is_repeat"),
    )
