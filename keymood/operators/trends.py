"""Keyword sentiment over time.

Mentions are pre-aggregated per keyword and hour or day before any window runs, so a window partition holds
one row per calendar period, even for hot keywords.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymood.functions.measures import percent, two_proportion_z_score
from keymood.functions.times import HOUR, MINUTE, as_timestamp, period_start, utc_day
from keymood.operators.keyed import top_per_group
from keymood.operators.mentions import sum_counts, tally, with_percent_positive
from keymood.session import materialize

Z_95 = 1.96


def hourly_trend(mentions: DataFrame) -> DataFrame:
    """Compute each keyword's counts per UTC hour and over a trailing 24-hour window that includes that hour."""
    hourly = with_percent_positive(
        tally(
            mentions, "keyword", period_start("created_utc", HOUR).alias("hour_start")
        )
    )
    window_24h = (
        Window.partitionBy("keyword").orderBy("hour_start").rangeBetween(-23 * HOUR, 0)
    )
    trailing = hourly.withColumns(
        {f"{name}_24h": F.sum(name).over(window_24h) for name in ("positive", "total")}
    )
    return trailing.withColumn("percent_24h", percent("positive_24h", "total_24h"))


def trending_keywords(comment_keywords: DataFrame, places: int = 20) -> DataFrame:
    """Return each day's top keywords by day-over-day growth. The first day has no baseline and is excluded."""
    daily = _with_previous_day(comment_keywords).drop("previous_positive")
    rising = daily.withColumn(
        "growth", (F.col("total") + 1) / (F.col("previous_total") + 1)
    ).filter("growth > 1")
    ranked = materialize(
        top_per_group(
            rising, ["day"], [F.desc("growth"), F.desc("total"), "keyword"], places
        )
    )
    # Every keyword grows from zero on the first day, so that day is always present in `ranked`.
    first_day = ranked.agg(F.min("day")).scalar()
    return ranked.filter(F.col("day") > first_day).select(
        "day", "place", "keyword", "positive", "total", "previous_total", "growth"
    )


def detect_sentiment_shifts(
    comment_keywords: DataFrame, min_comments: int = 5, z: float = Z_95
) -> DataFrame:
    """Compare each keyword's share of positive comments with the previous day's using a two-proportion z-test."""
    count_columns = ["positive", "total", "previous_positive", "previous_total"]
    scored = (
        _with_previous_day(comment_keywords)
        .filter(
            (F.col("total") >= min_comments) & (F.col("previous_total") >= min_comments)
        )
        .withColumn("z_score", two_proportion_z_score(*count_columns))
    )
    return scored.withColumn(
        "shift",
        F.when(F.col("z_score") > z, "up")
        .when(F.col("z_score") < -z, "down")
        .otherwise("none"),
    )


def sliding_counts(
    mentions: DataFrame,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
    max_lateness: int | None = None,
) -> DataFrame:
    """Count mentions per keyword in sliding event-time windows, in batch or streaming. All durations are in seconds.

    A stream keeps every window open for late rows, unless `max_lateness` sets a watermark to close old ones.
    """
    if not 0 < slide <= length:
        raise ValueError("windows must start at least once per their length")
    window_offset = F.explode(
        F.expr(f"sequence(pmod(created_utc, {slide}), {length - 1}L, {slide}L)")
    )
    exploded = mentions.withColumn("age", window_offset).withColumn(
        "window_start", F.try_subtract("created_utc", "age")
    )
    windowed = exploded.dropna(subset="window_start")
    keys = ["keyword", "window_start"]
    if max_lateness is not None:
        timestamped = windowed.withColumn("opened_at", as_timestamp("window_start"))
        windowed = timestamped.withWatermark(
            "opened_at", f"{length + max_lateness} seconds"
        )
        keys = [*keys, "opened_at"]
    return with_percent_positive(tally(windowed, *keys).drop("opened_at"))


def build_partial_sessions(mentions: DataFrame, gap: int = HOUR) -> DataFrame:
    """Pre-aggregate mentions into one partial session per keyword and period of `gap` seconds.

    A period is too short to contain a session gap, so its mentions always belong to the same session.
    """
    period = period_start("created_utc", gap)
    partial_sessions = tally(
        mentions,
        "keyword",
        period,
        first_utc=F.min("created_utc"),
        last_utc=F.max("created_utc"),
    )
    return partial_sessions.select(
        "keyword", "first_utc", "last_utc", "positive", "total"
    )


def merge_sessions(sessions: DataFrame, gap: int = HOUR) -> DataFrame:
    """Merge each keyword's full or partial sessions that overlap or are at most `gap` seconds apart."""
    keyword_window = Window.partitionBy("keyword").orderBy("first_utc")
    max_previous_end = F.max("last_utc").over(
        keyword_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.try_subtract("first_utc", max_previous_end) > gap, F.lit(True)
    )
    flagged = sessions.withColumn("opened", F.when(is_new_session, F.col("first_utc")))
    sessionized = flagged.withColumn("first_utc", F.max("opened").over(keyword_window))
    return sum_counts(
        sessionized, "keyword", "first_utc", last_utc=F.max("last_utc")
    ).select(*sessions.columns)


def _with_previous_day(comment_keywords: DataFrame) -> DataFrame:
    """Return counts per keyword and day with the previous day's counts. Out-of-range timestamps are dropped."""
    daily = tally(
        comment_keywords, "keyword", utc_day("created_utc").alias("day")
    ).dropna(subset="day")
    previous_day_window = (
        Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return daily.withColumns(
        {
            f"previous_{name}": F.coalesce(
                F.sum(name).over(previous_day_window), F.lit(0)
            )
            for name in ("positive", "total")
        }
    )
