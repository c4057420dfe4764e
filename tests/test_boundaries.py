"""Boundary condition tests with hand-computed expected results."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from keymood.operators import (
    communities,
    event_time,
    lookups,
    mentions,
    predictions,
    rankings,
    trends,
)
from keymood.schemas import TABLES
from keymood.sources.incremental import DailyKeywordTotals
from tests.support import assert_rows_equal, make_processed_log, table

NOW = 1_000_000
EPOCH_MICROSECONDS = 1_709_510_400_000_000


def to_utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_lookup_requests(spark, *requests):
    rows = [
        (request_id, None, keyword, max_age_minutes, to_utc_datetime(ts))
        for request_id, (keyword, max_age_minutes, ts) in enumerate(requests)
    ]
    return table(spark, TABLES["lookup_requests"], rows)


def test_freshness_cutoff_is_inclusive_and_max_age_is_1_to_1440_minutes(spark):
    ages = {
        "minute": 60.0,
        "over": 60.5,
        "hour": 3600.0,
        "day": 86400.0,
        "old": 86401.0,
    }
    schema = "canonical STRING, positive BIGINT, total BIGINT, snapshot_time DOUBLE"
    serving_df = table(
        spark, schema, [(keyword, 1, 32, NOW - age) for keyword, age in ages.items()]
    )
    cases = {
        ("minute", 0): "rejected",
        ("minute", 1): "ok",
        ("over", 1): "stale",
        ("hour", None): "ok",
        ("hour", 59): "stale",
        ("day", 1440): "ok",
        ("old", 1440): "stale",
        ("day", 1441): "rejected",
        ("", 5): "rejected",
        ("never", 5): "unknown",
    }
    responses_df = lookups.lookup_keywords(
        serving_df,
        make_lookup_requests(spark, *((*case, NOW) for case in cases)),
        F.lit(to_utc_datetime(NOW)),
    )
    expected = [
        (
            request_id,
            keyword,
            status,
            *((1, 31, 3.12, 32) if status == "ok" else (0, 0, None, 0)),
        )
        for request_id, ((keyword, _), status) in enumerate(cases.items())
    ]
    assert_rows_equal(responses_df, expected)


def test_trailing_window_bounds_are_inclusive(spark):
    counts = {NOW - 61: 1, NOW - 60: 2, NOW: 4, NOW + 1: 8}
    log_df = make_processed_log(
        spark,
        [{"created_utc": ts, "nouns": "tea," * count} for ts, count in counts.items()],
    )
    requests_df = make_lookup_requests(
        spark,
        ("Tea", 1, NOW),
        ("tea", 1, NOW + 0.5),
        ("tea", 1, NOW - 0.5),
        ("jam", 1, NOW),
    )
    responses_df = lookups.lookup_trailing_window(
        mentions.keyword_mentions(log_df), requests_df
    )
    assert_rows_equal(
        responses_df.select("request_id", "total"), [(0, 6), (1, 4), (2, 2), (3, 0)]
    )


def test_as_of_lookup_includes_snapshot_received_at_request_time(spark):
    schema = "seq BIGINT, received_at TIMESTAMP, keyword STRING, positive BIGINT, total BIGINT, snapshot_time DOUBLE"
    snapshots_df = table(
        spark,
        schema,
        [
            (seq, to_utc_datetime(NOW + seq // 3), "tea", 0, seq, float(NOW))
            for seq in (1, 2, 3)
        ],
    )
    responses_df = lookups.lookup_as_of(
        snapshots_df,
        make_lookup_requests(
            spark, *(("tea", 5, NOW + offset) for offset in (-0.000001, 0, 1))
        ),
    )
    expected = [(0, "unknown", 0), (1, "ok", 2), (2, "ok", 3)]
    assert_rows_equal(
        responses_df.select("request_id", "status", "num_samples_total"), expected
    )


def test_message_is_late_when_delay_exceeds_60_seconds(spark):
    rows = [(1, "a", 1000), (2, "b", 940), (3, "c", 939), (4, "a", 900)]
    late_df = event_time.find_late_arrivals(
        table(spark, "seq BIGINT, id STRING, created_utc BIGINT", rows)
    )
    assert_rows_equal(late_df, [(3, "c", 939, 61, False), (4, "a", 900, 100, True)])


def test_auc_counts_ties_as_half(spark):
    # Of the four positive-negative label pairs, three are ranked correctly and one is tied.
    rows = [
        (1, 0.9, 1.0),
        (1, 0.5, 0.8),
        (1, 0.5, 0.2),
        (1, 0.1, 0.0),
        (1, 0.7, 0.5),
        (2, 0.4, 1.0),
    ]
    metrics_df = predictions.compute_classification_metrics(
        table(spark, "model_step BIGINT, predicted DOUBLE, label DOUBLE", rows)
    )
    assert_rows_equal(metrics_df, [(1, 1, 2, 1, 1, 0, 0.875), (2, 0, 0, 0, 0, 1, None)])


def test_rankings_break_ties_by_keyword(spark):
    rows = [
        ("b", True),
        ("é", True),
        ("a", True),
        ("z", True),
        ("z", True),
        ("y", False),
        ("x", False),
    ]
    mentions_df = table(spark, "keyword STRING, is_positive BOOLEAN", rows).withColumn(
        "subreddit", F.lit("food")
    )
    ranked_df = rankings.rank_keywords_by_sentiment(mentions_df, places=3).select(
        "side", "place", "keyword"
    )
    assert_rows_equal(
        ranked_df,
        [
            ("best", 1, "z"),
            ("best", 2, "a"),
            ("best", 3, "b"),
            ("worst", 1, "x"),
            ("worst", 2, "y"),
        ],
    )
    assert_rows_equal(
        communities.top_keywords(mentions_df, places=2).select("place", "keyword"),
        [(1, "z"), (2, "a")],
    )


def test_keyword_spelling_variants_count_once_per_comment(spark):
    log_df = make_processed_log(
        spark,
        [{"nouns": "café, tea, Cafe, 日本, cafe"}, {"nouns": "café", "sentiment": 0.0}],
    )
    assert_rows_equal(
        mentions.canonical_keyword_totals(log_df),
        [("cafe", 1, 2, 50.0, 2), ("tea", 1, 1, 100.0, 1)],
    )


def test_microsecond_timestamp_is_counted_with_null_day(spark, folder):
    log_df = make_processed_log(
        spark, [{"created_utc": ts, "nouns": "tea"} for ts in (0, EPOCH_MICROSECONDS)]
    )
    mentions_df = mentions.keyword_mentions(log_df)
    first_day = date(1970, 1, 1)
    window_starts = [
        (ts - offset,)
        for ts in (0, EPOCH_MICROSECONDS)
        for offset in (0, 900, 1800, 2700)
    ]
    assert_rows_equal(
        trends.sliding_counts(mentions_df).select("window_start"), window_starts
    )
    assert_rows_equal(
        trends.hourly_trend(mentions_df).select("hour_start", "total_24h"),
        [(0, 1), (EPOCH_MICROSECONDS, 1)],
    )
    assert_rows_equal(trends.trending_keywords(mentions_df), [])
    assert_rows_equal(trends.detect_sentiment_shifts(mentions_df, min_comments=1), [])
    assert_rows_equal(
        communities.sentiment_rollup(log_df).filter("level = 'day'").select("day"),
        [(first_day,), (None,)],
    )
    totals = DailyKeywordTotals(spark, folder)
    totals.merge(log_df)
    totals.merge(log_df)
    assert_rows_equal(
        totals.read().select("total", "first_day", "last_day"),
        [(2, first_day, first_day)],
    )
