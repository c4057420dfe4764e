"""Batch keyword lookups over tables of requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.times import MINUTE, epoch_seconds
from keymood.operators.keyed import evaluate_once
from keymood.operators.mentions import (
    with_sentiment_ratio,
    tally,
    with_percent_positive,
)
from keymood.operators.running import with_row_numbers, with_running_aggregates
from keymood.operators.salting import HotKeys, salted_join
from keymood.operators.serving import DEFAULT_MINUTES, canonicalize_keywords, is_fresh
from keymood.session import materialize

MAX_MINUTES = 1440

RESPONSE_COLUMNS = (
    "request_id",
    "keyword",
    "status",
    "positive",
    "negative",
    "percent_positive",
    "num_samples_total",
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the `canonical` keyword, the freshness limit in `minutes`, and `is_valid`."""
    minutes = f"coalesce(max_age_minutes, {DEFAULT_MINUTES})"
    is_valid = f"(keyword != '' AND {minutes} BETWEEN 1 AND {MAX_MINUTES}) IS TRUE"
    validated = requests.distinct().selectExpr(
        "*", f"{minutes} AS minutes", f"{is_valid} AS is_valid"
    )
    return canonicalize_keywords(validated)


def lookup_keywords(
    serving_table: DataFrame, requests: DataFrame, now: Column
) -> DataFrame:
    """Look up each request in the serving table, evaluating freshness at the timestamp `now`.

    `status` is `rejected`, `unknown`, `stale`, `empty` or `ok`; counts are only populated for `ok`.
    """
    return _build_responses(
        _join_snapshots(validate_requests(requests), serving_table, requests), now
    ).select(*RESPONSE_COLUMNS)


def compare_keywords(
    serving_table: DataFrame, requests: DataFrame, now: Column
) -> DataFrame:
    """Look up and number each comparison's terms using the default freshness limit. Missing results default to 0."""
    comparisons = requests.filter(F.col("comparison_id").isNotNull()).withColumn(
        "max_age_minutes", F.lit(DEFAULT_MINUTES)
    )
    responses = _build_responses(
        _join_snapshots(validate_requests(comparisons), serving_table, comparisons), now
    ).fillna({"percent_positive": 0.0})
    output_columns = ["keyword", "status", "percent_positive", "num_samples_total"]
    terms = materialize(
        responses.select("comparison_id", "request_id", *output_columns)
    )
    numbered = with_row_numbers(terms, ["comparison_id"], ["request_id"], "term_no")
    return numbered.select(
        "comparison_id", F.col("term_no").cast("int"), *output_columns
    )


def lookup_as_of(
    snapshots: DataFrame, requests: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Run a point-in-time lookup for each request as of its `requested_at`.

    Snapshots and requests are unioned into one timeline per keyword, and the latest snapshot by `order_by`
    is forward-filled. The cost of a hot keyword is therefore the sum of its snapshots and requests, not their product.
    """
    requested_snapshots = salted_join(
        canonicalize_keywords(snapshots),
        _distinct_requested_keywords(requests),
        ["canonical"],
        "left_semi",
    )
    snapshot_events = requested_snapshots.select(
        "canonical",
        F.unix_micros("received_at").alias("at"),
        *order_by,
        F.struct(*order_by, "positive", "total", "snapshot_time").alias("snapshot"),
    )
    request_events = validate_requests(requests).select(
        "canonical",
        F.unix_micros("requested_at").alias("at"),
        "request_id",
        "keyword",
        "minutes",
        "is_valid",
    )
    timeline = materialize(
        snapshot_events.unionByName(request_events, allowMissingColumns=True)
    )
    # Snapshots have a null request_id, so they sort before requests with the same timestamp.
    forward_filled = with_running_aggregates(
        timeline,
        ["canonical"],
        ["at", "request_id", *order_by],
        {"snapshot": (F.max, "snapshot")},
    )
    matched = (
        forward_filled.filter(F.col("request_id").isNotNull())
        .drop(*order_by)
        .select("*", "snapshot.*")
    )
    return _build_responses(matched, F.timestamp_micros("at")).select(*RESPONSE_COLUMNS)


def lookup_trailing_window(mentions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each valid request, count the mentions created in the `minutes` before `requested_at`.

    The result is the keyword's running count at the end of the window minus the count just before its start.
    """
    canonical_mentions = evaluate_once(
        canonicalize_keywords(mentions), "canonical"
    ).filter(F.col("canonical") != "")
    # Keep the join after the aggregation, where even a hot keyword has only one row per second.
    counts = evaluate_once(
        tally(canonical_mentions, "canonical", F.col("created_utc").alias("second")),
        "canonical",
    )
    per_second = counts.join(
        _distinct_requested_keywords(requests), "canonical", "left_semi"
    )

    requested_at = epoch_seconds("requested_at")
    window_bounds = F.array(
        F.struct(F.floor(requested_at).alias("second"), F.lit(1).alias("sign")),
        F.struct(
            (F.ceil(requested_at) - F.col("minutes") * MINUTE - 1).alias("second"),
            F.lit(-1).alias("sign"),
        ),
    )
    valid_requests = validate_requests(requests).filter("is_valid")
    boundary_rows = valid_requests.select(
        "request_id", "keyword", "canonical", F.inline(window_bounds)
    )
    timeline = materialize(
        per_second.unionByName(boundary_rows, allowMissingColumns=True)
    )
    sums = {name: (F.sum, f"coalesce({name}, 0)") for name in ("positive", "total")}
    # Count rows have a null request_id, so they sort before boundary rows in the same second.
    boundary_totals = with_running_aggregates(
        timeline, ["canonical"], ["second", "request_id"], sums
    ).filter(F.col("request_id").isNotNull())
    differences = (F.sum(F.col(name) * F.col("sign")).alias(name) for name in sums)
    return with_percent_positive(
        boundary_totals.groupBy("request_id", "keyword").agg(*differences)
    )


def hit_rates(responses: DataFrame) -> DataFrame:
    """Return request counts by outcome, the hit rate and the most common spelling per canonical keyword."""
    status = F.col("status")
    outcomes = {
        "answered": status == "ok",
        "stale": status == "stale",
        "missing": status.isin("unknown", "empty"),
    }
    per_spelling = (
        responses.filter(status != "rejected")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("asked"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    return (
        canonicalize_keywords(per_spelling)
        .groupBy("canonical")
        .agg(
            F.sum("asked").alias("requests"),
            *(F.sum(name).alias(name) for name in outcomes),
            (F.sum("answered") / F.sum("asked")).alias("hit_rate"),
            F.min_by("keyword", F.struct(-F.col("asked"), "keyword")).alias(
                "top_spelling"
            ),
        )
    )


def _distinct_requested_keywords(requests: DataFrame) -> DataFrame:
    return (
        canonicalize_keywords(requests.select("keyword")).select("canonical").distinct()
    )


def _join_snapshots(
    validated: DataFrame, serving_table: DataFrame, requests: DataFrame
) -> DataFrame:
    """Left-join requests to the serving table. Hot keys are detected on the raw `requests`, which is cheaper."""
    counts = serving_table.select("canonical", "positive", "total", "snapshot_time")
    return HotKeys(canonicalize_keywords(requests), ["canonical"]).join(
        validated, counts, "left"
    )


def _build_responses(matched: DataFrame, now: Column) -> DataFrame:
    status = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col("total").isNull(), "unknown")
        .when(~is_fresh(now, "minutes"), "stale")
        .when(F.col("total") == 0, "empty")
        .otherwise("ok")
    )
    masked_counts = {
        name: F.expr(f"IF(status = 'ok', {name}, 0)") for name in ("positive", "total")
    }
    responses = with_sentiment_ratio(
        matched.withColumn("status", status).withColumns(masked_counts)
    )
    return responses.withColumnRenamed("total", "num_samples_total")
