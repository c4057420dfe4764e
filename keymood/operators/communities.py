"""Keyword sentiment within and across communities."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions.measures import NEUTRAL, is_probability, percent
from keymood.functions.times import utc_day
from keymood.operators.keyed import evaluate_once, top_per_group
from keymood.operators.mentions import (
    sum_counts,
    get_latest_versions,
    named_author,
    tally,
    with_percent_positive,
)
from keymood.operators.salting import HotKeys, salted_join
from keymood.operators.serving import canonicalize_keywords
from keymood.session import materialize, ensure_min_partitions

_ROLLUP_LEVELS = {"day": ["subreddit", "day"], "subreddit": ["subreddit"], "all": []}

# Hot-key threshold for high fan-out joins, where even a key with few input rows causes skew.
_ROWS_PER_FAN_OUT = 200


def top_keywords(mentions: DataFrame, places: int = 10) -> DataFrame:
    """Return each community's most mentioned keywords, with their community and overall percent positive."""
    counts = materialize(tally(mentions, "subreddit", "keyword"))
    overall = sum_counts(counts, "keyword").select(
        "keyword", percent("positive", "total").alias("overall_percent")
    )
    ranked = top_per_group(
        counts.dropna(subset="subreddit"),
        ["subreddit"],
        [F.desc("total"), "keyword"],
        places,
    )
    return with_percent_positive(
        HotKeys(counts, ["keyword"]).join(ranked, overall)
    ).select(
        "subreddit",
        "place",
        "keyword",
        "positive",
        "total",
        "percent_positive",
        "overall_percent",
    )


def sentiment_rollup(processed: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment of the latest comment versions by community and day, by community, and overall."""
    latest = get_latest_versions(
        processed,
        "subreddit",
        utc_day("created_utc").alias("day"),
        named_author().alias("author"),
        F.when(is_probability("sentiment"), F.col("sentiment")).alias("label"),
    )
    label = F.col("label")
    metrics = [
        F.count("*").alias("comment_count"),
        F.count_distinct("author").alias("authors"),
        F.count_if(label > NEUTRAL).alias("above"),
        F.count_if(label == NEUTRAL).alias("neutral"),
        F.count_if(label < NEUTRAL).alias("below"),
        F.avg(label).alias("mean_sentiment"),
    ]
    # Unlike `rollup`, separate aggregations return the overall row even for empty input. They share one shuffle.
    levels = (
        latest.groupBy(*keys).agg(*metrics).select(F.lit(level).alias("level"), "*")
        for level, keys in _ROLLUP_LEVELS.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def community_preferences(
    requests: DataFrame, mentions: DataFrame, min_mentions: int = 5
) -> DataFrame:
    """For each compared keyword pair, count the communities where each keyword has the higher positive rate.

    Only communities with at least `min_mentions` of both are included. The join starts from the keyword
    with fewer communities, so comparing against a widely discussed keyword adds no fan-out.
    """
    variant_counts = canonicalize_keywords(
        tally(mentions.dropna(subset="subreddit"), "subreddit", "keyword")
    )
    counts = materialize(
        sum_counts(variant_counts, "canonical", "subreddit").filter(
            F.col("total") >= min_mentions
        )
    )
    pairs = ensure_min_partitions(materialize(_compared_pairs(requests, counts)))

    def alias_counts(side: str) -> DataFrame:
        count_exprs = (
            f"{column}::DECIMAL(18, 0) AS {side}_{column}"
            for column in ("positive", "total")
        )
        return counts.selectExpr(f"canonical AS {side}", "subreddit", *count_exprs)

    with_narrow = HotKeys(pairs, ["narrow"], _ROWS_PER_FAN_OUT).join(
        pairs, alias_counts("narrow"), "left"
    )
    # Pairs with no community have a null join key; fill it with a placeholder that spreads them across partitions.
    keyed_pairs = with_narrow.withColumn("subreddit", F.coalesce("subreddit", "narrow"))
    rate_diff_sign = "sign(narrow_positive * wide_total - wide_positive * narrow_total)"
    outcomes = salted_join(
        keyed_pairs, alias_counts("wide"), ["wide", "subreddit"], "left"
    ).selectExpr(
        "least(narrow, wide) AS keyword_a",
        "greatest(narrow, wide) AS keyword_b",
        "comparisons",
        f"IF(narrow < wide, 1, -1) * {rate_diff_sign} AS a_lead",
    )
    outcome = F.col("a_lead")
    return outcomes.groupBy("keyword_a", "keyword_b", "comparisons").agg(
        F.count(outcome).alias("shared"),
        F.count_if(outcome > 0).alias("a_wins"),
        F.count_if(outcome < 0).alias("b_wins"),
        F.count_if(outcome == 0).alias("draws"),
    )


def _compared_pairs(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Count comparisons per pair of canonical keywords. `narrow` occurs in no more communities than `wide`."""
    normalized = canonicalize_keywords(requests.dropna(subset="comparison_id")).select(
        "comparison_id", "canonical"
    )
    valid = evaluate_once(normalized, "canonical").filter(F.col("canonical") != "")
    with_counts = HotKeys(valid, ["canonical"]).join(
        valid.distinct(), counts.groupBy("canonical").count(), "left"
    )
    terms = materialize(
        with_counts.select(
            "comparison_id", F.struct("count", "canonical").alias("term")
        )
    )
    join_sides = ensure_min_partitions(terms).toDF("comparison_id", "one"), terms.toDF(
        "comparison_id", "other"
    )
    return (
        HotKeys(terms, ["comparison_id"], _ROWS_PER_FAN_OUT)
        .join(*join_sides)
        .filter("one < other")
        .groupBy(
            F.col("one.canonical").alias("narrow"),
            F.col("other.canonical").alias("wide"),
        )
        .agg(F.count("*").alias("comparisons"))
    )
