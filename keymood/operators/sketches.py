"""Keyword metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymood.functions.sql_text import quote
from keymood.functions.times import utc_day
from keymood.operators.keyed import evaluate_once
from keymood.operators.mentions import named_author, tally
from keymood.operators.serving import canonicalize_keywords
from keymood.session import materialize

# A count-min sketch of this size overestimates by more than 1/10,000 of all mentions for under 1 in 10,000 keywords.
SKETCH_DEPTH, SKETCH_WIDTH = 5, 2**16

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def heavy_keywords(mentions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters with at least `min_share` of all mentions, without materializing the full vocabulary.

    A Misra-Gries summary of a few hundred counters finds all possible candidates. A second pass counts each
    candidate and groups the remaining keywords together, so the reported counts are exact.
    """
    candidates = mentions.freqItems(["keyword"], support=0.8 * min_share).first()[0]
    candidates_sql = ", ".join(map(quote, candidates)) or "NULL"
    counts = materialize(
        tally(
            mentions,
            F.expr(f"IF(keyword IN ({candidates_sql}), keyword, NULL)").alias(
                "keyword"
            ),
        )
    )
    return (
        counts.withColumn("all_mentions", counts.agg(F.sum("total")).scalar())
        .filter(
            F.col("keyword").isNotNull()
            & (F.col("total") >= min_share * F.col("all_mentions"))
        )
        .select(
            "keyword",
            *_alias_estimates(F.col("total"), F.col("positive")),
            "all_mentions",
        )
    )


def count_min_sketch(mentions: DataFrame) -> DataFrame:
    """Build a count-min sketch of canonical keywords with at most `SKETCH_DEPTH * SKETCH_WIDTH` cells.

    Sketches can be merged by summing their cells.
    """
    canonical_mentions = evaluate_once(
        canonicalize_keywords(mentions), "canonical"
    ).filter(F.col("canonical") != "")
    return tally(canonical_mentions.withColumn("cell", F.explode(_cells())), "cell")


def estimate_from_sketch(sketch: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate counts for each requested canonical keyword. The sketch never underestimates."""
    canonical_keywords = (
        canonicalize_keywords(requests.select("keyword").distinct())
        .select("canonical")
        .distinct()
    )
    requested_cells = canonical_keywords.filter(F.col("canonical") != "").withColumn(
        "cell", F.explode(_cells())
    )
    cell_counts = requested_cells.join(F.broadcast(sketch), "cell", "left").fillna(
        0, ["positive", "total"]
    )
    return cell_counts.groupBy("canonical").agg(
        *_alias_estimates(F.min("total"), F.min("positive"))
    )


def keyword_reach(mentions: DataFrame) -> DataFrame:
    """Count mentions and estimate distinct authors and subreddits per keyword."""
    return mentions.groupBy("keyword").agg(
        F.count("*").alias("total"),
        F.hll_sketch_estimate(_distinct_sketch(named_author())).alias(
            "authors_estimate"
        ),
        F.hll_sketch_estimate(_distinct_sketch(F.col("subreddit"))).alias(
            "subreddits_estimate"
        ),
    )


def daily_vocabulary_sketches(mentions: DataFrame) -> DataFrame:
    """Return the mention count and a HyperLogLog sketch of distinct keywords per day."""
    return mentions.groupBy(utc_day("created_utc").alias("day")).agg(
        F.count("*").alias("mentions"),
        _distinct_sketch(F.col("keyword")).alias("sketch"),
    )


def vocabulary_growth(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keyword counts using only the daily sketches."""
    # The unpartitioned window only processes one row of a few kilobytes per calendar day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "mentions",
        F.hll_sketch_estimate("sketch").alias("keywords_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def sentiment_quantiles(mentions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each keyword's 10th, 50th and 90th sentiment percentiles, with relative rank error 1/`accuracy`."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx("sentiment", list(probabilities.values()), accuracy)
    return mentions.groupBy("keyword").agg(
        F.count("*").alias("total"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def _cells() -> Column:
    """Return one cell index per row of the count-min sketch, using a different hash for each row."""
    sketch_rows = range(SKETCH_DEPTH)
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(i), "canonical"), F.lit(SKETCH_WIDTH))
            + i * SKETCH_WIDTH
            for i in sketch_rows
        )
    )


def _alias_estimates(total: Column, positive: Column) -> list[Column]:
    return [total.alias("total_estimate"), positive.alias("positive_estimate")]


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )
