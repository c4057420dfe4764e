"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its target share of the mixture.
Each document's copy count is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash
of its id. The mixture therefore depends only on the data and the seed, not on partitioning or task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.llm.frames import join_lookup_table
from keymood.session import materialize, shuffle_partitions, create_small_df


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return `source`, `size`, `target_share` and `rate` for every source. Null is treated as a regular source.

    Sizes are in characters, plus one per document for its end marker. Shares are `weights` normalised over the sources
    present; unlisted sources get zero. Without `weights`, shares are proportional to size raised to `exponent`, which
    upsamples small sources. The mixture's expected size is `epochs` times the corpus size.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    sizes_df = docs.groupBy(F.col("source").cast("string").alias("source")).agg(size)
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", exponent))
    else:
        weight_rows = [
            {"listed": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        lookup_df = create_small_df(
            docs.sparkSession, weight_rows, "listed STRING, weight DOUBLE"
        )
        weighted_df = sizes_df.join(
            lookup_df, F.col("source").eqNullSafe(F.col("listed")), "left"
        ).fillna({"weight": 0.0})
    weighted_df = materialize(weighted_df)
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return weighted_df.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample rows at the rates from `compute_sampling_rates` and shuffle the result globally.

    Adds the source's `target_share` and `rate`, a zero-based `copy` index, and the sort key `shuffle_key`.
    Rows with the same id and source get the same copy count. Rows with a null id are sampled by a hash of their text.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_key, F.lit(seed)), 12) + 0.5) / 2**52
    source_key = F.xxhash64(F.col("source").cast("string"))
    joined_df = join_lookup_table(
        docs, source_key, rates.select(source_key.alias("key"), "target_share", "rate")
    )
    copy_indices = F.array_remove(
        F.sequence(F.lit(-1), poisson_quantile(F.col("rate"), uniform) - 1), -1
    )
    sampled_df = joined_df.filter("rate > 0").withColumn(
        "copy", F.explode(copy_indices)
    )
    keyed_df = sampled_df.withColumn(
        "shuffle_key", F.xxhash64(doc_key, F.lit(seed), "copy")
    )
    return _sort_by_hash(keyed_df, "shuffle_key")


def _sort_by_hash(df: DataFrame, key_col: str) -> DataFrame:
    """Sort globally by a uniform 64-bit key. Equal-width ranges give balanced partitions without a sampling pass."""
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright(key_col, 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        key_col
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`, for a positive `mean`.

    Terms are computed in log space to avoid underflow for large means. The search stops where the tail
    probability falls below double-precision machine epsilon.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc["reached"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / count)).alias("log_term"),
            cdf.alias("reached"),
            F.when(cdf < probability, count).otherwise(acc["count"]).alias("count"),
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 10).cast("int"))
    initial_state = F.struct(
        (-mean).alias("log_term"), F.lit(0.0).alias("reached"), F.lit(0).alias("count")
    )
    return F.aggregate(counts, initial_state, accumulate_cdf)["count"]
