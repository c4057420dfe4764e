"""Keyword sentiment rankings and robust metrics, computed from one row per comment and keyword."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions import text
from keymood.functions.measures import NEUTRAL, is_probability, wilson_lower_bound
from keymood.operators.keyed import top_per_group
from keymood.operators.mentions import get_latest_versions, named_author, tally
from keymood.operators.trends import Z_95


def rank_keywords_by_sentiment(
    comment_keywords: DataFrame, places: int = 50, z: float = Z_95
) -> DataFrame:
    """Rank the most positive and most negative keywords by Wilson lower bound, so rare keywords do not dominate."""
    votes_by_side = F.create_map(
        F.lit("best"),
        F.col("positive"),
        F.lit("worst"),
        F.col("total") - F.col("positive"),
    )
    scored = (
        tally(comment_keywords, "keyword")
        .select("keyword", "total", F.explode(votes_by_side).alias("side", "votes"))
        .filter(F.col("votes") > 0)
        .withColumn("lower_bound", wilson_lower_bound("votes", "total", z))
    )
    ranked = top_per_group(scored, ["side"], [F.desc("lower_bound"), "keyword"], places)
    return ranked.select("side", "place", "keyword", "votes", "total", "lower_bound")


def weighted_sentiment(comment_keywords: DataFrame) -> DataFrame:
    """Compute each keyword's positive share three ways: unweighted, vote-weighted, and with equal weight per author."""
    weight = F.greatest("score", F.lit(1)).cast("double")
    per_author = tally(
        comment_keywords,
        "keyword",
        named_author().alias("voice"),
        weight=F.sum(weight),
        positive_weight=F.sum(F.when(F.col("is_positive"), weight).otherwise(0.0)),
        controversial=F.count_if("controversiality"),
    )
    return per_author.groupBy("keyword").agg(
        F.sum("total").alias("total"),
        (F.sum("positive") / F.sum("total")).alias("plain_share"),
        (F.sum("positive_weight") / F.sum("weight")).alias("vote_share"),
        F.count("voice").alias("authors"),
        F.avg(
            F.when(F.col("voice").isNotNull(), F.col("positive") / F.col("total"))
        ).alias("author_share"),
        F.sum("controversial").alias("controversial"),
    )


def example_comments(comment_keywords: DataFrame, places: int = 3) -> DataFrame:
    """Return each keyword's most positive and most negative comments, breaking ties by highest score."""
    sentiment = F.col("sentiment")
    non_neutral = comment_keywords.filter(sentiment != NEUTRAL).withColumns(
        {
            "side": F.when(sentiment > NEUTRAL, "positive").otherwise("negative"),
            "strength": F.when(sentiment > NEUTRAL, sentiment).otherwise(-sentiment),
        }
    )
    ranked = top_per_group(
        non_neutral,
        ["keyword", "side"],
        [F.desc("strength"), F.desc_nulls_last("score"), "id"],
        places,
    )
    return ranked.select("keyword", "side", "place", "id", "sentiment", "score")


def find_lexicon_candidates(
    processed: DataFrame,
    lexicon: DataFrame,
    min_comments: int = 5,
    min_polarity: float = 0.5,
) -> DataFrame:
    """Find words to add to the lexicon, based on a strong positive or negative skew in their comments.

    Words that already have a polarity or intensity, or are stopwords, are excluded.
    """
    sentiment = F.col("sentiment")
    labelled = get_latest_versions(processed, "cleaned", "sentiment").filter(
        is_probability("sentiment")
    )
    words = F.array_distinct(F.expr(text.split_words_without_punctuation("cleaned")))
    positive_count = F.count_if(sentiment > NEUTRAL)
    negative_count = F.count_if(sentiment < NEUTRAL)
    candidates = (
        labelled.select(F.explode(words).alias("word"), "sentiment")
        .groupBy("word")
        .agg(
            F.count("*").alias("comment_count"),
            positive_count.alias("above"),
            negative_count.alias("below"),
            ((positive_count - negative_count) / F.count("*")).alias("lean"),
            F.avg(sentiment).alias("mean_sentiment"),
        )
        .filter(
            (F.col("comment_count") >= min_comments) & (F.abs("lean") >= min_polarity)
        )
    )
    has_role = (
        F.col("polarity_milli").isNotNull()
        | F.col("intensity_pct").isNotNull()
        | F.col("is_stopword")
    )
    return candidates.join(lexicon.filter(has_role), "word", "left_anti")
