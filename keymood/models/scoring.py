"""Score comments with a sentiment model and evaluate it against their labels."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keymood.functions.measures import NEUTRAL, logit_cross_entropy, percent, sigmoid
from keymood.models.network import SentimentNetwork
from keymood.models.versions import NoModelError, load_weights
from keymood.models.wordpiece import Vocabulary
from keymood.operators.cleaning import clean_text
from keymood.operators.mentions import (
    classify_sentiment,
    explode_keywords,
    filter_scorable_rows,
    tally,
    filter_training_rows,
    with_percent_positive,
)
from keymood.operators.word_lists import WordLists
from keymood.sources.tables import read_table

HOLDOUT_MODULUS = 5


class SentimentModel(Protocol):
    def with_logit(
        self, df: DataFrame, output_col: str = "logit", precise: bool = True
    ) -> DataFrame:
        """Add the log-odds that the text in `cleaned` is positive.

        If `precise` is false, a model may trade accuracy beyond six decimals for speed, but must preserve the sign.
        """


def read_network(spark: SparkSession, tables_dir: str) -> SentimentNetwork:
    """Load the network from `model_checkpoints` and `subword_vocab`.

    Uses the best saved version, falling back to the latest and then the final one.
    """
    weights = load_weights(read_table(spark, tables_dir, "model_checkpoints"))
    return SentimentNetwork(
        weights, Vocabulary(read_table(spark, tables_dir, "subword_vocab"))
    )


def labelled_examples(processed: DataFrame) -> DataFrame:
    """Return the training rows with `label` and `held_out`, set when `created_utc` is a multiple of five."""
    examples = filter_training_rows(processed).withColumnRenamed("sentiment", "label")
    return examples.withColumn("held_out", F.col("created_utc") % HOLDOUT_MODULUS == 0)


def score_comments(
    processed: DataFrame, model: SentimentModel, precise: bool = True
) -> DataFrame:
    """Return the rows that have cleaned text, with the predicted `probability` of positive sentiment."""
    return _with_probability(filter_scorable_rows(processed), model, precise)


def predict_texts(
    df: DataFrame, word_lists: WordLists, model: SentimentModel, input_col: str = "body"
) -> DataFrame:
    """Clean and score free text, adding `sentiment`, `confidence` and `verdict`. Rows without text are dropped."""
    scored = _with_probability(
        clean_text(df.filter(F.col(input_col) != ""), word_lists, input_col), model
    )
    classified = classify_sentiment(
        scored.withColumnRenamed("probability", "sentiment"), inclusive=False
    )
    return classified.withColumns(
        {
            "confidence": F.greatest("sentiment", 1 - F.col("sentiment")),
            "verdict": F.when(F.col("is_positive"), "Positive").otherwise("Negative"),
        }
    ).drop("cleaned", "is_positive")


def model_mentions(processed: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per keyword mention, with `is_positive` set to the model's prediction for the comment."""
    scored = score_comments(processed.filter("nouns != ''"), model, precise=False)
    return explode_keywords(classify_sentiment(scored, "probability"))


def compare_model_to_labels(processed: DataFrame, model: SentimentModel) -> DataFrame:
    """Count each keyword's positive mentions by stored label and by prediction, and the mentions where they differ."""
    label_positive = F.col("sentiment") >= NEUTRAL
    model_positive = F.col("is_positive")
    counts = (
        model_mentions(filter_training_rows(processed), model)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("total"),
            F.count_if(label_positive).alias("label_positive"),
            F.count_if(model_positive).alias("model_positive"),
            F.count_if(label_positive != model_positive).alias("flipped"),
        )
    )
    return counts.withColumns(
        {
            f"{side}_percent": percent(f"{side}_positive", "total")
            for side in ("label", "model")
        }
    )


def recount_keywords(processed: DataFrame, model: SentimentModel) -> DataFrame:
    """Recompute keyword counts from model predictions, including how often they agree with non-neutral labels."""
    non_neutral = F.col("sentiment") != NEUTRAL
    matches_label = F.col("is_positive") == (F.col("sentiment") >= NEUTRAL)
    metrics = {
        "opinionated": F.count_if(non_neutral),
        "agreeing": F.count_if(non_neutral & matches_label),
    }
    counts = with_percent_positive(
        tally(
            model_mentions(filter_training_rows(processed), model), "keyword", **metrics
        )
    )
    return counts.select("keyword", "positive", "total", "percent_positive", *metrics)


def rank_versions(
    versions: DataFrame, vocabulary: Vocabulary, examples: DataFrame
) -> DataFrame:
    """Evaluate every saved network version on rows of `cleaned` and `label`, with its one-based rank in `place`.

    Versions are ranked by ascending loss. If there are no examples, the one with the most training steps ranks first.
    """
    metadata = versions.select("slot", "step", "loss").collect()
    if not metadata:
        raise NoModelError("there is no saved model version to rank")

    def build_metrics(
        index: int, slot: str, step: int, recorded_loss: float | None
    ) -> Column:
        return F.struct(
            F.lit(slot).alias("slot"),
            F.lit(step).cast("bigint").alias("step"),
            F.lit(recorded_loss).cast("double").alias("recorded_loss"),
            F.count("*").alias("examples"),
            F.avg(logit_cross_entropy(f"logits[{index}]", "label")).alias("loss"),
        )

    networks = [
        SentimentNetwork(load_weights(versions, [version.slot]), vocabulary)
        for version in metadata
    ]
    metrics = F.array(
        *(build_metrics(index, *version) for index, version in enumerate(metadata))
    ).alias("figures")
    scored = SentimentNetwork.with_logits(examples, networks, "logits", precise=False)
    evaluated = scored.agg(metrics).select(F.inline("figures"))
    step_order = F.when(F.col("loss").isNull(), -F.col("step")).otherwise(F.col("step"))
    return evaluated.withColumn(
        "place", F.row_number().over(Window.orderBy("loss", step_order, "slot"))
    )


def _with_probability(
    df: DataFrame, model: SentimentModel, precise: bool = True
) -> DataFrame:
    return (
        model.with_logit(df, precise=precise)
        .withColumn("probability", sigmoid("logit"))
        .drop("logit")
    )
