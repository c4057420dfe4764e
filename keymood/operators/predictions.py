"""Summary reports on the model prediction log, and evaluation against comment labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymood.functions.measures import NEUTRAL, cross_entropy, is_probability
from keymood.functions.times import HOUR, period_start, utc_day
from keymood.operators.mentions import get_latest_versions
from keymood.operators.running import with_running_aggregates
from keymood.operators.salting import HotKeys
from keymood.session import materialize


def prediction_hour() -> Column:
    return period_start("unix_seconds(predicted_at)", HOUR).alias("hour_start")


def recent_predictions(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest `limit` distinct predictions, ranked from 1 in `recency`."""
    # The latest `limit` distinct seconds contain at least `limit` predictions, so only those rows need deduplicating.
    seconds = predictions.select(
        F.unix_seconds("predicted_at").alias("second")
    ).distinct()
    cutoff = (
        seconds.orderBy(F.desc("second"))
        .limit(limit)
        .agg(F.timestamp_seconds(F.min("second")))
        .scalar()
    )
    order_by = [F.desc("predicted_at"), "id", "prediction_id"]
    latest = (
        predictions.filter(F.col("predicted_at") >= cutoff)
        .distinct()
        .orderBy(*order_by)
        .limit(limit)
    )
    recency = F.row_number().over(Window.orderBy(*order_by)).alias("recency")
    return latest.select(
        recency, "prediction_id", "id", "predicted_at", "sentiment", "confidence"
    )


def prediction_dashboard(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest predictions, each with summary metrics computed over all returned rows."""
    metrics = {
        name: metric.over(Window.partitionBy())
        for name, metric in _summary_metrics().items()
    }
    return recent_predictions(predictions, limit).withColumns(metrics)


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Compute summary metrics per model and hour over the whole prediction log."""
    metrics = (metric.alias(name) for name, metric in _summary_metrics().items())
    return (
        predictions.drop("id")
        .distinct()
        .groupBy("model_step", prediction_hour())
        .agg(*metrics)
    )


def join_predictions_with_labels(
    predictions: DataFrame, processed: DataFrame
) -> DataFrame:
    """Join each distinct prediction (`predicted`) to its comment's latest `label`, where both are in [0, 1]."""
    valid_predictions = (
        predictions.filter(is_probability("sentiment"))
        .withColumnRenamed("sentiment", "predicted")
        .drop("confidence")
    )
    labels = get_latest_versions(processed, F.col("sentiment").alias("label")).filter(
        is_probability("label")
    )
    return HotKeys(valid_predictions, ["id"]).join(valid_predictions.distinct(), labels)


def compute_log_loss(labelled_predictions: DataFrame) -> DataFrame:
    """Compute mean cross-entropy per model and day, and the minimum a perfect model would reach on the soft labels."""
    return labelled_predictions.groupBy(
        "model_step", utc_day("unix_seconds(predicted_at)").alias("day")
    ).agg(
        F.count("*").alias("pairs"),
        F.avg(cross_entropy("predicted", "label")).alias("loss"),
        F.avg(cross_entropy("label", "label")).alias("floor_loss"),
    )


def compute_calibration(
    labelled_predictions: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare mean prediction with mean label per model, in equal-width bins of predicted probability."""
    bin_index = F.least(
        F.floor(F.col("predicted") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return labelled_predictions.groupBy("model_step", bin_index.alias("band")).agg(
        F.count("*").alias("pairs"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("label").alias("mean_label"),
        F.avg((F.col("predicted") - F.col("label")) ** 2).alias("squared_error"),
    )


def compute_classification_metrics(labelled_predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix and exact ROC AUC per model. Neutral labels are counted but excluded from both.

    AUC is rank-based (Mann-Whitney U): each positive is credited for the negatives with a lower prediction,
    with ties counting as half.
    """
    label = F.col("label")
    counts_by_score = labelled_predictions.groupBy("model_step", "predicted").agg(
        F.count_if(label == NEUTRAL).alias("neutral"),
        F.count_if(label > NEUTRAL).alias("positives"),
        F.count_if(label < NEUTRAL).alias("negatives"),
    )
    ranked = with_running_aggregates(
        materialize(counts_by_score),
        ["model_step"],
        ["predicted"],
        {"beaten": (F.sum, "negatives")},
    )
    predicted_positive = F.col("predicted") >= NEUTRAL

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    # Cast to decimal because products of counts overflow 64 bits at a few billion predictions.
    doubled_u_statistic = F.sum(
        F.col("positives").cast("decimal(17,0)")
        * (2 * F.col("beaten") - F.col("negatives"))
    )
    return ranked.groupBy("model_step").agg(
        F.sum("neutral").alias("neutral"),
        sum_if(predicted_positive, "positives").alias("true_positive"),
        sum_if(predicted_positive, "negatives").alias("false_positive"),
        sum_if(~predicted_positive, "negatives").alias("true_negative"),
        sum_if(~predicted_positive, "positives").alias("false_negative"),
        F.try_divide(
            doubled_u_statistic.cast("double"),
            2.0 * F.sum("positives") * F.sum("negatives"),
        ).alias("auc"),
    )


def _summary_metrics() -> dict[str, Column]:
    return {
        "total_predictions": F.count("*"),
        "positive_share": F.avg(
            F.when(F.col("sentiment") > NEUTRAL, 1.0).otherwise(0.0)
        ),
        "avg_confidence": F.avg("confidence"),
    }
