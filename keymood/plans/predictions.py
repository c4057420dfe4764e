"""Jobs that report on the prediction log and evaluate the logged models."""

from pyspark.sql import DataFrame, SparkSession

from keymood.operators import predictions
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.encoding import processed_messages
from keymood.schemas import TABLES
from keymood.session import new_scratch_path
from keymood.sources.stored import BatchTable
from keymood.sources.tables import read_table
from keymood.sources.topics import FileTopic
from keymood.streaming.monitoring import PredictionLoss
from keymood.streaming.runner import Run, split_by_range


def prediction_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest 100 predictions for the dashboard, with their count, positive rate and mean confidence."""
    return predictions.prediction_dashboard(_log(spark, tables_dir))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute prediction count, positive rate and mean confidence per model and hour over the full log."""
    return predictions.prediction_summary(_log(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each logged model's daily mean cross-entropy against the labels."""
    return predictions.compute_log_loss(_read_labelled_predictions(spark, tables_dir))


def prediction_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each logged model's calibration across ten probability bins."""
    return predictions.compute_calibration(
        _read_labelled_predictions(spark, tables_dir)
    )


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute classification and ranking metrics for each logged model against the labels."""
    return predictions.compute_classification_metrics(
        _read_labelled_predictions(spark, tables_dir)
    )


def stream_prediction_loss(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Replay predictions and labels as two streams and return the monitor's hourly loss table."""
    output = output or new_scratch_path(spark, "prediction_loss")
    prediction_table = BatchTable(
        spark, f"{output}/predictions", TABLES["prediction_log"]
    )
    processed_topic = FileTopic(spark, f"{output}/processed")
    monitor = PredictionLoss(spark, output)
    run = Run(f"{output}/checkpoint")
    batches = zip(
        split_by_range(_log(spark, tables_dir), "prediction_id"),
        split_by_range(read_table(spark, tables_dir, "processed_comments"), "seq"),
    )
    for batch_id, (new_predictions, new_comments) in enumerate(batches):
        prediction_table.append(new_predictions, batch_id)
        processed_topic.publish(processed_messages(new_comments), batch_id)
        monitor.start(
            prediction_table.follow(),
            decode_processed_messages(processed_topic.follow()),
            run,
        ).awaitTermination()
    return monitor.table.read()


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def _read_labelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    processed_log = read_table(spark, tables_dir, "processed_comments")
    return predictions.join_predictions_with_labels(
        _log(spark, tables_dir), processed_log
    )
