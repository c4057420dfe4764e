"""Model quality monitoring that joins a prediction stream with a label stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.functions.measures import cross_entropy, is_probability
from keymood.functions.times import HOUR, epoch_seconds
from keymood.operators.predictions import prediction_hour
from keymood.operators.salting import salted_join
from keymood.session import cached
from keymood.sources.stored import KeyedTable
from keymood.streaming.runner import Run

_PREDICTION_SCHEMA = "prediction_id BIGINT, id STRING, model_step BIGINT, predicted DOUBLE, predicted_at TIMESTAMP"
_PREDICTION_FIELDS = ("prediction_id", "id", "model_step", "predicted", "predicted_at")
_LABEL_SCHEMA = "label DOUBLE, created_utc BIGINT"


class PredictionLoss:
    """Tracks mean cross-entropy per model and hour for predictions made within `max_delay` seconds of their comment.

    Each comment uses the first valid label in its log. Predictions and labels can arrive in either order and
    arbitrarily late, so this avoids stream-stream join state, which a watermark would have to expire. Instead,
    each micro-batch looks up its keys in three tables: labels, seen prediction ids and pending predictions.
    """

    def __init__(self, spark: SparkSession, output: str, max_delay: int = HOUR):
        schema = "model_step BIGINT, hour_start BIGINT, matched BIGINT, loss DOUBLE"
        self.table = KeyedTable(
            spark, f"{output}/hourly_loss", schema, ["model_step", "hour_start"]
        )
        self._labels = KeyedTable(
            spark, f"{output}/labels", f"id STRING, {_LABEL_SCHEMA}", ["id"]
        )
        self._seen = KeyedTable(
            spark, f"{output}/seen", "prediction_id BIGINT", ["prediction_id"]
        )
        self._waiting = KeyedTable(
            spark, f"{output}/waiting", _PREDICTION_SCHEMA, ["id", "prediction_id"]
        )
        self._max_delay = max_delay

    def start(
        self, predictions: DataFrame, processed: DataFrame, run: Run
    ) -> StreamingQuery:
        is_valid = is_probability("sentiment")
        valid_predictions = (
            predictions.filter(is_valid)
            .withColumnRenamed("sentiment", "predicted")
            .select(*_PREDICTION_FIELDS)
        )
        valid_labels = processed.filter(is_valid).select(
            "id", "seq", "created_utc", F.col("sentiment").alias("label")
        )
        events = valid_predictions.unionByName(valid_labels, allowMissingColumns=True)
        return run.for_each_batch(events, self._update, self._labels)

    def _update(self, events: DataFrame, batch_id: int) -> None:
        """Join predictions to labels, counting each pair in the first micro-batch where both are available."""
        with cached(events), cached(self._labels_for(events, batch_id)) as labels:
            new_labels = labels.filter("is_new").drop("is_new")
            incoming = events.dropna(subset="prediction_id").select(*_PREDICTION_FIELDS)
            seen_ids = self._seen.read(
                before=batch_id, matching=incoming.select("prediction_id")
            )
            unseen = (
                incoming.distinct()
                .join(seen_ids, "prediction_id", "left_anti")
                .withColumn("waited", F.lit(False))
            )
            newly_labelled = self._waiting.read(
                before=batch_id, matching=new_labels.select("id")
            )
            with (
                cached(
                    unseen.unionByName(newly_labelled.withColumn("waited", F.lit(True)))
                ) as predictions,
                cached(salted_join(predictions, labels, ["id"], "left")) as joined,
            ):
                self._labels.upsert(new_labels, batch_id)
                self._seen.upsert(
                    joined.filter("NOT waited").select("prediction_id"), batch_id
                )
                changes = joined.filter("waited OR label IS NULL").selectExpr(
                    *_PREDICTION_FIELDS, "waited AS deleted"
                )
                self._waiting.upsert(changes, batch_id)
                self._count(joined, batch_id)

    def _labels_for(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the earliest label, if any, for each comment in the batch. `is_new` flags labels not yet stored."""
        stored = self._labels.read(
            before=batch_id, matching=events.select("id").distinct()
        )
        incoming = events.dropna(subset="seq").select(*stored.columns, "seq")
        # Stored labels take precedence because their null seq sorts first.
        earliest = F.min(F.struct("seq", "label", "created_utc")).alias("earliest")
        labels = (
            stored.unionByName(incoming, allowMissingColumns=True)
            .groupBy("id")
            .agg(earliest)
        )
        return labels.selectExpr(
            "id",
            "earliest.label",
            "earliest.created_utc",
            "earliest.seq IS NOT NULL AS is_new",
        )

    def _count(self, joined: DataFrame, batch_id: int) -> None:
        delay = epoch_seconds("predicted_at") - F.col("created_utc")
        loss = F.avg(cross_entropy("predicted", "label"))
        on_time_groups = joined.filter(delay.between(0, self._max_delay)).groupBy(
            "model_step", prediction_hour()
        )
        with cached(
            on_time_groups.agg(F.count("*").alias("matched"), loss.alias("loss"))
        ) as batch_metrics:
            stored = self.table.read(
                before=batch_id, matching=batch_metrics.select(*self.table.keys)
            )
            weighted_loss = F.sum(F.col("loss") * F.col("matched")) / F.sum("matched")
            grouped = stored.unionByName(batch_metrics).groupBy(*self.table.keys)
            self.table.upsert(
                grouped.agg(
                    F.sum("matched").alias("matched"), weighted_loss.alias("loss")
                ),
                batch_id,
            )
