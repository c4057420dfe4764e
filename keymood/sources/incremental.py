"""Tables that scheduled batch jobs update incrementally, without recomputing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions.times import utc_day
from keymood.operators.mentions import (
    sum_counts,
    get_latest_versions,
    keyword_mentions,
    tally,
    with_percent_positive,
)
from keymood.schemas import PROCESSED, PROCESSED_FIELDS
from keymood.sources.stored import BatchTable, KeyedTable


class ProcessedTable:
    """A table holding the latest processed record for each comment."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, f"{PROCESSED}, merge_number BIGINT, replaced BOOLEAN", ["id"]
        )

    def is_new(self) -> bool:
        return not self._table.batches()

    def merge(self, df: DataFrame) -> None:
        """Atomically upsert the latest record per id from a log of processed comments, writing only those rows."""
        batch_id = self._table.next_batch()
        changes_df = get_latest_versions(df, *PROCESSED_FIELDS[1:]).selectExpr(
            "*", f"{batch_id}L AS merge_number"
        )
        existing_ids_df = self._table.read().select("id", F.lit(True).alias("replaced"))
        self._table.upsert(changes_df.join(existing_ids_df, "id", "left"), batch_id)

    def read(self) -> DataFrame:
        """Return each record with its `merge_action` from the last merge: `inserted`, `updated` or `kept`."""
        is_unchanged = F.col("merge_number") < self._table.next_batch() - 1
        action = (
            F.when(is_unchanged, "kept")
            .when(F.col("replaced"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *PROCESSED_FIELDS, action.alias("merge_action")
        )


class DailyKeywordTotals:
    """Cumulative keyword counts, updated by idempotent daily loads.

    Each run stages the counts for unprocessed days, adds them to the totals, and records those days in a
    ledger. If a run is interrupted between these steps, the next run completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._loads = BatchTable(
            spark,
            f"{path}/loads",
            "day DATE, keyword STRING, positive BIGINT, total BIGINT",
        )
        self._ledger = BatchTable(spark, f"{path}/ledger", "day DATE")
        schema = (
            "keyword STRING, positive BIGINT, total BIGINT, percent_positive DOUBLE, "
            "first_day DATE, last_day DATE, active_days BIGINT"
        )
        self._totals = KeyedTable(spark, f"{path}/totals", schema, ["keyword"])

    def merge(self, df: DataFrame) -> None:
        """Merge the processed comments for one or more complete UTC days, skipping days already applied."""
        self._complete_runs()
        # One row per day is small enough to broadcast. Out-of-range timestamps all map to a null day.
        applied_days_df = F.broadcast(self.applied_days().toDF("applied"))
        dated_df = df.withColumn("day", utc_day("created_utc"))
        new_df = dated_df.join(
            applied_days_df, F.col("day").eqNullSafe(F.col("applied")), "left_anti"
        )
        self._loads.append(
            tally(keyword_mentions(new_df), "day", "keyword"), self._loads.next_batch()
        )
        self._complete_runs()

    def applied_days(self) -> DataFrame:
        """Return the latest version of the ledger, with one row per day included in the totals."""
        return self._ledger.read(self._ledger.batches()[-1:])

    def read(self) -> DataFrame:
        return self._totals.read()

    def _complete_runs(self) -> None:
        for batch_id in range(self._ledger.next_batch(), self._loads.next_batch()):
            daily_counts_df = self._loads.read([batch_id])
            self._add(daily_counts_df, batch_id)
            self._ledger.append(
                self.applied_days().union(daily_counts_df.select("day")).distinct(),
                batch_id,
            )

    def _add(self, daily_counts_df: DataFrame, batch_id: int) -> None:
        day = F.col("day")
        new_df = daily_counts_df.withColumns(
            {"first_day": day, "last_day": day, "active_days": F.lit(1)}
        ).drop("day")
        old_df = self._totals.read(
            before=batch_id, matching=daily_counts_df.select("keyword")
        ).drop("percent_positive")
        aggs = {
            "first_day": F.min("first_day"),
            "last_day": F.max("last_day"),
            "active_days": F.sum("active_days"),
        }
        self._totals.upsert(
            with_percent_positive(
                sum_counts(old_df.unionByName(new_df), "keyword", **aggs)
            ),
            batch_id,
        )
