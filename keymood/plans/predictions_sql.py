"""DuckDB SQL equivalents of the prediction reports."""

from keymood.plans.common_sql import CURRENT_COMMENTS, period_start, utc_day

_LOG = "(SELECT DISTINCT *, epoch_us(predicted_at) / 1e6 AS predicted_utc FROM prediction_log)"
_HOUR = f"{period_start('predicted_utc', 3600)} AS hour_start"
_IS_POSITIVE = "if(sentiment > 0.5, 1, 0)"


def _join_with_labels(comments: str) -> str:
    return f"""(
        SELECT model_step, predicted_utc, created_utc, logged.sentiment AS p, labelled.sentiment AS y
        FROM {_LOG} logged JOIN {comments} labelled USING (id)
        WHERE p BETWEEN 0 AND 1 AND y BETWEEN 0 AND 1
    )"""


def _mean_loss(probability: str) -> str:
    clamped = f"least(greatest({probability}, 1e-7), 0.9999999)"
    return f"avg(-y * ln({clamped}) - (1 - y) * ln(1 - {clamped}))"


RECENT_PREDICTIONS = f"""
SELECT (row_number() OVER (ORDER BY predicted_at DESC, id, prediction_id))::INT AS recency,
       prediction_id, id, predicted_at, sentiment, confidence
FROM {_LOG} QUALIFY recency <= 100
"""

PREDICTION_DASHBOARD = f"""
SELECT *, count(*) OVER () AS total_predictions, avg({_IS_POSITIVE}) OVER () AS positive_share,
       avg(confidence) OVER () AS avg_confidence
FROM ({RECENT_PREDICTIONS})
"""

PREDICTION_SUMMARY = f"""
SELECT model_step, {_HOUR}, count(*) AS total_predictions, avg({_IS_POSITIVE}) AS positive_share,
       avg(confidence) AS avg_confidence
FROM {_LOG} GROUP BY ALL
"""

DAILY_LOG_LOSS = f"""
SELECT model_step, {utc_day("predicted_utc")} AS day, count(*) AS pairs,
       {_mean_loss("p")} AS loss, {_mean_loss("y")} AS floor_loss
FROM {_join_with_labels(CURRENT_COMMENTS)} GROUP BY ALL
"""

CALIBRATION = f"""
SELECT model_step, least(floor(10 * p), 9)::INT AS band, count(*) AS pairs,
       avg(p) AS mean_predicted, avg(y) AS mean_label, avg((p - y) * (p - y)) AS squared_error
FROM {_join_with_labels(CURRENT_COMMENTS)} GROUP BY ALL
"""

AGREEMENT = f"""
WITH ranked AS (
    SELECT *, (rank() OVER by_prediction + count(*) OVER by_prediction) / 2 AS mid_rank
    FROM {_join_with_labels(CURRENT_COMMENTS)} WINDOW by_prediction AS (PARTITION BY model_step, y = 0.5 ORDER BY p)
)
SELECT * EXCLUDE (positives, negatives, rank_sum),
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model_step, count(*) FILTER (y = 0.5) AS neutral,
           count(*) FILTER (y > 0.5 AND p >= 0.5) AS true_positive,
           count(*) FILTER (y < 0.5 AND p >= 0.5) AS false_positive,
           count(*) FILTER (y < 0.5 AND p < 0.5) AS true_negative,
           count(*) FILTER (y > 0.5 AND p < 0.5) AS false_negative,
           count(*) FILTER (y > 0.5) AS positives, count(*) FILTER (y < 0.5) AS negatives,
           sum(mid_rank) FILTER (y > 0.5) AS rank_sum
    FROM ranked GROUP BY model_step
)
"""

_FIRST_LABELS = """(
    SELECT * FROM processed_comments WHERE sentiment BETWEEN 0 AND 1 QUALIFY seq = min(seq) OVER (PARTITION BY id)
)"""

HOURLY_LIVE_LOSS = f"""
SELECT model_step, {_HOUR}, count(*) AS matched, {_mean_loss("p")} AS loss
FROM {_join_with_labels(_FIRST_LABELS)} WHERE predicted_utc - created_utc BETWEEN 0 AND 3600 GROUP BY ALL
"""
