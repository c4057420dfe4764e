"""DuckDB reference queries for the final state of the streaming counters."""

from keymood.plans.common_sql import (
    COUNTS,
    CURRENT_COMMENTS,
    MENTIONS,
    PERCENT_POSITIVE,
    explode_mentions,
    period_start,
)
from keymood.plans.keywords_sql import RUNNING_KEYWORD_SENTIMENT

KEYWORD_COUNTERS = f"""
SELECT keyword, {COUNTS}, {PERCENT_POSITIVE}, max(seq) AS last_seq, max(created_utc) AS last_utc
FROM {MENTIONS} GROUP BY keyword
"""

REVISED_TOTALS = f"SELECT keyword, {COUNTS}, {PERCENT_POSITIVE} FROM {explode_mentions(CURRENT_COMMENTS)} GROUP BY keyword"

KEYWORD_CHANGELOG = f"""
SELECT history.*, created_utc AS snapshot_time
FROM ({RUNNING_KEYWORD_SENTIMENT}) history JOIN processed_comments USING (seq)
"""

SLIDING_SENTIMENT = f"""
SELECT keyword, window_start, {COUNTS}, {PERCENT_POSITIVE}
FROM (SELECT *, {period_start("created_utc", 900)} - unnest([0, 900, 1800, 2700]) AS window_start FROM {MENTIONS})
GROUP BY keyword, window_start
"""

KEYWORD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY keyword ORDER BY created_utc) AS gap FROM {MENTIONS}
)
SELECT keyword, min(created_utc) AS first_utc, max(created_utc) AS last_utc, {COUNTS}
FROM (SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY keyword ORDER BY created_utc) AS spell FROM gaps)
GROUP BY keyword, spell
"""
