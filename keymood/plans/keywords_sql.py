"""DuckDB reference queries for the batch keyword counts."""

from keymood.plans.common_sql import (
    COMMENT_KEYWORDS,
    COUNTS,
    MENTIONS,
    PERCENT_POSITIVE,
    canonicalize,
    explode_mentions,
    utc_day,
)
from keymood.plans.enrichment_sql import ENRICHED_COMMENTS

KEYWORD_SENTIMENT = f"""
SELECT keyword, {COUNTS}, {PERCENT_POSITIVE} FROM {explode_mentions(f"({ENRICHED_COMMENTS})")} GROUP BY keyword
"""

KEYWORD_MENTIONS = f"SELECT seq, pos, keyword, is_positive FROM {MENTIONS}"

KEYWORD_TOTALS = f"""
SELECT keyword, positive, total - positive AS negative, total, {PERCENT_POSITIVE}
FROM (SELECT keyword, {COUNTS} FROM {MENTIONS} GROUP BY keyword)
"""

CANONICAL_KEYWORD_TOTALS = f"""
SELECT canonical, count(DISTINCT id) FILTER (is_positive) AS positive, count(DISTINCT id) AS total,
       {PERCENT_POSITIVE}, count(DISTINCT keyword) AS spellings
FROM (SELECT *, {canonicalize("keyword")} AS canonical FROM {COMMENT_KEYWORDS})
WHERE canonical <> '' GROUP BY canonical
"""

RUNNING_KEYWORD_SENTIMENT = f"""
SELECT *, {PERCENT_POSITIVE} FROM (
    SELECT seq, pos, keyword, count(*) FILTER (is_positive) OVER so_far AS positive, count(*) OVER so_far AS total
    FROM {MENTIONS} WINDOW so_far AS (PARTITION BY keyword ORDER BY seq, pos)
)
"""

DAILY_MERGED_TOTALS = f"""
SELECT keyword, {COUNTS}, {PERCENT_POSITIVE},
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
FROM (SELECT *, {utc_day("created_utc")} AS day FROM {MENTIONS}) GROUP BY keyword
"""
