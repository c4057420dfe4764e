"""DuckDB reference queries for the enrichment jobs."""

from keymood.plans.common_sql import CURRENT_COMMENTS, utc_day
from keymood.plans.text_sql import ANALYSED_TEXT

_ANALYSED = f"raw_comments JOIN ({ANALYSED_TEXT}) USING (seq)"

ENRICHED_COMMENTS = f"SELECT * EXCLUDE (body) FROM {_ANALYSED} WHERE body NOT IN ('[deleted]', '[removed]')"

LATEST_ENRICHED_VERSIONS = f"""
SELECT id, * EXCLUDE (id) FROM ({ENRICHED_COMMENTS}) QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

ENRICHMENT_FUNNEL = f"""
SELECT {utc_day("created_utc")} AS day, count(*) AS messages, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (body IS NULL) AS null_body,
       count(*) FILTER (body = '[deleted]') AS deleted,
       count(*) FILTER (body = '[removed]') AS removed,
       count(*) FILTER (is_kept AND cleaned = '') AS emptied,
       count(*) FILTER (is_kept AND cleaned <> '' AND nouns = '') AS no_nouns,
       count(*) FILTER (is_kept AND nouns <> '') AS counted,
       count(*) FILTER (is_kept AND nouns <> '' AND sentiment = 0.5) AS neutral
FROM (SELECT *, body NOT IN ('[deleted]', '[removed]') AS is_kept FROM {_ANALYSED})
GROUP BY ALL
"""

COMPACTED_LOG = """
SELECT id, * EXCLUDE (id), count(*) OVER (PARTITION BY id) AS versions
FROM processed_comments QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

MERGED_COMMENTS = f"""
SELECT * EXCLUDE (seq, is_change),
       CASE WHEN NOT is_change THEN 'kept' WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (
    SELECT *, true AS is_change FROM ({LATEST_ENRICHED_VERSIONS})
    UNION ALL BY NAME
    SELECT *, false AS is_change FROM {CURRENT_COMMENTS}
)
QUALIFY is_change = max(is_change) OVER (PARTITION BY id)
"""
