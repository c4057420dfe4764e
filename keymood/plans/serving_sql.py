"""DuckDB SQL equivalents of the serving and lookup jobs."""

from keymood.plans.common_sql import (
    MENTIONS,
    PERCENT_POSITIVE,
    QUOTED_DECIMAL,
    QUOTED_INTEGER,
    canonicalize,
    json_fields,
    json_integer,
    json_string,
    percent,
)

DECODED_SNAPSHOTS = f"""
SELECT * FROM (
    SELECT seq,
           if(fields['keyword'] IS NULL, '', {json_string("keyword")}) AS keyword,
           if(fields['positive'] IS NULL, 0, {json_integer("positive", QUOTED_INTEGER)}) AS positive,
           if(fields['total'] IS NULL, 0, {json_integer("total", QUOTED_INTEGER)}) AS total,
           CASE WHEN stamp IS NULL THEN epoch_us(received_at) / 1e6
                WHEN stamp.kind = 'number' OR regexp_full_match(stamp.content, '{QUOTED_DECIMAL}')
                THEN try_cast(stamp.content AS DOUBLE) END AS snapshot_time
    FROM snapshot_messages
    JOIN (SELECT *, fields['timestamp'] AS stamp FROM {json_fields("snapshot_messages", "seq", "payload")}) USING (seq)
) WHERE COLUMNS(*) IS NOT NULL
"""

_SNAPSHOTS = (
    f"(SELECT {canonicalize('keyword')} AS canonical, * FROM ({DECODED_SNAPSHOTS}))"
)
_END_OF_LOG = "(SELECT max(received_at) FROM snapshot_messages)"
_REQUESTS = f"""(
    SELECT DISTINCT *, {canonicalize("keyword")} AS canonical, coalesce(max_age_minutes, 60)::BIGINT AS max_age
    FROM lookup_requests
)"""

CANONICAL_FORMS = (
    f"SELECT DISTINCT keyword, canonical FROM {_REQUESTS} WHERE keyword IS NOT NULL"
)

SERVING_TABLE_WITH_UPDATES = f"""
SELECT *, count(*) OVER (PARTITION BY canonical) AS updates
FROM {_SNAPSHOTS} QUALIFY seq = max(seq) OVER (PARTITION BY canonical)
"""

SERVING_TABLE = f"SELECT * EXCLUDE (updates) FROM ({SERVING_TABLE_WITH_UPDATES})"

FRESH_SNAPSHOTS = f"""
SELECT canonical, positive, total, {PERCENT_POSITIVE}, snapshot_time
FROM ({SERVING_TABLE}) WHERE snapshot_time >= (epoch_us({_END_OF_LOG}) - 3600000000) / 1e6
"""


def _lookup_answers(join_clause: str, as_of: str) -> str:
    """Build the lookup results query from a join of relations aliased `request` and `served`."""
    return f"""
    SELECT request_id, keyword, status, if(status = 'ok', positive, 0) AS positive,
           if(status = 'ok', total - positive, 0) AS negative,
           if(status = 'ok', {percent("positive", "total")}, NULL) AS percent_positive,
           if(status = 'ok', total, 0) AS num_samples_total
    FROM (
        SELECT request_id, request.keyword, positive, total,
               CASE WHEN coalesce(request.keyword, '') = '' OR max_age NOT BETWEEN 1 AND 1440 THEN 'rejected'
                    WHEN total IS NULL THEN 'unknown'
                    WHEN snapshot_time < (epoch_us({as_of}) - 60000000 * max_age) / 1e6 THEN 'stale'
                    WHEN total = 0 THEN 'empty' ELSE 'ok' END AS status
        FROM {join_clause}
    )"""


def _current_answers(requests: str) -> str:
    return _lookup_answers(
        f"{requests} request LEFT JOIN ({SERVING_TABLE}) served USING (canonical)",
        _END_OF_LOG,
    )


LOOKUP_ANSWERS = _current_answers(_REQUESTS)

KEYWORD_COMPARISONS = f"""
SELECT comparison_id, (row_number() OVER (PARTITION BY comparison_id ORDER BY request_id))::INT AS term_no,
       keyword, status, coalesce(percent_positive, 0) AS percent_positive, num_samples_total
FROM ({_current_answers(f"(SELECT * REPLACE (60::BIGINT AS max_age) FROM {_REQUESTS})")})
JOIN (SELECT DISTINCT request_id, comparison_id FROM lookup_requests) USING (request_id)
WHERE comparison_id IS NOT NULL
"""

ANSWERS_AS_OF_REQUEST = f"""
WITH history AS (SELECT * EXCLUDE (payload) FROM {_SNAPSHOTS} JOIN snapshot_messages USING (seq)),
seen AS (
    SELECT *, (
        SELECT max(seq) FROM history WHERE history.canonical = asked.canonical AND received_at <= requested_at
    ) AS seq
    FROM {_REQUESTS} asked
)
{_lookup_answers("seen request LEFT JOIN history served USING (seq)", "requested_at")}
"""

LOOKUP_HIT_RATES = f"""
SELECT {canonicalize("keyword")} AS canonical, count(*) AS requests,
       count(*) FILTER (status = 'ok') AS answered, count(*) FILTER (status = 'stale') AS stale,
       count(*) FILTER (status IN ('unknown', 'empty')) AS missing, answered / requests AS hit_rate,
       first(keyword ORDER BY asked DESC, keyword) AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY keyword) AS asked FROM ({ANSWERS_AS_OF_REQUEST}) WHERE status <> 'rejected')
GROUP BY 1
"""

TRAILING_WINDOW_ANSWERS = f"""
SELECT request_id, request.keyword, count(seq) FILTER (is_positive) AS positive, count(seq) AS total, {PERCENT_POSITIVE}
FROM {_REQUESTS} request
LEFT JOIN (SELECT *, nullif({canonicalize("keyword")}, '') AS form FROM {MENTIONS})
    ON form = canonical AND epoch_us(requested_at) - created_utc * 1000000 BETWEEN 0 AND 60000000 * max_age
WHERE request.keyword <> '' AND max_age BETWEEN 1 AND 1440
GROUP BY request_id, request.keyword
"""

SPELLING_COLLISIONS = f"""
WITH spellings AS (
    SELECT keyword, canonical, positive, total, seq = max(seq) OVER (PARTITION BY canonical) AS is_served
    FROM {_SNAPSHOTS} QUALIFY seq = max(seq) OVER (PARTITION BY keyword)
)
SELECT *, (sum(total) FILTER (NOT is_served) OVER (PARTITION BY canonical))::BIGINT AS hidden_total
FROM spellings QUALIFY count(*) OVER (PARTITION BY canonical) > 1
"""

COUNTER_DROPS = f"""
SELECT seq, keyword, total, lag(total) OVER in_order AS previous_total,
       max(total) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_total,
       if(snapshot_time < lag(snapshot_time) OVER in_order, 'late', 'reset') AS cause
FROM ({DECODED_SNAPSHOTS})
WINDOW in_order AS (PARTITION BY keyword ORDER BY seq)
QUALIFY total < previous_total
"""
