"""DuckDB reference queries for the ingestion jobs."""

from keymood.plans.common_sql import (
    QUOTED_DECIMAL,
    json_fields,
    json_integer,
    json_string,
    period_start,
)
from keymood.schemas import COMMENT_FIELDS

_LINE_FIELDS = json_fields("comment_lines", "line_id", "line")

DECODED_LINES = rf"""
WITH typed AS (
    SELECT line_id, line, fields IS NOT NULL AS is_object,
           {json_string("id")} AS id,
           {json_string("author")} AS author,
           {json_integer("created_utc", QUOTED_DECIMAL)} AS created_utc,
           {json_string("body")} AS body,
           {json_integer("score", QUOTED_DECIMAL)} AS score,
           {json_string("subreddit")} AS subreddit,
           CASE WHEN fields['controversiality'].content IN ('true', '1') THEN true
                WHEN fields['controversiality'].content IN ('false', '0') THEN false END AS controversiality
    FROM comment_lines LEFT JOIN {_LINE_FIELDS} USING (line_id)
)
SELECT line_id,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN NOT is_object THEN 'bad_json'
            WHEN id IS NULL THEN 'bad_id'
            WHEN created_utc IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status,
       {", ".join(f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in COMMENT_FIELDS)}
FROM typed
"""

DUMP_COMMENTS = (
    f"SELECT * EXCLUDE (line_id, status) FROM ({DECODED_LINES}) WHERE status = 'ok'"
)

ORDERED_DUMP_MESSAGES = f"""
SELECT rank() OVER (ORDER BY created_utc, id) AS log_position, id AS message_key, * EXCLUDE (id)
FROM ({DUMP_COMMENTS})
"""

DUMP_FILE_STATS = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS rejected,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM comment_lines JOIN ({DECODED_LINES}) USING (line_id)
GROUP BY file_name
"""

DUMP_FIELD_PROFILE = f"""
WITH objects AS (
    SELECT file_name, fields, count(*) OVER (PARTITION BY file_name) AS object_count
    FROM comment_lines JOIN {_LINE_FIELDS} USING (line_id)
)
SELECT file_name, field, fields[field].kind AS json_type, count(*) AS line_count,
       count(*) / min(object_count) AS share, field IN {COMMENT_FIELDS} AS declared
FROM (SELECT *, unnest(map_keys(fields)) AS field FROM objects)
GROUP BY file_name, field, json_type
"""

COMMENTS_PER_SECOND = """
SELECT created_utc, strftime(make_timestamp(created_utc * 1000000), '%Y-%m-%d %H:%M:%S') AS utc_time,
       count(*) AS comment_count
FROM raw_comments GROUP BY created_utc
"""

TIME_SLICES = f"""
SELECT seq, id, created_utc, {period_start("created_utc", 3600)} AS slice_start,
       row_number() OVER (ORDER BY created_utc, id, seq) AS replay_position
FROM raw_comments
"""

LATE_ARRIVALS = """
SELECT seq, id, created_utc,
       max(created_utc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - created_utc AS lateness,
       seq > min(seq) OVER (PARTITION BY id) AS is_repeat
FROM raw_comments QUALIFY lateness > 60
"""
