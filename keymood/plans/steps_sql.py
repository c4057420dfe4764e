"""DuckDB SQL equivalents of the individual pipeline steps."""

from keymood.plans import text_sql
from keymood.plans.common_sql import (
    CURRENT_COMMENTS,
    IS_LABELLED,
    PERCENT_POSITIVE,
    explode_keywords,
)
from keymood.plans.counters_sql import KEYWORD_CHANGELOG
from keymood.plans.ingest_sql import DECODED_LINES, TIME_SLICES
from keymood.plans.serving_sql import DECODED_SNAPSHOTS
from keymood.plans.text_sql import BODIES

EVENT_TIMES = f"""
SELECT line_id, created_utc,
       to_timestamp(if(created_utc BETWEEN -62135596800 AND 253402300799, created_utc, NULL)) AS created_at
FROM ({DECODED_LINES}) WHERE status = 'ok'
"""
EVENT_POSITIONS = f"SELECT seq, id, created_utc, replay_position AS event_position FROM ({TIME_SLICES})"

KEYED_COMMENTS = "SELECT seq, id AS message_key, * EXCLUDE (seq) FROM raw_comments"
PROCESSED_LOG = "SELECT * FROM processed_comments"
PROCESSED_TABLE = f"SELECT * FROM {CURRENT_COMMENTS}"
FINAL_SNAPSHOTS = f"SELECT * FROM ({KEYWORD_CHANGELOG}) QUALIFY total = max(total) OVER (PARTITION BY keyword)"

UNDELETED_COMMENTS = (
    "SELECT * FROM raw_comments WHERE body NOT IN ('[deleted]', '[removed]')"
)
TRAINING_ROWS = (
    f"SELECT seq, cleaned, sentiment FROM processed_comments WHERE {IS_LABELLED}"
)
SCORABLE_ROWS = "SELECT seq, cleaned, nouns FROM processed_comments WHERE cleaned <> ''"

_REWRITTEN = "SELECT seq, content AS rewritten FROM"
LOWERCASED_TEXT = f"{_REWRITTEN} {text_sql.lowercase_text(BODIES)}"
TEXT_WITHOUT_URLS = f"{_REWRITTEN} {text_sql.remove_urls(BODIES)}"
TEXT_WITHOUT_TAGS = f"{_REWRITTEN} {text_sql.remove_tags(BODIES)}"
TEXT_WITH_SHORTCODES_EXPANDED = f"{_REWRITTEN} {text_sql.expand_shortcodes(BODIES)}"
TEXT_WITHOUT_PUNCTUATION = f"{_REWRITTEN} {text_sql.remove_punctuation(BODIES)}"
COLLAPSED_TEXT = f"{_REWRITTEN} {text_sql.collapse_whitespace(BODIES)}"

REBUILT_KEYWORD_LISTS = (
    f"SELECT seq, nouns FROM {text_sql.extract_nouns(text_sql.STORED_TEXTS)}"
)
LISTED_KEYWORDS = (
    f"SELECT seq, pos, keyword FROM {explode_keywords('processed_comments')}"
)

SENTIMENT_CLASSES = """
SELECT seq, sentiment, sentiment > 0.5 AS is_above_neutral, sentiment >= 0.5 AS is_positive FROM processed_comments
"""
SNAPSHOT_RATIOS = f"""
SELECT seq, keyword, positive, total, total - positive AS negative, {PERCENT_POSITIVE} FROM ({DECODED_SNAPSHOTS})
"""
