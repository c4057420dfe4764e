"""Schemas for the input tables and the records exchanged between jobs."""

COMMENT = (
    "id STRING, author STRING, created_utc BIGINT, body STRING, score BIGINT, "
    "subreddit STRING, controversiality BOOLEAN"
)
COMMENT_FIELDS = (
    "id",
    "author",
    "created_utc",
    "body",
    "score",
    "subreddit",
    "controversiality",
)

PROCESSED = (
    "id STRING, author STRING, created_utc BIGINT, score BIGINT, subreddit STRING, "
    "controversiality BOOLEAN, cleaned STRING, sentiment DOUBLE, nouns STRING"
)
PROCESSED_FIELDS = (
    *(name for name in COMMENT_FIELDS if name != "body"),
    "cleaned",
    "sentiment",
    "nouns",
)

SNAPSHOT = "keyword STRING, positive BIGINT, total BIGINT, percent_positive DOUBLE, timestamp BIGINT"

# A topic is ordered by (seq, pos). Messages derived from the same upstream message share its seq.
MESSAGE = "seq BIGINT, pos INT, key STRING, value STRING, received_at TIMESTAMP"

MODEL_VERSION = "slot STRING, step BIGINT, loss DOUBLE, saved_utc BIGINT"

NETWORK_WEIGHTS = (
    "embedding ARRAY<ARRAY<FLOAT>>, "
    "fwd_w_in ARRAY<ARRAY<FLOAT>>, fwd_b_in ARRAY<FLOAT>, "
    "fwd_w_state ARRAY<ARRAY<FLOAT>>, fwd_b_state ARRAY<FLOAT>, "
    "bwd_w_in ARRAY<ARRAY<FLOAT>>, bwd_b_in ARRAY<FLOAT>, "
    "bwd_w_state ARRAY<ARRAY<FLOAT>>, bwd_b_state ARRAY<FLOAT>, "
    "head_w ARRAY<ARRAY<FLOAT>>, head_b ARRAY<FLOAT>, "
    "out_w ARRAY<ARRAY<FLOAT>>, out_b ARRAY<FLOAT>"
)

TABLES = {
    "comment_lines": "line_id BIGINT, file_name STRING, line STRING",
    "raw_comments": f"seq BIGINT, {COMMENT}",
    "processed_comments": f"seq BIGINT, {PROCESSED}",
    "snapshot_messages": "seq BIGINT, received_at TIMESTAMP, payload STRING",
    "lookup_requests": (
        "request_id BIGINT, comparison_id BIGINT, keyword STRING, max_age_minutes INT, requested_at TIMESTAMP"
    ),
    "prediction_log": (
        "prediction_id BIGINT, id STRING, model_step BIGINT, sentiment DOUBLE, confidence DOUBLE, "
        "predicted_at TIMESTAMP"
    ),
    "tagged_texts": "text_id BIGINT, held_out BOOLEAN, tokens ARRAY<STRUCT<word: STRING, tag: STRING>>",
    "word_lexicon": (
        "word STRING, polarity_milli INT, intensity_pct INT, pos_tag STRING, is_stopword BOOLEAN, "
        "is_negation BOOLEAN"
    ),
    "text_rewrites": "form STRING, kind STRING, replacement STRING",
    "subword_vocab": "piece STRING, piece_index BIGINT",
    "model_checkpoints": f"{MODEL_VERSION}, {NETWORK_WEIGHTS}",
}
