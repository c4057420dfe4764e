"""Serialize typed rows into topic messages: `seq`, `key` and a JSON `value` that preserves null fields."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.keywords import canonical_form
from keymood.schemas import COMMENT_FIELDS, PROCESSED_FIELDS

Clock = Literal["event", "wall"]

_CLOCKS = {"event": "created_utc", "wall": "unix_seconds(current_timestamp())"}


def comment_messages(comments: DataFrame) -> DataFrame:
    """Encode raw comments as messages keyed by id."""
    return comments.selectExpr(
        "seq", "id AS key", f"{_to_json(*COMMENT_FIELDS)} AS value"
    )


def dump_line_value() -> Column:
    """Serialize a decoded dump line to JSON, including extra fields, with `created_utc` as an integer."""
    normalize_created_utc = (
        "(name, content) -> IF(name = 'created_utc', created_utc::VARIANT, content)"
    )
    return F.expr(f"to_json(transform_values(fields, {normalize_created_utc}))")


def processed_messages(processed: DataFrame) -> DataFrame:
    """Encode processed records as upsert messages, with the id as a JSON key."""
    return processed.selectExpr(
        "seq", f"{_to_json('id')} AS key", f"{_to_json(*PROCESSED_FIELDS)} AS value"
    )


def snapshot_messages(snapshots: DataFrame, clock: Clock) -> DataFrame:
    """Encode running keyword counts as messages, timestamped with event time or processing time.

    The key is the canonical keyword, so that Kafka routes all its spelling variants to one partition.
    """
    if clock not in _CLOCKS:
        raise ValueError(f"clock must be one of {list(_CLOCKS)}, not {clock!r}")
    value = _to_json(
        "keyword",
        "positive",
        "total",
        "percent_positive",
        f"{_CLOCKS[clock]} AS timestamp",
    )
    return snapshots.selectExpr(
        "seq", "pos", f"{canonical_form('keyword')} AS key", f"{value} AS value"
    )


def _to_json(*fields: str) -> str:
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
