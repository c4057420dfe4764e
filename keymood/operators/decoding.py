"""Deserialize JSON dump lines and the three topic message types into typed rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.json_values import (
    as_double,
    as_flag,
    as_integer,
    as_string,
    json_type,
)
from keymood.functions.times import MICROS_PER_SECOND
from keymood.operators.keyed import evaluate_once
from keymood.operators.salting import salted_join
from keymood.schemas import COMMENT_FIELDS, PROCESSED, SNAPSHOT
from keymood.session import JSON_DUPLICATE_KEYS_SETTING, materialize

OK = "ok"

_COMMENT_FIELD_PARSERS = {
    "id": as_string,
    "author": as_string,
    "created_utc": as_integer,
    "body": as_string,
    "score": as_integer,
    "subreddit": as_string,
    "controversiality": as_flag,
}


def with_json_fields(df: DataFrame, column: str) -> DataFrame:
    """Add `fields`, a map of the top-level fields of `column`; null unless it is exactly one strict JSON object.

    Duplicate keys keep their last value. The session must be configured with `prepare_for_json`.
    """
    if df.sparkSession.conf.get(JSON_DUPLICATE_KEYS_SETTING).lower() != "true":
        raise ValueError(
            f"decoding JSON needs {JSON_DUPLICATE_KEYS_SETTING}; call keymood.session.prepare_for_json"
        )
    # The parser ignores trailing text after the first value. To detect it, wrap the input in an array with its
    # checksum as a sentinel: the input was a single value if the second element is that checksum.
    checksum = f"xxhash64({column})"
    parsed = df.selectExpr(
        "*", f"try_parse_json('[' || {column} || ',' || {checksum} || ']') AS _parsed"
    )
    is_single_value = f"try_variant_get(_parsed, '$[1]', 'BIGINT') = {checksum}"
    fields = f"IF({is_single_value}, try_variant_get(_parsed, '$[0]', 'MAP<STRING, VARIANT>'), NULL)"
    return evaluate_once(
        parsed.selectExpr("* EXCEPT (_parsed)", f"{fields} AS fields"), "fields"
    )


def decode_comment_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and validate each `line`, adding `status`, the seven comment fields and the untyped `fields`.

    `status` is `blank`, `bad_json`, `bad_id`, `bad_time` or `ok`; the comment fields are null unless it is
    `ok`. With `strict`, any other status fails the job.
    """
    status = rf"""CASE
        WHEN line RLIKE r'\A[ \t]*\z' THEN 'blank'
        WHEN fields IS NULL THEN 'bad_json'
        WHEN id IS NULL THEN 'bad_id'
        WHEN created_utc IS NULL THEN 'bad_time'
        ELSE '{OK}'
    END"""
    parsed = _with_comment_fields(lines, "line").withColumn("status", F.expr(status))
    if strict:
        parsed = _require(
            parsed,
            is_accepted(),
            F.concat_ws(": ", F.lit("bad comment line"), "status", "line"),
        )
    return parsed.withColumns(
        {name: F.expr(f"IF(status = '{OK}', {name}, NULL)") for name in COMMENT_FIELDS}
    )


def decode_raw_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode raw messages into `seq`, any passthrough `extra_cols` and the seven comment fields.

    Missing fields are null and unknown ones are ignored; malformed JSON fails the job.
    """
    parsed = _with_comment_fields(messages, "value")
    error_message = F.format_string("raw message %d is not a JSON object", "seq")
    return _require(parsed, F.col("fields").isNotNull(), error_message).select(
        "seq", *extra_cols, *COMMENT_FIELDS
    )


def decode_processed_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into `seq` and the nine fields of a processed record; malformed JSON fails the job."""
    return messages.select("seq", _parse_record_fields(PROCESSED))


def decode_published_snapshots(messages: DataFrame) -> DataFrame:
    """Decode snapshots published by this library into `seq`, `pos` and all fields; malformed JSON fails the job."""
    return messages.select(
        "seq", "pos", _parse_record_fields(SNAPSHOT)
    ).withColumnRenamed("timestamp", "snapshot_time")


def decode_snapshots(messages: DataFrame, column: str = "payload") -> DataFrame:
    """Add `status`, `keyword`, `positive`, `total` and `snapshot_time` to each snapshot message.

    Missing fields get defaults, with the time taken from `received_at`. The status is `bad_<field>` if a field
    is present but invalid, and `bad_json` if the payload is not a JSON object.
    """
    parse_count = partial(as_integer, quoted_fraction=False)
    parsers = {
        "keyword": (as_string, "''"),
        "positive": (parse_count, "0"),
        "total": (parse_count, "0"),
        "timestamp": (as_double, f"unix_micros(received_at) / {MICROS_PER_SECOND}"),
    }
    exprs = [
        f"IF({_field(name)} IS NULL, {default}, {parse(_field(name))}) AS {name}"
        for name, (parse, default) in parsers.items()
    ]
    parsed = with_json_fields(messages, column).selectExpr(
        "* EXCEPT (fields)", "fields IS NULL AS _broken", *exprs
    )
    bad_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in parsers
    )
    return evaluate_once(parsed, *parsers).selectExpr(
        "* EXCEPT (_broken, timestamp)",
        "timestamp AS snapshot_time",
        f"CASE WHEN _broken THEN 'bad_json' {bad_field_cases} ELSE '{OK}' END AS status",
    )


def is_accepted() -> Column:
    return F.col("status") == OK


def profile_dump_fields(lines: DataFrame) -> DataFrame:
    """Count lines per file, top-level field and JSON type, along with their share of the file's JSON objects."""
    objects = with_json_fields(lines, "line").filter(F.col("fields").isNotNull())
    types = F.expr(
        f"map_entries(transform_values(fields, (name, value) -> {json_type('value')}))"
    )
    # Append a null entry to count the object itself, so the lines are parsed only once.
    entries = objects.select(
        "file_name",
        F.inline(F.array_append(types, F.lit(None))).alias("field", "json_type"),
    )
    counts = materialize(
        entries.groupBy("file_name", "field", "json_type").agg(
            F.count("*").alias("line_count")
        )
    )
    file_totals = counts.filter(F.col("field").isNull()).select(
        "file_name", F.col("line_count").alias("objects")
    )
    return salted_join(
        counts.filter(F.col("field").isNotNull()), file_totals, ["file_name"]
    ).select(
        *counts.columns,
        (F.col("line_count") / F.col("objects")).alias("share"),
        F.col("field").isin(*COMMENT_FIELDS).alias("declared"),
    )


def _parse_record_fields(schema: str) -> Column:
    return F.inline(F.array(F.from_json("value", schema, {"mode": "FAILFAST"})))


def _with_comment_fields(df: DataFrame, column: str) -> DataFrame:
    exprs = (
        f"{parse(_field(name))} AS {name}"
        for name, parse in _COMMENT_FIELD_PARSERS.items()
    )
    return evaluate_once(
        with_json_fields(df, column).selectExpr("*", *exprs), *COMMENT_FIELDS
    )


def _field(name: str) -> str:
    return f"fields['{name}']"


def _require(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Fail the job if a row violates `condition`. The check is a filter so that the optimizer cannot prune it."""
    return df.filter(
        F.when(condition, True).otherwise(F.raise_error(error_message).isNull())
    )
