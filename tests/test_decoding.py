import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from keymood.functions.measures import percent
from keymood.operators import decoding, encoding
from keymood.schemas import COMMENT_FIELDS
from tests import brute_force
from tests.odd_tables import edge_case_lines
from tests.support import assert_rows_equal, table


def make_lines_df(spark, lines):
    return table(spark, "line STRING", ((line,) for line in lines))


def test_line_decoding_matches_strict_json_parser(spark):
    # Synthetic lines that lenient parsers accept, and numbers at the int64 limits.
    values = [
        "NaN",
        "Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "1,",
        '"a\tb"',
        '"\\x"',
        "1e400",
        "1e-400",
    ]
    values += [
        "9223372036854775807.9",
        "-9223372036854775808",
        '"-9223372036854775808.5"',
        "-9223372036854775809",
    ]
    lines = edge_case_lines() + [
        f'{{"id": "a", "created_utc": 1, "score": {value}}}' for value in values
    ]
    decoded_df = decoding.decode_comment_lines(make_lines_df(spark, lines)).select(
        "line", "status", *COMMENT_FIELDS
    )
    assert_rows_equal(
        decoded_df, [(line, *brute_force.decode_line(line)) for line in lines]
    )


def test_strict_mode_fails_even_when_only_counting(spark):
    valid_line = '{"id": "a", "created_utc": 1}'
    assert (
        decoding.decode_comment_lines(
            make_lines_df(spark, [valid_line]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_time"):
        decoding.decode_comment_lines(
            make_lines_df(spark, [valid_line, '{"id": "b"}']), strict=True
        ).count()


def test_message_value_preserves_all_fields(spark):
    record = {
        "id": "a",
        "created_utc": "17.9",
        "score": "3",
        "flair": None,
        "awards": [{"id": "é", "n": 1.5}],
    }
    decoded_df = decoding.decode_comment_lines(
        make_lines_df(spark, [json.dumps(record)])
    )
    value = decoded_df.select(encoding.dump_line_value()).first()[0]
    assert json.loads(value) == {**record, "created_utc": 17}


def test_raw_message_decoding_ignores_extra_fields_and_fails_on_malformed_json(spark):
    schema = "seq BIGINT, value STRING"
    decoded_df = decoding.decode_raw_messages(
        table(spark, schema, [(1, '{"id": "a", "score": "4", "more": 1}')])
    )
    assert_rows_equal(decoded_df, [(1, "a", None, None, None, 4, None, None)])
    with pytest.raises(PySparkException, match="raw message 2"):
        decoding.decode_raw_messages(table(spark, schema, [(2, "{")])).collect()


def test_invalid_snapshots_report_rejection_reason(spark):
    cases = {
        "{}": ("ok", 100.25),
        '{"timestamp": "7.5", "total": "3"}': ("ok", 7.5),
        '{"keyword": 404}': ("bad_keyword", 100.25),
        '{"positive": null}': ("bad_positive", 100.25),
        '{"total": "3.0"}': ("bad_total", 100.25),
        '{"timestamp": "NaN"}': ("bad_timestamp", None),
        "{} {}": ("bad_json", 100.25),
        None: ("bad_json", 100.25),
    }
    received_at = datetime.fromtimestamp(100.25, UTC)
    messages_df = table(
        spark,
        "payload STRING, received_at TIMESTAMP",
        ((payload, received_at) for payload in cases),
    )
    decoded_df = decoding.decode_snapshots(messages_df).select(
        "payload", "status", "snapshot_time"
    )
    assert_rows_equal(
        decoded_df, [(payload, *expected) for payload, expected in cases.items()]
    )


def test_percent_rounds_exact_ratio_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (0, 3, 32, -32, 4000, 20000)
        for numerator in range(-200, 2000)
    ]
    pairs += [(10**13 + delta, 32 * 10**13) for delta in (-1, 0, 1)] + [
        (2**63 - 1, 1),
        (-(2**63), 3),
        (1, 2**63 - 1),
    ]
    result_df = table(spark, "part BIGINT, whole BIGINT", pairs).withColumn(
        "percent", percent("part", "whole")
    )
    assert_rows_equal(
        result_df, [(*pair, brute_force.percent(*pair)) for pair in pairs], tolerance=0
    )
