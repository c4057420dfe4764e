"""Edge-case rows to append to the base test tables. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_UTC = 1_709_942_400

TEXT_FRAGMENTS = [
    *[
        "good",
        "bad",
        "not",
        "never",
        "no",
        "really",
        "barely",
        "the",
        "tea",
        "Tea",
        "PIZZA",
        "quickly",
        "42",
        "soso",
    ],
    *[
        "isn't",
        "ISN’T",
        "'isn't'",
        "isn''t",
        "shouldn’t've",
        "dont",
        "xdont",
        "don't's",
        "o’clock",
        "cuz",
        "$$$",
    ],
    *[
        "&amp;",
        "&amp;gt;",
        "&gt",
        "&notit;",
        "&copy2024",
        "&#150;",
        "&#0;",
        "&#x1F44D",
        "&#11;",
        "&#xFFFE;",
    ],
    *[
        "&#xD800;",
        "&#99999999999;",
        "&#;",
        "&",
        "&nosuch;",
        "&NotEqualTilde;",
        "&lt;b&gt;",
    ],
    *["&#65279;", "&#x00000000041;"],
    *[
        "http",
        "https://a.example/x",
        "awwww",
        "awww",
        "<b>",
        "</b>",
        "<a\nb>",
        "<a\rb>",
        "<",
        ">",
        "${env:HOME}",
    ],
    *[
        "👍",
        "👍🏽",
        "👍🏿",
        "❤️\u200d🔥",
        "❤️",
        "#️⃣",
        "1️⃣",
        "👌",
        "🦩",
        ":thumbs_up:",
        ":a:b:",
        "::",
        ":)",
        "<3",
        "\\n",
    ],
    *[
        "!",
        "?",
        "/",
        "#",
        ",",
        ".",
        "_",
        "…",
        "café",
        "Straße",
        "İstanbul",
        "ΟΔΟΣ ",
        "茶",
        "ﬁsh",
        "ｔｅａ",
    ],
    *[
        " ",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\x1f",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
        "\u200b",
    ],
]

SPELLINGS = [
    "tea",
    "tea",
    "tea",
    "Tea",
    "téa",
    "ｔｅａ",
    "café",
    "cafe",
    "CAFE!",
    "r/tea",
    "ﬁsh",
    "fish",
    "茶",
    "雲",
    " ",
]

_NUMBERS = [
    "7",
    "-3",
    "0",
    "2.9",
    "-2.9",
    "1e3",
    '"12"',
    '"-4"',
    '"3.0"',
    '" 5"',
    '"5\\n"',
    '"+5"',
    '"1e3"',
    '""',
]
_NON_NUMBERS = [
    '"many"',
    "null",
    "true",
    "[1]",
    '{"n": 1}',
    "9223372036854775808",
    '"9223372036854775808"',
]
JSON_VALUES = [*_NUMBERS, *_NON_NUMBERS, "4000000000000000"]

_TRAILING_TEXT = ['{"id": "a", "created_utc": 1} x', "{}]", "{},{}"]
BROKEN_JSON = [
    "",
    " \t",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    "{'id': 'a'}",
    *_TRAILING_TEXT,
]

_DELETIONS_AND_NEAR_MISSES = [
    None,
    "",
    "[deleted]",
    "[removed]",
    " [deleted]",
    "[Deleted]",
]


def edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(["", " ", " "])
            for _ in range(rng.randrange(12))
        )
        for _ in range(count)
    ]


def edge_case_lines() -> list[str]:
    valid_fields = f'"id": "a", "created_utc": {START_UTC}'
    flags = [
        "true",
        "false",
        "0",
        "1",
        "2",
        '"1"',
        '"false"',
        '"TRUE"',
        '"n/a"',
        "null",
        "[true]",
    ]
    return [
        *BROKEN_JSON,
        *[f"{{{valid_fields}}}"] * 3,
        f"{{{valid_fields}}}{{{valid_fields}}}",
        f' \t{{{valid_fields}, "body": " caf\\u00e9 \\ud83d\\udc4d\\n", "extra": {{"id": 1, "id": 2, "score": 5}}}} ',
        f'{{"id": 1, {valid_fields}, "score": 1, "score": 2, "Score": 3, "author": 5, "subreddit": ["x"]}}',
        f'{{{valid_fields}, "id": null}}',
        '{"id": "", "created_utc": -1.5}',
        *(f'{{"id": "t", "created_utc": {value}}}' for value in JSON_VALUES),
        *(f'{{{valid_fields}, "score": {value}}}' for value in JSON_VALUES),
        *(f'{{{valid_fields}, "controversiality": {value}}}' for value in flags),
    ]


def edge_case_payloads() -> list[str | None]:
    return [
        None,
        *BROKEN_JSON,
        "{}",
        '{"keyword": "tea", "total": "x", "total": 4, "percent_positive": []}',
        *(
            f'{{"{name}": {value}}}'
            for name in ("keyword", "positive", "total", "timestamp")
            for value in JSON_VALUES
        ),
    ]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(1)
    extra_rows_by_table = {
        "comment_lines": [
            {
                "line_id": -n,
                "file_name": rng.choice(["a b+c%.ndjson", "_é=/x", ""]),
                "line": line,
            }
            for n, line in enumerate(edge_case_lines())
        ],
        "raw_comments": [
            {**_random_comment(rng, n), "body": body}
            for n, body in enumerate(
                _DELETIONS_AND_NEAR_MISSES * 3 + edge_case_texts(150)
            )
        ],
        "processed_comments": [_processed(rng, n) for n in range(300)],
        "snapshot_messages": [
            {
                "seq": _random_seq(rng, n),
                "received_at": _random_timestamp(rng),
                "payload": payload,
            }
            for n, payload in enumerate(
                edge_case_payloads() + [_random_snapshot_json(rng) for _ in range(150)]
            )
        ],
        "lookup_requests": [_random_request(rng, n) for n in range(150)] * 2,
        "prediction_log": [_random_prediction(rng, n) for n in range(200)] * 2,
        "word_lexicon": [
            {
                "word": "soso",
                "polarity_milli": 0,
                "intensity_pct": 0,
                "is_stopword": False,
                "is_negation": False,
            },
            {"word": "42", "pos_tag": "NNP", "is_stopword": False, "is_negation": True},
        ],
        "text_rewrites": [
            {"form": "cuz", "kind": "contraction", "replacement": "isn't ${x} \\1"},
            {"form": "<3", "kind": "emoji", "replacement": ":big_Heart:"},
            {"form": "", "kind": "emoji", "replacement": "nothing"},
        ],
        "tagged_texts": [
            {"text_id": -1, "held_out": False, "tokens": []},
            {
                "text_id": -2,
                "held_out": False,
                "tokens": [{"word": None, "tag": "NN"}, {"word": "", "tag": None}],
            },
        ],
        "subword_vocab": [],
        "model_checkpoints": [],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )


def _random_seq(rng: random.Random, n: int) -> int:
    return rng.choice([-1, 1]) * (10**12 + n)


def _random_epoch_seconds(rng: random.Random) -> int:
    """Return a random epoch time within one second of an hour boundary, over a two-day range."""
    return (
        START_UTC
        + 3600 * rng.choice([0, 1, 2, 4, 23, 24, 25, 47, 48])
        + rng.choice([-1, 0, 0, 1])
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.fromtimestamp(_random_epoch_seconds(rng), UTC) + timedelta(
        microseconds=rng.choice([0, 0, 1, 500_000])
    )


def _random_id(rng: random.Random) -> str:
    return "hot" if rng.random() < 1 / 3 else rng.choice("cCé") + str(rng.randrange(60))


def _random_comment(rng: random.Random, n: int) -> dict:
    return {
        "seq": _random_seq(rng, n),
        "id": _random_id(rng),
        "author": rng.choice([None, "", "[deleted]", "ann", "Ann", "bo"]),
        "created_utc": _random_epoch_seconds(rng),
        "score": rng.choice([None, -5, 0, 1, 7]),
        "subreddit": rng.choice([None, "", "food", "food", "Food"]),
        "controversiality": rng.choice([None, True, False]),
    }


def _processed(rng: random.Random, n: int) -> dict:
    separators = [", ", ",", ",,", "\t,\xa0"]
    nouns = "".join(
        rng.choice(SPELLINGS) + rng.choice(separators) for _ in range(rng.randrange(6))
    )
    return {
        **_random_comment(rng, n),
        "cleaned": rng.choice(
            [
                None,
                "",
                " ",
                *["tea not good!", "nice  tea/café", "ab\xa0👍👍👍 [CLS]"] * 3,
            ]
        ),
        "sentiment": rng.choice(
            [None, float("nan"), -0.1, 1.1, *[0.0, 0.3, 0.5, 0.9, 1.0] * 3]
        ),
        "nouns": rng.choice([None, ",", *[nouns] * 8]),
    }


def _random_snapshot_json(rng: random.Random) -> str:
    counts = {
        "positive": rng.choice([0, 1, 5, -1]),
        "total": rng.choice([0, 3, 32, 8000, -32]),
    }
    timestamp_field = rng.choice(
        [
            {},
            {"timestamp": _random_epoch_seconds(rng)},
            {"timestamp": _random_epoch_seconds(rng) + 0.5},
        ]
    )
    return json.dumps({"keyword": rng.choice(SPELLINGS), **counts, **timestamp_field})


def _random_request(rng: random.Random, n: int) -> dict:
    return {
        "request_id": -n,
        "comparison_id": rng.choice([None, -1, -rng.randrange(30)]),
        "keyword": rng.choice([None, "", "unheard of", *SPELLINGS]),
        "max_age_minutes": rng.choice([None, None, 60, 1, 1440, 0, 1441, 2**31 - 1]),
        "requested_at": _random_timestamp(rng),
    }


def _random_prediction(rng: random.Random, n: int) -> dict:
    return {
        "prediction_id": _random_seq(rng, n),
        "id": _random_id(rng),
        "model_step": rng.choice([1, 350]),
        "sentiment": rng.choice([None, -0.1, 0.0, 0.3, 0.5, 0.7, 1.0]),
        "confidence": rng.choice([None, 0.6]),
        "predicted_at": _random_timestamp(rng)
        + timedelta(days=rng.choice([0, 0, 0, 30])),
    }
