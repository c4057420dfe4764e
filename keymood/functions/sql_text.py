"""Helpers for building Spark SQL expression strings.

The text processing rules are written in SQL so that DataFrame columns (through `F.expr`) and
registered SQL functions share one definition.
"""

import json
import zlib
from collections.abc import Callable, Mapping

# Maps a key's SQL expression to a SQL expression for its value, which is null if the key is missing.
Lookup = Callable[[str], str]

_ENTRIES_PER_BUCKET = 4


def quote(text: str) -> str:
    """Return `text` as a SQL string literal, escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` inside `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def constant_lookup(entries: Mapping[str, object], value_type: str) -> Lookup:
    """Build a lookup table that is embedded in the query plan as a literal.

    Spark map lookups are linear scans, so the entries are hash-bucketed into small maps by CRC32.
    """
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    buckets_expr = (
        f"from_json({quote(buckets_json)}, 'ARRAY<MAP<STRING, {value_type}>>')"
    )
    return lambda key: f"{buckets_expr}[int(crc32({key}) % {len(buckets)})][{key}]"


def replace_matches(
    text: str, pattern: str, replacement: Callable[[str], str], only_if: str
) -> str:
    """Replace regex matches like `regexp_replace`, but compute each replacement from the matched text.

    `only_if` is a cheap prefilter that skips the regex search. It must be true for every text containing a match.
    """
    segment_pattern = quote(rf"(?s)(.*?)({pattern}|\z)")
    replaced_segments = f"""zip_with(
        regexp_extract_all({text}, {segment_pattern}, 1),
        regexp_extract_all({text}, {segment_pattern}, 2),
        (gap, hit) -> IF(hit = '', gap, gap || {replacement("hit")}))"""
    return f"IF({only_if} AND {text} RLIKE {quote(pattern)}, array_join({replaced_segments}, ''), {text})"
