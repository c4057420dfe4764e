"""SQL fragments shared by the DuckDB reference queries."""

import string
import unicodedata

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
IS_LABELLED = "cleaned <> '' AND sentiment BETWEEN 0 AND 1"
QUOTED_INTEGER = "-?[0-9]+"
QUOTED_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def lowercase(text: str) -> str:
    """Build SQL to lowercase `text`, adding two Unicode rules that DuckDB lacks: dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def canonicalize(text: str) -> str:
    """Build SQL to canonicalize `text`. DuckDB lacks NFKD, so this covers accents, full-width ASCII and Latin ligatures."""
    word_chars = string.ascii_letters + string.digits + "_"
    full_width = "".join(chr(ord(character) + 0xFEE0) for character in word_chars)
    for ligature in map(chr, range(0xFB00, 0xFB07)):
        text = f"replace({text}, '{ligature}', '{unicodedata.normalize('NFKD', ligature)}')"
    return f"lower(regexp_replace(translate(strip_accents({text}), '{full_width}', '{word_chars}'), '[^{word_chars}]', '', 'g'))"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, using integer arithmetic to round half to even at two decimal places."""
    num = f"abs(({numerator})::HUGEINT)"
    denom = f"nullif(abs(({denominator})::HUGEINT), 0)"
    hundredths = f"(20000 * {num} + {denom}) // (2 * {denom}) - ((20000 * {num}) % (4 * {denom}) = {denom})::INT"
    return f"((sign({numerator}) * sign({denominator}) * ({hundredths}))::DOUBLE / 100)"


def utc_day(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor(({epoch_seconds}) / 86400)::INT)"


def period_start(epoch_seconds: str, period_seconds: int) -> str:
    return f"(floor(({epoch_seconds}) / {period_seconds})::BIGINT * {period_seconds})"


def explode_keywords(relation: str) -> str:
    """Build SQL to explode the comma-separated `nouns` of `relation` into rows with `pos` and `keyword`."""
    trimmed = f"regexp_replace(piece, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    return f"""(
        SELECT * EXCLUDE (piece, pieces), {lowercase(trimmed)} AS keyword
        FROM (
            SELECT *, unnest(pieces) AS piece, (generate_subscripts(pieces, 1) - 1)::INT AS pos
            FROM (SELECT *, regexp_extract_all(nouns, '[^,]+') AS pieces FROM {relation})
        )
    )"""


def explode_mentions(relation: str) -> str:
    return explode_keywords(
        f"(SELECT *, sentiment >= 0.5 AS is_positive FROM {relation} WHERE {IS_LABELLED})"
    )


COUNTS = "count(*) FILTER (is_positive) AS positive, count(*) AS total"
PERCENT_POSITIVE = f"{percent('positive', 'total')} AS percent_positive"

CURRENT_COMMENTS = (
    "(SELECT * FROM processed_comments QUALIFY seq = max(seq) OVER (PARTITION BY id))"
)
MENTIONS = explode_mentions("processed_comments")
COMMENT_KEYWORDS = f"(SELECT DISTINCT * EXCLUDE (pos, cleaned, nouns) FROM {explode_mentions(CURRENT_COMMENTS)})"


def json_fields(table: str, key: str, json_col: str) -> str:
    """Build SQL selecting `key` and `fields` per JSON object, mapping top-level field names to JSON type and text."""
    return f"""(
        WITH objects AS (
            SELECT {key}, {json_col} AS document FROM {table}
            WHERE CASE WHEN json_valid({json_col}) THEN json_type({json_col}) = 'OBJECT' END
        ), entries AS (
            SELECT objects.{key}, entry.key AS name, entry.value ->> '$' AS content,
                   CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                        ELSE lower(entry.type) END AS kind
            FROM objects, json_each(document) AS entry
            QUALIFY row_number() OVER (PARTITION BY objects.{key}, entry.key ORDER BY entry.id DESC) = 1
        )
        SELECT {key}, coalesce(fields, MAP {{}}) AS fields
        FROM objects LEFT JOIN (
            SELECT {key}, map_from_entries(list((name, {{'kind': kind, 'content': content}}))) AS fields
            FROM entries GROUP BY {key}
        ) USING ({key})
    )"""


def json_string(name: str) -> str:
    return (
        f"CASE WHEN fields['{name}'].kind = 'string' THEN fields['{name}'].content END"
    )


def json_integer(name: str, quoted_pattern: str) -> str:
    """Build SQL to cast a JSON number, or a string matching `quoted_pattern`, to BIGINT, truncating toward zero."""
    json_type = f"fields['{name}'].kind"
    content = f"fields['{name}'].content"
    return f"""CASE
        WHEN {json_type} = 'number' AND {content} LIKE '%e%' THEN try_cast(trunc(try_cast({content} AS DOUBLE)) AS BIGINT)
        WHEN {json_type} = 'number' OR regexp_full_match({content}, '{quoted_pattern}')
        THEN try_cast(split_part({content}, '.', 1) AS BIGINT)
    END"""
