"""SQL expression builders for decoding HTML5 entities."""

import html
from functools import cache
from html.entities import html5

from keymood.functions.sql_text import (
    Lookup,
    bind,
    constant_lookup,
    quote,
    replace_matches,
)

_ENTITY_PATTERN = r"&(?:#[0-9]+|#[xX]\p{XDigit}+|\p{Alpha}\p{Alnum}*);?"

# Entity names that are valid without a semicolon, sorted so the regex prefers the longest match.
_LEGACY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# HTML5 drops or remaps control characters, which are all below this code point.
_FIRST_PLAIN_CODE = 160


def unescape_html(text: str) -> str:
    """Decode named, decimal and hexadecimal entities in one pass, leaving other ampersands unchanged."""

    def decode_entity(entity: str) -> str:
        return f"IF(startswith({entity}, '&#'), {_decode_numeric_entity(entity)}, {_decode_named_entity(entity)})"

    return replace_matches(
        text, _ENTITY_PATTERN, decode_entity, only_if=f"contains({text}, '&')"
    )


def _decode_named_entity(entity: str) -> str:
    legacy_name = f"regexp_extract({entity}, '^&(?:{'|'.join(_LEGACY_NAMES)})', 0)"
    decoded_with_suffix = (
        f"{_characters(closed=False)('name')} || substr({entity}, length(name) + 1)"
    )
    return f"coalesce({_characters(closed=True)(entity)}, {bind('name', legacy_name, decoded_with_suffix)}, {entity})"


def _decode_numeric_entity(entity: str) -> str:
    # Eight significant digits exceed the Unicode range in either base, so further digits can be ignored.
    digits = f"regexp_extract({entity}, '^&#[xX]?0*([0-9a-fA-F]{{1,8}})', 1)"
    code_point = f"bigint(conv({digits}, IF({entity} RLIKE '^&#[xX]', 16, 10), 10))"
    low_code_lookup = constant_lookup(
        {str(n): html.unescape(f"&#{n};") for n in range(_FIRST_PLAIN_CODE)}, "STRING"
    )
    replacement_character = quote("\N{REPLACEMENT CHARACTER}")
    character = f"""CASE
        WHEN code < {_FIRST_PLAIN_CODE} THEN {low_code_lookup("string(code)")}
        WHEN code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF} THEN {replacement_character}
        WHEN code BETWEEN {0xFDD0} AND {0xFDEF} OR code % {0x10000} >= {0xFFFE} THEN ''
        ELSE decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
    END"""
    return bind("code", code_point, character)


@cache
def _characters(closed: bool) -> Lookup:
    """Build a lookup of the named entities with a trailing semicolon if `closed`, or those without one otherwise."""
    return constant_lookup(
        {
            f"&{name}": text
            for name, text in html5.items()
            if name.endswith(";") == closed
        },
        "STRING",
    )
