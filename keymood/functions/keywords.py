"""SQL expression builders for splitting stored keyword lists and normalizing keywords for serving."""

import re
import unicodedata
from functools import cache

from keymood.functions.sql_text import Lookup, constant_lookup, quote

# All whitespace and all characters that decompose to ASCII are in the first two Unicode planes.
_CODE_POINTS = range(0x20000)

# Equivalent to [^A-Za-z0-9_], but many times faster on Java 17.
_NON_WORD_PATTERN = quote(r"\W")


def split_keywords(keywords_csv: str) -> str:
    """Split a comma-separated list into non-empty, lowercase keywords without trimming them."""
    return f"array_remove(split(lower({keywords_csv}), ','), '')"


def trim_keyword(keyword: str) -> str:
    # ASCII spaces are by far the most common whitespace and are much cheaper to trim separately.
    return f"btrim(ltrim({keyword}), {quote(_whitespace_chars())})"


def distinct_keywords(keywords_csv: str) -> str:
    """Return the distinct keywords of a comma-separated list, in order of first occurrence."""
    return f"array_distinct(transform({split_keywords(keywords_csv)}, piece -> {trim_keyword('piece')}))"


def canonical_form(text: str) -> str:
    """Apply NFKD normalization, keep only ASCII letters, digits and underscores, and lowercase the result."""
    # NFKD decomposes each character independently and reorders only combining marks, which are dropped anyway.
    # A per-character lookup table therefore gives the same result without a Python UDF.
    ascii_form = f"lower(regexp_replace({text}, {_NON_WORD_PATTERN}, ''))"
    folded_form = f"array_join(transform(split({text}, ''), letter -> {_ascii_folding_lookup()('letter')}), '')"
    return f"IF(length({text}) = octet_length({text}), {ascii_form}, {folded_form})"


@cache
def _whitespace_chars() -> str:
    return "".join(filter(str.isspace, map(chr, _CODE_POINTS)))


@cache
def _ascii_folding_lookup() -> Lookup:
    word_char_pattern = re.compile(r"[A-Za-z0-9_]")
    candidates = (
        c for c in map(chr, _CODE_POINTS) if c.isascii() or unicodedata.decomposition(c)
    )
    folding_map = {
        c: "".join(word_char_pattern.findall(unicodedata.normalize("NFKD", c))).lower()
        for c in candidates
    }
    return constant_lookup(
        {c: folded for c, folded in folding_map.items() if folded}, "STRING"
    )
