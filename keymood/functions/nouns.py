"""SQL expression builders for rule-based keyword extraction from token arrays."""

from keymood.functions.sql_text import Lookup, quote

# Suffixes that mark an out-of-vocabulary word as an adverb, verb form or adjective.
NON_NOUN_SUFFIXES = ("ly", "ing", "ed", "ble", "ous", "ful")

_LETTER_PATTERN = quote(r"\p{L}")


def has_letter(token: str) -> str:
    return f"{token} RLIKE {_LETTER_PATTERN}"


def looks_like_noun(token: str) -> str:
    """Use a suffix heuristic to check whether a word missing from the tag dictionary is a noun."""
    has_non_noun_suffix = " OR ".join(
        f"endswith({token}, '{suffix}')" for suffix in NON_NOUN_SUFFIXES
    )
    return f"(NOT ({has_non_noun_suffix}) AND {has_letter(token)})"


def nouns(tokens: str, is_noun: Lookup) -> str:
    return f"filter({tokens}, token -> coalesce({is_noun('token')}, {looks_like_noun('token')}))"


def long_tokens(tokens: str, min_length: int) -> str:
    return f"filter({tokens}, token -> length(token) >= {min_length})"
