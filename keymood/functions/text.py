"""Cleaning and tokenization rules for informal text. Each takes and returns SQL expression strings."""

import string
from collections.abc import Collection, Mapping

from keymood.functions.sql_text import Lookup, constant_lookup, quote, replace_matches

# Unicode whitespace, for use inside a regex character class.
WHITESPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"

# Punctuation preserved during cleaning because it conveys tone or marks a community or hashtag.
PRESERVED_PUNCTUATION = "!?/#"

_ALPHANUMERIC = r"\p{L}\p{Nd}"
_URL_PATTERN = rf"(?:http|www)[^{WHITESPACE}]+"
_HTML_TAG_PATTERN = r"<[^>\n]*+>"
_SHORTCODE_PATTERN = r":[a-z_]++:"
_WORD_OR_SEPARATOR_PATTERN = (
    rf"[{_ALPHANUMERIC}]++(?:['’][{_ALPHANUMERIC}]++)*+|[^{_ALPHANUMERIC}]++"
)


def lowercase(text: str) -> str:
    return f"lower({text})"


def strip_urls(text: str) -> str:
    """Remove everything from `http` or `www` to the end of the token, even when it starts mid-word."""
    may_match = f"contains({text}, 'http') OR contains({text}, 'www')"
    return f"IF({may_match}, regexp_replace({text}, {quote(_URL_PATTERN)}, ''), {text})"


def strip_tags(text: str) -> str:
    """Remove `<...>` tags that do not span multiple lines."""
    return f"regexp_replace({text}, {quote(_HTML_TAG_PATTERN)}, '')"


def replace_emoji(text: str, emoji_names: Mapping[str, str]) -> str:
    """Replace each emoji in `emoji_names` with its space-padded name, preferring the longest match."""
    emojis = sorted(filter(None, emoji_names), key=len, reverse=True)
    if not emojis:
        return text
    pattern = (
        f"(?={_first_char_class(emojis)})(?:{'|'.join(map(_escape_regex, emojis))})"
    )
    name_lookup = constant_lookup(emoji_names, "STRING")
    may_match = (
        "true"
        if any(map(str.isascii, emojis))
        else f"length({text}) < octet_length({text})"
    )
    return replace_matches(
        text, pattern, lambda emoji: f"' ' || {name_lookup(emoji)} || ' '", may_match
    )


def expand_shortcodes(text: str) -> str:
    """Expand emoji shortcodes, e.g. `:thumbs_up:` to `thumbs up`."""
    return replace_matches(
        text,
        _SHORTCODE_PATTERN,
        lambda code: f"translate({code}, '_:', ' ')",
        f"contains({text}, ':')",
    )


def strip_punctuation(text: str) -> str:
    """Replace ASCII punctuation other than `PRESERVED_PUNCTUATION` with spaces."""
    chars_to_strip = "".join(
        char for char in string.punctuation if char not in PRESERVED_PUNCTUATION
    )
    return f"regexp_replace({text}, {quote(f'[{_escape_regex(chars_to_strip)}]')}, ' ')"


def collapse_whitespace(text: str) -> str:
    return f"array_join({tokens(text)}, ' ')"


def tokens(text: str) -> str:
    """Split on Unicode whitespace, dropping empty tokens."""
    return f"regexp_extract_all({text}, {quote(f'[^{WHITESPACE}]+')}, 0)"


def split_words(cleaned_text: str) -> str:
    """Split on ASCII spaces, dropping empty tokens."""
    return f"array_remove(split({cleaned_text}, ' '), '')"


def split_words_and_punctuation(cleaned_text: str) -> str:
    """Split like `split_words`, emitting each preserved punctuation mark as a separate token."""
    return f"regexp_extract_all({cleaned_text}, '[^ {PRESERVED_PUNCTUATION}]+|[{PRESERVED_PUNCTUATION}]', 0)"


def split_words_without_punctuation(cleaned_text: str) -> str:
    """Split like `split_words`, treating preserved punctuation marks as delimiters."""
    return f"regexp_extract_all({cleaned_text}, '[^ {PRESERVED_PUNCTUATION}]+', 0)"


def words_and_gaps(text: str) -> str:
    """Split text losslessly into words (including internal apostrophes) and separators."""
    return f"regexp_extract_all({text}, {quote(_WORD_OR_SEPARATOR_PATTERN)}, 0)"


def plain_apostrophes(word: str) -> str:
    ascii_apostrophe = quote("'")
    return f"replace({word}, '’', {ascii_apostrophe})"


def expand_contractions(pieces: str, expansion: Lookup) -> str:
    """Expand known contractions in the output of `words_and_gaps` and join it back into a string."""
    return f"array_join(transform({pieces}, piece -> coalesce({expansion('piece')}, piece)), '')"


def filter_stopwords(all_tokens: str, is_stopword: Lookup) -> str:
    return f"filter({all_tokens}, token -> {is_stopword('token')} IS NOT TRUE)"


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _first_char_class(alternatives: Collection[str]) -> str:
    """Build a first-character class as a cheap prefilter, so ordinary letters skip the long regex alternation."""
    first_chars = sorted({alternative[0] for alternative in alternatives})
    escaped_ascii = _escape_regex("".join(filter(str.isascii, first_chars)))
    non_ascii = [char for char in first_chars if not char.isascii()]
    non_ascii_range = (
        f"{_escape_regex(non_ascii[0])}-{_escape_regex(non_ascii[-1])}"
        if non_ascii
        else ""
    )
    return f"[{escaped_ascii}{non_ascii_range}]"
