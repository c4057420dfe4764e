"""Detect and mask personally identifiable information (PII), with built-in SQL functions only and without a shuffle.

A regular expression finds non-overlapping candidate spans of each kind, left to right. A validator accepts or rejects
each candidate, by checksum where the kind has one. Context words then raise or lower its score. Distinctive
kinds pass the default threshold regardless of context, while ambiguous ones need a supporting word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions.sql_text import bind, quote
from keymood.llm.frames import temp_column_name
from keymood.llm.text_sql import (
    encode_code_points,
    prefix_scan,
    decode_code_point_range,
)

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|order|invoice|serial|tracking|isbn|sku|sample|dummy"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `pattern` must not match the empty string. `trigger` is a cheaper prefilter that must match every text that
    `pattern` does. `is_valid` maps a match's SQL expression to a predicate. `supporting_words` is a regex alternation.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    is_valid: Callable[[str], str] = lambda match: "true"
    trigger: str = "[0-9]"


def _extract_digits(match: str) -> str:
    return f"regexp_replace({match}, '[^0-9]', '')"


def _passes_luhn(match: str, min_digits: int, max_digits: int) -> str:
    """Build a SQL predicate that validates the digit count and the Luhn (mod 10) checksum."""
    term = "IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
    checksum = f"aggregate(transform(split(reverse(digits), ''), (digit, place) -> {term}), 0, (sum, term) -> sum + term)"
    return bind(
        "digits",
        _extract_digits(match),
        f"IF(length(digits) BETWEEN {min_digits} AND {max_digits}, {checksum} % 10 = 0, false)",
    )


def _passes_mod_97(match: str) -> str:
    """Build the IBAN check: move the first four characters to the end, map letters to 10-35, require 1 modulo 97."""
    symbols = f"split(replace(substring({match}, 5) || left({match}, 4), ' '), '')"
    dividend = "rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))"
    return f"aggregate({symbols}, 0, (rest, symbol) -> ({dividend}) % 97) = 1"


def _iban_pattern() -> str:
    patterns = (
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(patterns)})\b"


_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

# The possessive quantifiers and start-of-match assertions do not affect what matches. They keep matching linear and
# avoid stack overflows on very long runs of letters or digits.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    "mail|email|contact|write|courriel|correo",
    trigger="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    0.75,
    "ip|address|host|server|client|login",
    lambda match: f"forall(split({match}, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    0.8,
    _CARD_CONTEXT_WORDS,
    lambda match: _passes_luhn(match, 14, 19),
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.75,
    _PHONE_CONTEXT_WORDS,
    lambda match: f"length({_extract_digits(match)}) BETWEEN 10 AND 15",
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    0.9,
    "iban|account|bank|transfer|konto|compte|cuenta",
    _passes_mod_97,
)
SHORT_CARD = Recognizer(
    "short_card",
    CARD.pattern,
    0.3,
    _CARD_CONTEXT_WORDS,
    lambda match: _passes_luhn(match, 12, 13),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[0-9(])(?<![0-9+][ ().-]{0,2})(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
    0.3,
    _PHONE_CONTEXT_WORDS,
)
SSN = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    0.4,
    "ssn|social security|taxpayer",
    lambda match: f"{match} NOT RLIKE '^(000|666|9)|-00-|0000$'",
)

# `CARD` and `PHONE` greedily consume an adjacent number and then fail validation. These match common formats there.
_CARD_PATTERN = r"(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
ADJOINING_CARD = Recognizer(
    "adjoining_card",
    rf"(?=[2-6])(?<![0-9])(?:(?<=[0-9][ -]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[ -][0-9]))",
    0.6,
    _CARD_CONTEXT_WORDS,
    CARD.is_valid,
)
ADJOINING_PHONE = Recognizer(
    "adjoining_phone",
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{3,4}){2}(?![0-9])(?=(?:[ ().-]*+[0-9]){5})",
    0.6,
    _PHONE_CONTEXT_WORDS,
    PHONE.is_valid,
)

BASIC_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (
    *BASIC_RECOGNIZERS,
    IBAN,
    SHORT_CARD,
    LOCAL_PHONE,
    SSN,
    ADJOINING_CARD,
    ADJOINING_PHONE,
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    out: str = "spans",
) -> DataFrame:
    """Add `out`, an array of PII spans (`kind`, `start`, `end`, `score`) in the full `text`; empty for null text.

    Positions are zero-based code point offsets, with the end exclusive. Spans are sorted by start, then by
    recognizer order. Spans of different kinds may overlap.
    """
    spans_by_trigger: dict[str, list[str]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _scored_spans(recognizer, rank)
        )
    candidates = (
        f"IF(text RLIKE {quote(trigger)}, concat({', '.join(spans)}), array())"
        for trigger, spans in spans_by_trigger.items()
    )
    accepted_spans = f"sort_array(filter(concat({', '.join(candidates)}), span -> span.score >= {float(min_score)}D))"
    output_spans = f"transform({accepted_spans}, span -> struct(span.kind, span.start, span.end, span.score))"
    return docs.withColumn(out, F.expr(output_spans))


def mask_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as `<EMAIL>`. Overlapping spans share the first one's mask.

    Null texts and texts without PII are left unchanged.
    """
    spans_col = temp_column_name()
    prefix_and_mask = f"{decode_code_point_range('encoded', 'covered[i]', 'span.start')} || '<' || upper(span.kind) || '>'"
    parts = f"transform({spans_col}, (span, i) -> IF(span.start < covered[i], '', {prefix_and_mask}))"
    suffix = decode_code_point_range(
        "encoded", "element_at(covered, -1)", "length(text)"
    )
    running_max_end = prefix_scan(
        f"{spans_col}.end", lambda a, b: f"greatest({a}, {b})"
    )
    masked = bind(
        "encoded",
        encode_code_points("text"),
        bind("covered", running_max_end, f"array_join({parts}, '') || {suffix}"),
    )
    detected_df = detect_pii(docs, min_score, recognizers, spans_col)
    return detected_df.withColumn(
        "text", F.expr(f"IF(size({spans_col}) = 0, text, {masked})")
    ).drop(spans_col)


def _scored_spans(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for all matches in `text`, with offsets from gap and match lengths. Invalid matches score null."""

    def context_contains(words: str) -> str:
        return (
            f"int(context RLIKE {quote(rf'(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})')})"
        )

    context = f"right(gaps[i], {_CONTEXT_CHARACTERS}) || ' ' || left(gaps[i + 1], {_CONTEXT_CHARACTERS})"
    has_positive = context_contains(recognizer.supporting_words)
    has_negative = context_contains(_NEGATIVE_CONTEXT_WORDS)
    adjusted_score = (
        f"{recognizer.score} + {_SUPPORT} * {has_positive} - {_DOUBT} * {has_negative}"
    )
    score = bind("context", context, f"double(greatest(0, least(1, {adjusted_score})))")
    span = f"""named_struct(
        'start', ends[i + 1] - length(hit), 'rank', {rank}, 'end', ends[i + 1], 'kind', {quote(recognizer.kind)},
        'score', IF({recognizer.is_valid("hit")}, {score}, NULL))"""
    ends = prefix_scan(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))",
        lambda a, b: f"{a} + {b}",
    )
    pattern = quote(recognizer.pattern)
    spans = bind(
        "gaps",
        f"split(text, {pattern})",
        bind("ends", ends, f"transform(hits, (hit, i) -> {span})"),
    )
    return bind(
        "hits",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(hits) = 0, array(), {spans})",
    )
