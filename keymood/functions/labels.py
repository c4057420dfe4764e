"""SQL expression builders for lexicon-based sentiment labels over token arrays.

A label is the mean polarity of the sentiment words, clamped to [-1, 1] and rescaled to [0, 1]. Token
scores are fixed-point integers with a single final division, so scores that cancel out give exactly
0.5 regardless of order.
"""

from keymood.functions.sql_text import Lookup, bind, quote

# Words that flip and halve the polarity of the following sentiment word.
NEGATORS = ("no", "nor", "not", "never")

_THOUSANDTHS = 1000
_PERCENT = 100
_HALVES = 2
_QUARTERS = 4


def basic_label(tokens: str, polarity: Lookup) -> str:
    """Compute the label with negation only: polarity is multiplied by -0.5 directly after a negator."""
    negation_factor = f"IF({_is_negator(f'get({tokens}, i - 1)')}, -1, 2)"
    return _sentiment_label(
        tokens,
        f"bigint({polarity('token')}) * {negation_factor}",
        _THOUSANDTHS * _HALVES,
    )


def full_label(tokens: str, polarity: Lookup, intensity: Lookup) -> str:
    """Compute the label with negation, intensifiers and emphasis.

    An intensifier scales the next word, and negation applies across it. A following `!` multiplies the score by 1.25.
    """
    previous = f"get({tokens}, i - 1)"
    second_previous = f"get({tokens}, i - 2)"
    intensity_pct = intensity(previous)
    is_negated = f"{_is_negator(previous)} OR ({intensity_pct} IS NOT NULL AND {_is_negator(second_previous)})"
    emphasis_factor = f"IF(get({tokens}, i + 1) = '!', 5, 4)"
    token_score = f"bigint({polarity('token')}) * coalesce({intensity_pct}, 100) * IF({is_negated}, -1, 2) * {emphasis_factor}"
    return _sentiment_label(
        tokens, token_score, _THOUSANDTHS * _PERCENT * _HALVES * _QUARTERS
    )


def _is_negator(token: str) -> str:
    return f"{token} IN ({', '.join(map(quote, NEGATORS))})"


def _sentiment_label(tokens: str, token_score: str, scale: int) -> str:
    scores = f"filter(transform({tokens}, (token, i) -> {token_score}), worth -> worth IS NOT NULL)"
    limit = f"({scale}L * size(hits))"
    total = "aggregate(hits, 0L, (total, worth) -> total + worth)"
    rescaled = (
        f"(greatest(least({total}, {limit}), -{limit}) + {limit}) / (2 * {limit})"
    )
    return bind(
        "hits",
        scores,
        f"CASE WHEN size(hits) > 0 THEN {rescaled} WHEN hits IS NOT NULL THEN 0.5D END",
    )
