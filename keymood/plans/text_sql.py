"""DuckDB SQL equivalents of the text jobs. Each stage transforms a relation with `seq` and `content` columns."""

import html
from html.entities import html5

from keymood.plans.common_sql import WHITE_SPACE, lowercase

BODIES = "(SELECT seq, body AS content FROM raw_comments)"
STORED_TEXTS = "(SELECT seq, cleaned AS content FROM processed_comments)"

_TOKEN = f"'[^{WHITE_SPACE}]+'"
_WORD_OR_MARK = "'[!?/#]|[^ !?/#]+'"


def _tokenize(relation: str, pattern: str) -> str:
    """Explode regex matches into rows of `seq`, `place` and `piece`. A text with no matches yields one null token."""
    return f"""(
        SELECT seq, content IS NULL AS is_null, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM (SELECT *, coalesce(nullif(regexp_extract_all(content, {pattern}), []), [NULL]) AS pieces FROM {relation})
    )"""


def _concat_tokens(expression: str, separator: str) -> str:
    return f"CASE WHEN NOT is_null THEN coalesce(string_agg({expression}, '{separator}' ORDER BY place), '') END"


def _counted(expression: str) -> str:
    return f"CASE WHEN NOT is_null THEN count({expression})::INT END"


def _replace_tokens(
    relation: str, pattern: str, replacement: str, joins: str = ""
) -> str:
    content = _concat_tokens(f"coalesce({replacement}, piece)", "")
    return f"(SELECT seq, {content} AS content FROM {_tokenize(relation, pattern)} {joins} GROUP BY seq, is_null)"


def _transform_content(relation: str, expression: str) -> str:
    return f"(SELECT seq, {expression} AS content FROM {relation})"


def _characters(entities: dict[str, str]) -> str:
    chr_exprs = {
        name: " || ".join(f"chr({ord(c)})" for c in text) or "''"
        for name, text in entities.items()
    }
    return (
        "(VALUES "
        + ", ".join(
            f"('{name}', {expression})" for name, expression in chr_exprs.items()
        )
        + ")"
    )


def unescape_html(relation: str) -> str:
    legacy_pattern = "|".join(
        sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
    )
    code_point = "coalesce(try_cast(regexp_replace(trim(piece, '&#;'), '^[xX]', '0x') AS INT), 1114112)"
    return _replace_tokens(
        relation,
        "'&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]*;?|[^&]+'",
        f"""CASE WHEN piece IS NULL OR piece NOT LIKE '&#%'
                 THEN coalesce(named.decoded, legacy.decoded || substr(piece, length(legacy.name) + 2))
                 WHEN {code_point} < 160 THEN control.decoded
                 WHEN {code_point} BETWEEN 55296 AND 57343 OR {code_point} > 1114111 THEN chr(65533)
                 WHEN {code_point} BETWEEN 64976 AND 65007 OR {code_point} & 65534 = 65534 THEN ''
                 ELSE chr({code_point}) END""",
        f"""LEFT JOIN {_characters(html5)} named(name, decoded) ON '&' || named.name = piece
            LEFT JOIN {_characters({name: html5[name] for name in legacy_pattern.split("|")})} legacy(name, decoded)
                ON legacy.name = regexp_extract(piece, '^&({legacy_pattern})', 1)
            LEFT JOIN {_characters({str(n): html.unescape(f"&#{n};") for n in range(160)})} control(name, decoded)
                ON control.name = {code_point}::VARCHAR""",
    )


def lowercase_text(relation: str) -> str:
    return _transform_content(relation, lowercase("content"))


def expand_contractions(relation: str) -> str:
    lookup_join = "LEFT JOIN (FROM text_rewrites WHERE kind = 'contraction') ON form = replace(piece, '’', '''')"
    return _replace_tokens(
        relation,
        r"'(?s)[\pL\p{Nd}]+(?:[''’][\pL\p{Nd}]+)*|.'",
        "replacement",
        lookup_join,
    )


def remove_urls(relation: str) -> str:
    return _transform_content(
        relation, f"regexp_replace(content, '(http|www)[^{WHITE_SPACE}]+', '', 'g')"
    )


def remove_tags(relation: str) -> str:
    return _transform_content(
        relation, r"regexp_replace(content, '<[^>\n]*>', '', 'g')"
    )


def replace_emoji(relation: str) -> str:
    emoji = "(FROM text_rewrites WHERE kind = 'emoji' AND form <> '')"
    longest_first = (
        "string_agg(regexp_escape(form) || '|', '' ORDER BY length(form) DESC)"
    )
    pattern = f"(SELECT concat('(?s)', {longest_first}, '.') FROM {emoji})"
    return _replace_tokens(
        relation,
        pattern,
        "' ' || replacement || ' '",
        f"LEFT JOIN {emoji} ON form = piece",
    )


def expand_shortcodes(relation: str) -> str:
    shortcode_text = (
        "CASE WHEN piece LIKE ':%:' THEN replace(trim(piece, ':'), '_', ' ') END"
    )
    return _replace_tokens(relation, "':[a-z_]+:|:|[^:]+'", shortcode_text)


def remove_punctuation(relation: str) -> str:
    return _transform_content(
        relation, "regexp_replace(content, '[^[:^punct:]!?/#]', ' ', 'g')"
    )


def collapse_whitespace(relation: str) -> str:
    return _transform_content(
        relation, f"trim(regexp_replace(content, '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"
    )


def remove_stopwords(relation: str) -> str:
    return f"""(
        SELECT seq, {_concat_tokens("CASE WHEN word IS NULL THEN piece END", " ")} AS content, {_counted("word")} AS dropped
        FROM {_tokenize(relation, _TOKEN)}
        LEFT JOIN (FROM word_lexicon WHERE is_stopword AND NOT is_negation) ON word = piece
        GROUP BY seq, is_null
    )"""


def label_sentiment(relation: str, full_rules: bool) -> str:
    is_negator = "piece IN ('no', 'nor', 'not', 'never')"
    return f"""(
        SELECT seq, CASE WHEN is_null THEN NULL WHEN count(worth) = 0 THEN 0.5
                         ELSE (least(greatest(sum(worth)::DOUBLE / count(worth), -1), 1) + 1) / 2 END AS sentiment
        FROM (
            SELECT seq, is_null,
                   CASE WHEN {full_rules} THEN lag(intensity_pct) OVER in_text END AS scale,
                   lag({is_negator}) OVER in_text OR (scale IS NOT NULL AND lag({is_negator}, 2) OVER in_text) AS negated,
                   {full_rules} AND lead(piece) OVER in_text = '!' AS stressed,
                   polarity_milli::HUGEINT * 0.001 * coalesce(scale, 100) * 0.01
                       * if(negated, -0.5, 1) * if(stressed, 1.25, 1) AS worth
            FROM {_tokenize(relation, _WORD_OR_MARK if full_rules else "'[^ ]+'")} LEFT JOIN word_lexicon ON word = piece
            WINDOW in_text AS (PARTITION BY seq ORDER BY place)
        )
        GROUP BY seq, is_null
    )"""


def extract_nouns(relation: str) -> str:
    noun_heuristic = r"regexp_matches(piece, '\pL') AND NOT regexp_matches(piece, '(ly|ing|ed|ble|ous|ful)$')"
    noun = f"CASE WHEN coalesce(pos_tag LIKE 'NN%', {noun_heuristic}) THEN piece END"
    return f"""(
        SELECT seq, {_concat_tokens(noun, ", ")} AS nouns, {_counted(noun)} AS noun_count
        FROM {_tokenize(relation, _WORD_OR_MARK)} LEFT JOIN word_lexicon ON word = piece
        GROUP BY seq, is_null
    )"""


_STRIPPED = remove_tags(
    remove_urls(expand_contractions(lowercase_text(unescape_html(BODIES))))
)
_CLEANED = remove_stopwords(
    remove_punctuation(expand_shortcodes(replace_emoji(_STRIPPED)))
)

CLEANED_TEXT = f"SELECT seq, content AS cleaned FROM {_CLEANED}"
UNESCAPED_TEXT = f"SELECT seq, content AS unescaped FROM {unescape_html(BODIES)}"
EXPANDED_TEXT = f"SELECT seq, content AS expanded FROM {expand_contractions(lowercase_text(BODIES))}"
STRIPPED_TEXT = f"SELECT seq, content AS stripped FROM {remove_tags(remove_urls(lowercase_text(BODIES)))}"
DEMOJIZED_TEXT = (
    f"SELECT seq, content AS worded FROM {expand_shortcodes(replace_emoji(BODIES))}"
)
TEXT_WITHOUT_STOPWORDS = f"SELECT seq, content AS kept, dropped FROM {remove_stopwords(lowercase_text(BODIES))}"
NOUNS = f"SELECT * FROM {extract_nouns(_CLEANED)}"

SENTIMENT_LABELS = f"""
WITH texts AS MATERIALIZED {_CLEANED}
SELECT seq, basic.sentiment AS basic_sentiment, complete.sentiment
FROM {label_sentiment("texts", False)} basic JOIN {label_sentiment("texts", True)} complete USING (seq)
"""

LONG_TOKENS = f"""
SELECT seq, {_concat_tokens("keyword", ", ")} AS keywords, {_counted("keyword")} AS keyword_count
FROM (SELECT *, CASE WHEN length(piece) > 2 THEN piece END AS keyword FROM {_tokenize(STORED_TEXTS, _TOKEN)})
GROUP BY seq, is_null
"""

ANALYSED_TEXT = f"""
WITH texts AS MATERIALIZED {_CLEANED}
SELECT seq, content AS cleaned, sentiment, nouns
FROM texts JOIN {label_sentiment("texts", True)} USING (seq) JOIN {extract_nouns("texts")} USING (seq)
"""
