"""Small English word lists for getting started. For production use, pass larger lists as tables."""

import unicodedata

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from keymood.functions.labels import NEGATORS
from keymood.operators.word_lists import WordLists
from keymood.schemas import TABLES
from keymood.session import create_small_df

# Sentiment words, keyed by polarity in thousandths.
_WORDS_BY_POLARITY = {
    1000: "awesome best excellent perfect wonderful",
    800: "amazing beautiful brilliant delicious fantastic great love",
    600: "enjoy fun glad good happy lovely nice",
    300: "better cool decent fair fine helpful interesting",
    -300: "boring odd slow weak worse",
    -600: "angry annoying bad broken poor sad ugly wrong",
    -800: "disappointing hate stupid useless worthless",
    -1000: "awful disgusting horrible terrible worst",
}

# Adverbs, keyed by the percentage multiplier they apply to the next word's polarity.
_INTENSIFIERS = {
    30: "barely hardly",
    60: "slightly somewhat",
    120: "quite really",
    150: "extremely incredibly totally",
}

# Maps each (suffix, expansion) pair to the words that take that suffix.
_CONTRACTION_SUFFIXES = {
    (
        "n't",
        "not",
    ): "are could did do does had has have is might must need should was were would",
    ("'s", "is"): "he here it she that there what who",
    ("'re", "are"): "they we you",
    ("'ve", "have"): "could i should they we would you",
    ("'ll", "will"): "he i it she they we you",
    ("'d", "would"): "he i she they we you",
    ("'m", "am"): "i",
}
_IRREGULAR_CONTRACTIONS = {
    "ain't": "is not",
    "can't": "can not",
    "cannot": "can not",
    "won't": "will not",
}

# Unicode blocks containing pictographs.
_EMOJI_BLOCKS = (
    range(0x2600, 0x27C0),
    range(0x1F300, 0x1F700),
    range(0x1F900, 0x1FA00),
)


def starter_word_lists(spark: SparkSession) -> WordLists:
    lexicon_df = create_small_df(spark, _lexicon_rows(), TABLES["word_lexicon"])
    return WordLists(
        lexicon_df, create_small_df(spark, _rewrite_rows(), TABLES["text_rewrites"])
    )


def _lexicon_rows() -> list[dict]:
    stopwords = set(StopWordsRemover.loadDefaultStopWords("english"))
    polarity = {
        word: score
        for score, words in _WORDS_BY_POLARITY.items()
        for word in words.split()
    }
    intensity = {
        word: percent
        for percent, words in _INTENSIFIERS.items()
        for word in words.split()
    }
    pos_tags = dict.fromkeys(polarity, "JJ") | dict.fromkeys(
        [*intensity, *NEGATORS], "RB"
    )
    return [
        {
            "word": word,
            "polarity_milli": polarity.get(word),
            "intensity_pct": intensity.get(word),
            "pos_tag": pos_tags.get(word),
            "is_stopword": word in stopwords,
            "is_negation": word in NEGATORS,
        }
        for word in sorted(stopwords | set(pos_tags))
    ]


def _rewrite_rows() -> list[dict]:
    contractions = {
        word + suffix: f"{word} {expansion}"
        for (suffix, expansion), words in _CONTRACTION_SUFFIXES.items()
        for word in words.split()
    } | _IRREGULAR_CONTRACTIONS
    contractions |= {
        form.replace("'", ""): expanded
        for form, expanded in contractions.items()
        if form.endswith("n't")
    }
    unicode_names = {
        chr(code): unicodedata.name(chr(code), "")
        for block in _EMOJI_BLOCKS
        for code in block
    }
    emoji = {
        form: name.lower().replace(" ", "_")
        for form, name in unicode_names.items()
        if name
    }
    return [
        {"form": form, "kind": kind, "replacement": replacement}
        for kind, rewrites in (("contraction", contractions), ("emoji", emoji))
        for form, replacement in rewrites.items()
    ]
