"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed with each
dictionary and assigned the language with the smallest output. It is rejected if the margin over the runner-up is low.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymood.llm.frames import with_struct_fields
from keymood.operators.keyed import top_per_group
from keymood.session import create_small_df

UNDETERMINED = "und"

_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_OVERSAMPLE_MARGIN = 50

# Compress in chunks, since a long text would act as its own dictionary and mask the differences between languages.
_CHUNK_BYTES = 2048
# Without compressible padding, a very short text is stored uncompressed and has the same size in every language.
_TAIL_PADDING = bytes(200)
_ZSTD_SEARCH_PARAMS = {
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 17,
    "search_log": 5,
    "min_match": 4,
}


def train_dictionaries(
    labelled_docs: DataFrame,
    docs_per_language: int = 1000,
    dictionary_bytes: int = 64 << 10,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Train a dictionary for each non-null `lang` that has a text containing letters, most frequent language first.

    Each is trained on the full text of up to `docs_per_language` rows, sampled by text hash. Words with the highest
    document frequency come last, where back-references are cheapest. To bound the size of the result, raises
    `ValueError` if there are more than `max_languages` languages.
    """

    @F.arrow_udf("array<binary>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_words(text.as_py()))) for text in texts], pa.list_(pa.binary())
        )

    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    distinct_counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts_by_lang = dict(
        distinct_counts.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
    )
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    sample = _sample_per_language(valid_docs, counts_by_lang, docs_per_language)
    doc_frequencies = (
        sample.select("lang", F.explode(extract_distinct_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.length("word"), "word"
    )
    with_cumulative_bytes = doc_frequencies.withColumn(
        "filled", F.sum(F.length("word") + 1).over(frequency_window)
    )
    top_words = (
        with_cumulative_bytes.filter(F.col("filled") <= dictionary_bytes)
        .toArrow()
        .sort_by([("filled", "descending")])
    )
    words_by_lang = {lang: [] for lang in counts_by_lang}
    for row in top_words.to_pylist():
        words_by_lang[row["lang"]].append(row["word"])
    return {lang: b" %b " % b" ".join(words) for lang, words in words_by_lang.items()}


def _sample_per_language(
    docs: DataFrame, counts_by_lang: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample the `limit` distinct texts with the smallest hashes for each language.

    The scan is pre-filtered to about twice the required number of texts, so the input to the ranking task does not
    grow with the corpus.
    """
    fractions = [
        {"lang": lang, "share": (2 * limit + _OVERSAMPLE_MARGIN) / count}
        for lang, count in counts_by_lang.items()
    ]
    with_fractions = docs.join(
        F.broadcast(
            create_small_df(docs.sparkSession, fractions, "lang STRING, share DOUBLE")
        ),
        "lang",
    )
    sampled = with_fractions.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    ).filter("draw <= share")
    return top_per_group(sampled.distinct(), ["lang"], ["draw"], limit)


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, based only on the full `text`.

    `score` is the margin: the best language's relative reduction in compressed size over the runner-up. Rows below
    `min_margin` are rejected, and their `lang_pred` is only a best guess. Ties go to the earlier dictionary. With a
    single language, the baseline is compression without a dictionary. Texts that are null or contain no letters are
    rejected as `und` with a score of 0, as are all texts if `dictionaries` is empty.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(broadcast_dictionaries.value)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [classifier.predict(text.as_py()) for text in texts], result_type
            )

    predictions = with_struct_fields(
        docs, predict_language.asNondeterministic()("text")
    )
    return predictions.withColumn(
        "rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_margin)
    )


class CompressionClassifier:
    """Language classifier that compares compressed sizes, using one compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        params = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_LAZY,
            write_content_size=0,
            **_ZSTD_SEARCH_PARAMS,
        )
        self._plain = zstandard.ZstdCompressor(compression_params=params)
        self._compressors = {
            lang: zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=params,
            )
            for lang, content in dictionaries.items()
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and its margin over the runner-up."""
        if not self._compressors or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = b" %b " % b" ".join(_words(text))
        chunks = [
            data[start : start + _CHUNK_BYTES] + _TAIL_PADDING
            for start in range(0, len(data), _CHUNK_BYTES)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(chunk)) for chunk in chunks)

        sizes = {
            lang: get_compressed_size(compressor)
            for lang, compressor in self._compressors.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        runner_up_size = (
            sizes[other_langs[0]] if other_langs else get_compressed_size(self._plain)
        )
        return best_lang, max(0.0, 1 - sizes[best_lang] / runner_up_size)


def _words(text: str) -> list[bytes]:
    """Split `text` into lowercase words, dropping ASCII digits and punctuation, which are common to all languages."""
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
