"""Configurable word lists and the lookups that expose them to text expressions."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions import nouns, text
from keymood.functions.sql_text import Lookup, constant_lookup

MAX_ENTRIES = 2_000_000


class WordTable:
    """A token lookup table keyed by a unique `word` column.

    Entries are inlined in the query plan, so lookups need no shuffle and work the same way in batch queries, streams
    and SQL functions. Every task holds a copy, so tables with more than `max_entries` rows are rejected.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_entries: int,
        normalize_word: Callable[[str], str] = str,
    ):
        self._entries = entries.dropna(how="all", subset=entries.drop("word").columns)
        self._max_entries = max_entries
        self._spelling = normalize_word

    @cached_property
    def _columns(self) -> dict[str, list]:
        rows = self._entries.limit(self._max_entries + 1).toArrow()
        if len(rows) > self._max_entries:
            raise ValueError(
                f"a word list has over {self._max_entries} entries; raise max_entries to use it"
            )
        return rows.to_pydict()

    def as_dict(self, column: str) -> dict:
        """Return a mapping from each word to its value in `column`, skipping nulls."""
        return {
            word: value
            for word, value in zip(self._columns["word"], self._columns[column])
            if value is not None
        }

    def inline(self, column: str) -> Lookup:
        lookup = constant_lookup(
            self.as_dict(column), self._entries.schema[column].dataType.simpleString()
        )
        return lambda word: lookup(self._spelling(word))

    def derive(
        self,
        df: DataFrame,
        out: str,
        tokens: str,
        build_expr: Callable[..., str],
        *columns: str,
    ) -> DataFrame:
        """Add column `out` by applying `build_expr` to the `tokens` array and a lookup for each of `columns`."""
        derived_col = F.expr(build_expr("_tokens", *map(self.inline, columns)))
        return (
            df.withColumn("_tokens", F.expr(tokens))
            .withColumn(out, derived_col)
            .drop("_tokens")
        )


class WordLists:
    """Lookup tables for text cleaning, labelling and noun extraction.

    `lexicon` and `rewrites` follow the schemas of the `word_lexicon` and `text_rewrites` tables.
    """

    def __init__(
        self, lexicon: DataFrame, rewrites: DataFrame, max_entries: int = MAX_ENTRIES
    ):
        has_noun_tag = F.col("pos_tag").startswith("NN")
        self.lexicon = WordTable(
            lexicon.select(
                "word",
                "polarity_milli",
                "intensity_pct",
                F.when(F.col("is_stopword") & ~F.col("is_negation"), True).alias(
                    "is_dropped"
                ),
                # Store only tags that override the suffix heuristic, to keep the lookup small.
                F.when(
                    has_noun_tag != F.expr(nouns.looks_like_noun("word")), has_noun_tag
                ).alias("is_noun"),
            ),
            max_entries,
        )
        self.word_classes = WordTable(lexicon.select("word", "pos_tag"), max_entries)

        def select_rewrites(kind: str) -> DataFrame:
            return rewrites.filter(F.col("kind") == kind).select(
                F.col("form").alias("word"), "replacement"
            )

        self.contractions = WordTable(
            select_rewrites("contraction"), max_entries, text.plain_apostrophes
        )
        self.emoji = WordTable(select_rewrites("emoji"), max_entries)
