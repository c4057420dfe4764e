"""Count the tokens a unigram tokenizer would produce for each text, without materialising them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. A Viterbi pass over the matches keeps only
the best score and its token count at each position, so no lattice or backtracking is needed.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keymood.llm.arrays import lengths_to_offsets, iter_text_slices
from keymood.llm.word_cache import WordCache

# Unigram tokenizers score an out-of-vocabulary character this far below the vocabulary's minimum score.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the length of the best unigram segmentation of the whole `text`, or 0 if it is null or empty.

    `model_path` points to a SentencePiece model, whose normaliser, pieces, scores and byte fallback are used. BOS and
    EOS tokens are not counted. The count is exact for a unigram model. A BPE model is treated as a unigram model over
    its pieces, so the result only approximates its true token count.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(Vocabulary.of_sentencepiece(model.value))
        for texts in batches:
            yield counter.count_texts(texts)

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer pieces and their scores.

    Unknown characters count as one token per byte with `byte_fallback`, otherwise as one token per consecutive run.
    """

    scores: Mapping[str, float]
    byte_fallback: bool
    normalize: Callable[[str], str] = str

    @classmethod
    def of_sentencepiece(cls, model: bytes) -> "Vocabulary":
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        is_byte = processor.is_byte(ids)
        special_flags = zip(
            is_byte,
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        )
        entries = zip(
            processor.id_to_piece(ids), processor.get_score(ids), special_flags
        )
        scores = {piece: score for piece, score, flags in entries if not any(flags)}
        scores_are_ranks = all(score.is_integer() for score in scores.values())
        return cls(
            _zipf_log_probs(list(scores)) if scores_are_ranks else scores,
            any(is_byte),
            processor.normalize,
        )


def _zipf_log_probs(pieces: list[str]) -> dict[str, float]:
    """Assign Zipf log-probabilities to pieces that only have a rank. Rounding to float32 keeps their sums exact."""
    weights = 1 / np.arange(1, len(pieces) + 1)
    return dict(
        zip(pieces, np.log(weights / weights.sum()).astype(np.float32).tolist())
    )


class TokenCounter:
    """Token counter that, like unigram tokenizers, breaks score ties by taking the path with the longest last piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._words = WordCache(
            self._cuts(), lambda words: list(map(self.count, words)), pa.int64()
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each raw text."""
        totals = []
        for batch in iter_text_slices(texts):
            normalized = [
                self._vocabulary.normalize(text) if text else ""
                for text in batch.to_pylist()
            ]
            counts, offsets = self._words.values(
                pa.array(normalized, pa.large_string())
            )
            totals.extend(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))
        return pa.array(totals, pa.int64())

    def count(self, word: str) -> int:
        """Return the token count of already normalised text."""
        if not self._characters.issuperset(word):
            return self._count_with_unknowns(word)
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * (len(word) + 1)
        # Among matches with the same end position, the automaton yields the longest first.
        for end, (length, score) in self._automaton.iter(word):
            start = end + 1 - length
            if (score := score + best_scores[start]) > best_scores[end + 1]:
                best_scores[end + 1], counts[end + 1] = score, counts[start] + 1
        return counts[-1]

    def _count_with_unknowns(self, word: str) -> int:
        """Count tokens like `count`, trying an unknown token last at each character that is not itself a piece."""
        best_scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = self._automaton.iter(word)
        match = next(matches, None)
        for end, character in enumerate(word):
            max_score, count, is_unknown = -inf, 0, False
            while match and match[0] == end:
                length, score = match[1]
                if score + best_scores[-length] > max_score:
                    max_score = score + best_scores[-length]
                    count = counts[-length] + 1
                match = next(matches, None)
            if (
                character not in self._characters
                and self._unknown_score + best_scores[-1] > max_score
            ):
                added_tokens = (
                    len(character.encode())
                    if self._vocabulary.byte_fallback
                    else not prev_is_unknown
                )
                max_score = self._unknown_score + best_scores[-1]
                count = counts[-1] + added_tokens
                is_unknown = True
            best_scores.append(max_score)
            counts.append(count)
            prev_is_unknown = is_unknown
        return counts[-1]

    def _cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split: no piece or run of unknown characters spans them."""
        split_mask = np.ones((256, 256), bool)
        if not self._vocabulary.byte_fallback:
            is_known = np.array(
                [byte < 0x80 and chr(byte) in self._characters for byte in range(256)]
            )
            split_mask = is_known[:, None] | is_known
        split_mask[:, 0x80:0xC0] = False
        for left, right in {
            pair
            for piece in self._vocabulary.scores
            for pair in pairwise(piece.encode())
        }:
            split_mask[left, right] = False
        return split_mask
