"""Apply an expensive per-word function to texts, caching the result for each distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_MAX_WORDS, _MAX_WORD_LENGTH = 1_000_000, 48


class WordCache:
    """Splits texts into words and caches their computed values in bounded memory.

    `split_mask[a, b]` is true if there is a word boundary between the UTF-8 bytes a and b. Words keep their
    whitespace, so concatenating them reproduces the text. `compute` maps a list of words to their values.
    """

    def __init__(
        self,
        split_mask: np.ndarray,
        compute: Callable[[list[str]], list],
        value_type: pa.DataType,
    ):
        self._cuts = split_mask.ravel()
        self._compute = compute
        self._value_type = value_type
        self._known = {}

    def values(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of per-word values and each text's offset into it. The last offset is the word count."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        _, offsets, content = texts.buffers()
        text_bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(content, np.uint8, text_bounds[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_bounds] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), content
        ).dictionary_encode()
        return self._values_of(words.dictionary).take(words.indices), np.searchsorted(
            splits, text_bounds
        )

    def _values_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_WORDS:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        cache_misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            cache_misses, self._compute([words[index] for index in cache_misses])
        ):
            values[index] = value
            if len(words[index]) <= _MAX_WORD_LENGTH:
                self._known[words[index]] = value
        return pa.array(values, self._value_type)
