"""Tokenise documents and split them into pieces that fit a training sequence."""

import re
import string
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keymood.llm.arrays import lengths_to_offsets, iter_text_slices
from keymood.llm.word_cache import WordCache

_ID_BYTES = 4

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 upward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Matches words that the pre-tokenizer does not split, which can therefore be passed directly to the BPE model.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` in the document, `length` and `ids`.

    Each text is encoded in full with the `tokenizers` file and terminated with `eos_id`, so a null or empty text is one
    token. Only documents longer than `capacity` are split. The first piece holds the remainder, so all others are
    full-length and the EOS token follows a full context. `ids` is stored as little-endian uint32.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _build_word_encoder(tokenizer_broadcast.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                word_ids, bounds = encoder.values(texts)
                _, offsets, data = word_ids.buffers()
                doc_offsets = np.frombuffer(offsets, np.int64)[bounds] // _ID_BYTES
                token_ids = np.insert(
                    np.frombuffer(data or b"", np.uint32, doc_offsets[-1]),
                    doc_offsets[1:],
                    eos_id,
                ).astype("<u4")
                yield _cut(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    token_ids,
                    np.diff(doc_offsets) + 1,
                    capacity,
                )
                row_offset += len(texts)

    schema = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(tokenize_and_split, schema)


def _build_word_encoder(tokenizer_json: str) -> WordCache:
    """Build a caching encoder that works per word with the standard byte-level pre-tokenizer, otherwise per text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_per_word = _uses_standard_pretokenizer(tokenizer)
    apply_bpe = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if encode_per_word and _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in apply_bpe(
                    word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    split_table = (
        _safe_split_table(tokenizer) if encode_per_word else np.zeros((256, 256), bool)
    )
    return WordCache(
        split_table,
        lambda words: [array("I", encode(word)).tobytes() for word in words],
        pa.large_binary(),
    )


def _uses_standard_pretokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return pre_tokenizer.use_regex and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _PLAIN_WORD_PATTERN.fullmatch(token.content)
        for token in added_tokens
    )


def _safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Return a lookup table of the byte pairs between which a text can be split without changing its token ids.

    The pre-tokenizer splits at whitespace, and at punctuation after a letter. Within whitespace, a split is safe if
    no token spans it.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, list(b" \n")] = True
    split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    vocab_tokens = [
        map(_BYTE_SYMBOLS.find, token)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    ]
    for left_byte, right_byte in {
        pair for token in added_tokens + vocab_tokens for pair in pairwise(token)
    }:
        split_table[left_byte, right_byte] = False
    return split_table


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split the documents concatenated in `token_ids` into pieces of at most `capacity` tokens."""
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    lengths = np.where(
        piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
    )
    offsets = lengths_to_offsets(lengths)
    buffers = [None, pa.py_buffer(offsets * _ID_BYTES), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_index],
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )
