import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from keymood.llm import jobs
from keymood.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_query_plan


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], jobs.COUNTING_TOKENIZER)


def unigram_tokenizer(vocabulary):
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in special_tokens), *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=14,
    ),
    st.booleans(),
    st.lists(st.text("aabbéz😀", max_size=25), min_size=5),
)
def test_counts_match_unigram_tokenizer_with_ties_and_unknown_tokens(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(scores, byte_fallback)
    tokenize = unigram_tokenizer(vocabulary).tokenize
    assert TokenCounter(vocabulary).count_texts(pa.array(texts)).to_pylist() == [
        len(tokenize(text)) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -2.0, "abc": -1.0, "cd": -1.0}
    assert TokenCounter(Vocabulary(scores, False)).count("abcd") == 3


def test_counts_tokens_in_edge_case_and_long_texts(spark, model_path):
    vocabulary = Vocabulary.of_sentencepiece(model_path.read_bytes())
    tokenize = unigram_tokenizer(vocabulary).tokenize
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 50_000), "the" * 20_000]
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, texts)), str(model_path)
    )
    expected = [len(tokenize(vocabulary.normalize(text or ""))) for text in texts]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), enumerate(expected))
    assert_rows_equal(count_tokens(make_documents(spark, []), str(model_path)), [])
    assert_rows_equal(
        count_tokens(make_documents(spark, [None]), str(model_path)).select("n_tokens"),
        [(0,)],
    )


def test_job_counts_tokens_per_document_without_shuffle(
    spark, medium_tables, model_path
):
    vocabulary = Vocabulary.of_sentencepiece(model_path.read_bytes())
    tokenize = unigram_tokenizer(vocabulary).tokenize
    docs = read_rows(medium_tables, "documents")
    counts_df = jobs.document_token_counts(spark, medium_tables)
    assert_rows_equal(
        counts_df,
        [
            (row["doc_id"], len(tokenize(vocabulary.normalize(row["text"]))))
            for row in docs
        ],
    )
    assert "Exchange" not in get_query_plan(counts_df)


def unigram_model_file(scores):
    """Serialize a SentencePiece model with default settings as protobuf (piece, score, type) entries."""

    def encode_field(content):
        return b"\x0a" + bytes([len(content)]) + content

    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    pieces = (
        encode_field(piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in entries
    )
    return b"".join(map(encode_field, pieces))


def test_counts_match_sentencepiece_exactly_for_unigram_and_approximately_for_bpe(
    small_tables, model_path
):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *(row["text"] for row in read_rows(small_tables, "documents")),
    ]

    def get_actual_and_expected_counts(model):
        actual = (
            TokenCounter(Vocabulary.of_sentencepiece(model))
            .count_texts(pa.array(texts))
            .to_pylist()
        )
        return actual, list(
            map(
                len,
                SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1),
            )
        )

    bpe_model = model_path.read_bytes()
    actual, expected = get_actual_and_expected_counts(
        unigram_model_file(Vocabulary.of_sentencepiece(bpe_model).scores)
    )
    assert actual == expected
    actual, expected = get_actual_and_expected_counts(bpe_model)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.02)
