import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keymood.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER
from keymood.llm.packing import assemble_sequences
from keymood.session import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table


@pytest.fixture(scope="module")
def raw(spark):
    """Documents in two synthetic languages, including duplicates, texts without letters and a fake email address."""
    syllables = {"aa": "ka lo mi nu te wa", "bb": "sch ung ver ei ck tz"}
    clean = [
        (n, random_text(n, 200, syllables[lang]), lang, f"s{n % 5 // 4}", 0)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    edge_cases = [
        (50, None, None, None, None),
        (51, "", "aa", "s0", 0),
        (52, "1 2 3", "aa", "s0", 5),
        (None, *clean[5][1:]),
    ]
    duplicates = [(60, clean[0][1].upper(), "aa", "s1", 0), clean[1]]
    pii_row = (
        70,
        f"{random_text(70, 3000, syllables['aa'])} kalo@example.org",
        None,
        None,
        None,
    )
    return with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, [*clean, *edge_cases, *duplicates, pii_row])
    )


def test_each_stage_processes_previous_stage_output(spark, raw):
    docs, results = raw, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw.dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    identified, deduplicated, masked, mixed, packed = results

    assert Counter(row.doc_id for row in identified) == Counter(
        [*range(40), 1, 60, 70, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 70]
    expected = {
        row.doc_id: row.text.replace("kalo@example.org", "<EMAIL>")
        for row in deduplicated
    }
    assert {row.doc_id: row.text for row in masked} == expected and all(
        row.n_chars == len(row.text) for row in masked
    )
    assert (
        set(mixed) < set(masked)
        and len(mixed) > len(set(mixed))
        and {row.score for row in mixed} == {"mine"}
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_masked_sequences_can_be_assembled_from_output_alone(spark, folder):
    # The email address is fake.
    texts = [f"{random_text(n, 1500)} kalo@example.org" for n in range(20)]
    make_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_TOKENIZER}"
    )
    masked = [text.replace("kalo@example.org", "<EMAIL>") for text in texts]
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for text in masked
    ]
    pieces = packed.collect()
    assert any(row.piece > 0 for row in pieces)
    assert sum(map(len, sequences.values())) == sum(
        len(expected_ids[row.doc_id]) for row in pieces if row.piece == 0
    )
    for row in pieces:
        actual_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert (
            actual_ids.tolist()
            == expected_ids[row.doc_id][row.start : row.start + row.length]
        )


def test_fully_filtered_corpus_produces_no_sequences(spark, raw, folder):
    raw.filter("doc_id BETWEEN 50 AND 52").write.parquet(f"{folder}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, folder), [])
