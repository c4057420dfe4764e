import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keymood.llm import jobs
from keymood.llm.packing import assemble_sequences, pack_pieces
from keymood.llm.packing_plan import plan_packing
from keymood.llm.pieces import split_into_pieces
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, to_row_tuples, table


def tokenizer_path(name=jobs.PACKING_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that sequences have contiguous IDs and offsets and fit the capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [*" \n\t.,!'aé1ßs", "'re", "\u00a0", "\u2028", "…", "the"]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzz_texts,
                random_text(0, 20_000),
                "x" * 3000,
                " a" * 15,
            ]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id BIGINT, text STRING", rows))
    assert_rows_equal(
        split_into_pieces(docs, tokenizer_path(name), 2, 16),
        reference_chunks(rows, tokenizer_path(name), 16),
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60)),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.34, 1]),
)
def test_plan_assigns_each_piece_exactly_once(counts, groups, small_share):
    plan = plan_packing(counts, 40, groups, small_share)
    slots = [
        (placement, n, *divmod(n, placement.per_sequence))
        for placement in plan
        for n in range(placement.pieces)
    ]
    ranks = sorted(
        (placement.length, placement.first_rank + n) for placement, n, _, _ in slots
    )
    assert ranks == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    validate_and_count_sequences(
        [
            (p.first_sequence + s, p.first_offset + n * p.length, p.length)
            for p, _, s, n in slots
        ],
        40,
    )


def test_plan_beats_best_fit_on_adversarial_lengths_at_scale():
    counts = {515: 6, 262: 6, 259: 6, 250: 12}
    assert best_fit_decreasing(Counter(counts).elements(), 1024) == 11
    plan = plan_packing(
        {length: count * 10**10 for length, count in counts.items()},
        1024,
        groups=5,
        small_share=0.2,
    )
    assert (
        max(
            placement.first_sequence + placement.pieces // placement.per_sequence
            for placement in plan
        )
        == 9 * 10**10
    )
    assert len(plan) < 20


def test_job_packs_all_tokens_near_optimally(spark, medium_tables):
    texts = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_tables, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_chunks(texts, tokenizer_path(), 1024)
    ]
    packed = jobs.packed_sequences(spark, medium_tables).toArrow()
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    num_sequences = validate_and_count_sequences(
        to_row_tuples(packed.select(["sequence_id", "offset", "length"])), 1024
    )
    assert num_sequences <= 1.005 * sum(piece[3] for piece in expected) / 1024


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(30))]
    )
    packed = pack_pieces(
        split_into_pieces(docs.union(docs), tokenizer_path(), 2, 32), 32, groups=4
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    packed.unpersist()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in pieces)


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    pieces = with_clashing_columns(
        spark.range(6000).selectExpr("IF(id % 3 = 0, id % 50 + 1, 7) AS length")
    )
    packed = pack_pieces(pieces, 50)
    assert packed.columns == [*pieces.columns, "sequence_id"]
    placements = to_row_tuples(
        packed.filter("rank = 'mine'").select("sequence_id", "offset", "length")
    )
    assert len(placements) == 6000
    assert validate_and_count_sequences(placements, 50) <= 1.01 * best_fit_decreasing(
        [length for *_, length in placements], 50
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert_rows_equal(jobs.packing_manifest(make_documents(spark, [])), [])
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(table(spark, "length INT", [(0,), (None,), (9,), (8,)]), 8)
