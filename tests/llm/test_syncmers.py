import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from keymood.llm.syncmers import (
    document_anchors,
    format_fingerprint,
    jaccard_similarity,
    matched_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_query_plan


def hash_substring(substring):
    return int.from_bytes(
        xxhash.xxh64_digest(substring.encode("utf-32-be"), 42), signed=True
    )


def reference_anchors(text, k, s):
    smer_hashes = [hash_substring(text[i : i + s]) for i in range(len(text) - s + 1)]
    starts = [
        i
        for i in range(len(text) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return [(i, hash_substring(text[i : i + k])) for i in starts] or [
        (0, hash_substring(text))
    ] * bool(text)


def join_pair_anchors(spark, pairs):
    left_df, right_df = (
        document_anchors(make_documents(spark, texts)) for texts in zip(*pairs)
    )
    return left_df.join(right_df.toDF("doc_id", "others"), "doc_id").orderBy("doc_id")


@pytest.mark.parametrize(("k", "s"), [(20, 5), (4, 3)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100,
        "é😀" * 50,
        random_text(1, 40_000),
        *(random_text(2, 40)[:n] for n in range(90)),
        "one",
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts)).withColumn(
        "doc_id", F.expr("nullif(doc_id, 0)")
    )
    anchors_df = document_anchors(
        docs_df.union(docs_df.filter("doc_id % 2 = 1")), k=k, s=s
    )
    assert not re.search("Python|Arrow", get_query_plan(anchors_df))
    for row, text in zip(anchors_df.orderBy("doc_id").collect(), texts, strict=True):
        assert list(map(tuple, row.anchors)) == reference_anchors(text or "", k, s)
        assert all(
            current.position - previous.position <= k - s
            for previous, current in pairwise(row.anchors)
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = random_text(1, 800)
    other_text = random_text(2, 800)
    prefix_len = len(text) * 3 // 4
    pairs = [
        (text, text),
        (text, text[:prefix_len] + other_text[: len(text) - prefix_len]),
        (text, other_text),
        ("", None),
        ("", "x"),
    ]
    actual = (
        join_pair_anchors(spark, pairs)
        .select(jaccard_similarity(F.col("anchors.hash"), F.col("others.hash")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx([1, 0.6, 0, 1, 0], abs=0.04)


def test_moved_passage_matches_at_its_offset(spark):
    passage = random_text(3, 60)
    original_text = random_text(4, 99)[:100] + passage
    shifted_text = random_text(5, 99)[:350] + passage + random_text(6, 30)
    pairs_df = join_pair_anchors(
        spark, [(original_text, shifted_text), (passage, passage * 2), (None, "")]
    )
    moved, repeated, empty = pairs_df.select(
        matched_positions(F.col("anchors"), F.col("others"))
    ).collect()
    assert {other_position - position for position, other_position in moved[0]} == {250}
    assert (
        moved[0][0].position < 115 and moved[0][-1].position > 100 + len(passage) - 35
    )
    assert repeated[0] == empty[0] == []


def test_fingerprints_are_formatted_as_hex(spark):
    formatted_df = document_anchors(make_documents(spark, ["short", None])).select(
        format_fingerprint(F.col("anchors.hash"))
    )
    assert_rows_equal(
        formatted_df, [(f"{hash_substring('short') % 2**64:016x}",), ("",)]
    )
    assert_rows_equal(document_anchors(make_documents(spark, [])), [])
    with pytest.raises(ValueError, match="less than k"):
        document_anchors(make_documents(spark, []), k=5, s=5)
