import html
import shutil
import sys
import unicodedata
from html.entities import html5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymood.operators import enrichment
from keymood.operators.cleaning import clean_text
from keymood.operators.serving import canonicalize_keywords
from keymood.operators.word_lists import WordLists
from keymood.schemas import TABLES
from keymood.sources.stored import BatchTable
from keymood.sources.tables import read_table, read_word_lists
from keymood.streaming.runner import Run
from tests import brute_force
from tests.odd_tables import TEXT_FRAGMENTS, edge_case_texts
from tests.support import assert_rows_equal, to_row_tuples, table

CLEANING_CASES = {
    "The pizza is NOT good.": "pizza not good",
    "Isn’t it": "not",
    "fish &amp; chips": "fish chips",
    "x &lt; 3 and z &gt; 4": "x 4",
    "see HTTPS://example.com/x today": "see today",
    "awwww cute": "cute",
    "awww cute": "awww cute",
    '<a href="http://x.y">link</a> end': "href end",
    "one<br>two": "onetwo",
    "x <b\nc> z": "x b c z",
    "x <b\rc> z": "x z",
    "nice:big_grin:work": "nicebig grinwork",
    "👌👍🏿": "OK hand thumbs 🏿",
    "the! r/food #tag why?": "the! r/food #tag why?",
    "tea\u00a0\ttea": "tea tea",
    "The of, and.": "",
    None: None,
}

TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x24F)
).map("".join)


def make_bodies_df(spark, texts):
    return table(spark, "body STRING", ((text,) for text in texts))


@pytest.fixture(scope="module")
def rules(odd_tables):
    return brute_force.TextRules(odd_tables)


def expected_enrichment(rules, texts):
    return [
        (cleaned, rules.label(cleaned), rules.nouns(cleaned))
        for cleaned in map(rules.clean, texts)
    ]


def test_cleaning_cases(spark, lists):
    assert_rows_equal(
        clean_text(make_bodies_df(spark, CLEANING_CASES), lists), CLEANING_CASES.items()
    )


def test_enrichment_matches_brute_force_on_edge_cases(spark, lists, rules):
    texts = edge_case_texts(3000, seed=5)
    assert_rows_equal(
        enrichment.enrich_comments(make_bodies_df(spark, texts), lists),
        expected_enrichment(rules, texts),
        tolerance=0,
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=50))
def test_cleaning_matches_brute_force_on_generated_texts(spark, lists, rules, texts):
    assert_rows_equal(
        clean_text(make_bodies_df(spark, texts), lists),
        [(text, rules.clean(text)) for text in texts],
    )


def test_long_texts_are_processed_without_truncation(spark, lists, rules):
    texts = [
        "not good " * 5000 + "tea",
        "a'" * 20000 + "a tea",
        "&amp;" * 5000 + "👍",
        ":" + "a" * 30000 + ": tea",
    ]
    assert_rows_equal(
        enrichment.enrich_comments(make_bodies_df(spark, texts), lists),
        expected_enrichment(rules, texts),
    )


def test_entity_decoding_matches_html5(spark):
    code_points = [*range(300), *range(0xD7FF, 0xE001, 0x400), *range(0xFDCF, 0xFDF1)]
    code_points += [0xFEFF, 0x1FFFE, 0x10FFFD, 0x110000, 10**30]
    texts = [f"a&{name}z;" for name in html5] + [
        f"&#{n};&#x{n:x}g&#X0{n:X};" for n in code_points
    ]
    decoded_df = clean_text(make_bodies_df(spark, texts), stages=["unescape_html"])
    assert_rows_equal(decoded_df, [(text, html.unescape(text)) for text in texts])


def test_canonical_form_matches_nfkd_for_all_assigned_characters(spark):
    chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "",
        "Café!",
        "Straße",
        "a_B 9",
        *("".join(chars[i : i + 50]) for i in range(0, len(chars), 50)),
    ]
    canonical_df = canonicalize_keywords(make_bodies_df(spark, texts), "body")
    assert_rows_equal(
        canonical_df, [(text, brute_force.canonical(text)) for text in texts]
    )


def test_label_sentiment_with_custom_word_lists(spark):
    polarities = {"good": 700, "a": 100, "b": 200, "c": -300, "plain": 0, "best": 1000}
    lexicon_rows = [
        (word, polarity_milli, None, None, False, False)
        for word, polarity_milli in polarities.items()
    ]
    lexicon_df = table(
        spark,
        TABLES["word_lexicon"],
        [*lexicon_rows, ("really", None, 120, None, False, False)],
    )
    custom_lists = WordLists(lexicon_df, table(spark, TABLES["text_rewrites"], []))
    cases = [
        ("good", 0.85, 0.85),
        ("not good", 0.325, 0.325),
        ("not really good", 0.85, 0.29),
        ("not really really good", 0.85, 0.92),
        ("good!", 0.5, 0.9375),
        ("good plain", 0.675, 0.675),
        ("really best !", 1.0, 1.0),
        ("a b c", 0.5, 0.5),
        ("", 0.5, 0.5),
        (None, None, None),
    ]
    cleaned_df = clean_text(
        make_bodies_df(spark, [case[0] for case in cases]), custom_lists
    ).drop("body")
    basic_labels_df = enrichment.label_sentiment(
        cleaned_df, custom_lists, out="basic", rules="basic"
    )
    assert (
        to_row_tuples(enrichment.label_sentiment(basic_labels_df, custom_lists))
        == cases
    )


def test_enrichment_can_use_long_tokens_as_nouns(spark, lists):
    enriched_df = enrichment.enrich_comments(
        make_bodies_df(spark, ["no tea not ok tea"]), lists, "basic", "long_tokens"
    )
    assert enriched_df.first().nouns == "tea, not, tea"


def test_large_lexicon_works_in_batch_streaming_and_sql(spark, odd_tables, folder):
    lexicon = pq.read_table(f"{odd_tables}/word_lexicon.parquet")
    defaults = {"is_negation": False, "pos_tag": "JJ"}
    extra_rows = [
        {
            "word": f"w{n}",
            "polarity_milli": n % 999,
            "is_stopword": n % 50 == 0,
            **defaults,
        }
        for n in range(200_000)
    ]
    extended_lexicon = pa.concat_tables(
        [lexicon, pa.Table.from_pylist(extra_rows, lexicon.schema)]
    )
    pq.write_table(extended_lexicon, f"{folder}/word_lexicon.parquet")
    shutil.copy(f"{odd_tables}/text_rewrites.parquet", folder)
    texts = [
        f"{text} not w{n * 1999} w{n}"
        for n, text in enumerate(edge_case_texts(100, seed=6))
    ]
    expected = expected_enrichment(brute_force.TextRules(folder), texts)
    large_lists = read_word_lists(spark, folder)
    raw_table = BatchTable(spark, f"{folder}/raw", "body STRING")
    raw_table.append(make_bodies_df(spark, texts), 0)

    enriched_df = enrichment.enrich_comments(raw_table.read(), large_lists)
    assert_rows_equal(enriched_df, expected)
    assert set(enriched_df.inputFiles()) == set(raw_table.read().inputFiles())

    sink = BatchTable(spark, f"{folder}/processed", enriched_df.schema.toDDL())
    stream_df = enrichment.enrich_comments(raw_table.follow(), large_lists)
    Run(f"{folder}/checkpoint").for_each_batch(
        stream_df, sink.append
    ).awaitTermination()
    assert_rows_equal(sink.read(), expected)

    enrichment.register_sql_functions(spark, large_lists)
    query = "SELECT c, score_sentiment(c), extract_nouns(c) FROM (SELECT clean_text(body) AS c FROM {texts})"
    assert_rows_equal(spark.sql(query, texts=raw_table.read()), expected)


def test_rejects_word_lists_exceeding_max_entries(spark, odd_tables):
    lexicon_df, rewrites_df = (
        read_table(spark, odd_tables, name)
        for name in ("word_lexicon", "text_rewrites")
    )
    with pytest.raises(ValueError, match="raise max_entries"):
        clean_text(
            make_bodies_df(spark, []), WordLists(lexicon_df, rewrites_df, max_entries=5)
        )


def test_sql_functions_support_nesting_and_propagate_nulls(spark, lists, rules):
    enrichment.register_sql_functions(spark, lists)
    texts = edge_case_texts(100, seed=7)
    query = "SELECT clean_text(body), score_sentiment(clean_text(body)), extract_nouns(clean_text(body)) FROM {texts}"
    result_df = spark.sql(query, texts=make_bodies_df(spark, [*texts, None]))
    assert_rows_equal(
        result_df, [*expected_enrichment(rules, texts), (None, None, None)]
    )


def test_clean_text_rejects_unknown_stages_and_missing_word_lists(spark):
    with pytest.raises(ValueError, match="unknown cleaning stages"):
        clean_text(make_bodies_df(spark, []), stages=["polish"])
    with pytest.raises(ValueError, match="need word lists"):
        clean_text(make_bodies_df(spark, []))
