from statistics import fmean

import pytest
from pyspark.sql import functions as F

from keymood.llm import jobs
from keymood.llm.language import (
    CompressionClassifier,
    identify_language,
    train_dictionaries,
)
from tests.brute_force import read_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns
from tests.support import assert_rows_equal, table

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu te wa",
    "bb": "sch ung ver ei ck tz",
    "cc": "да не по ст ов ра",
}
LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(n, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "unlabelled"), ("dd", None), ("ee", "123")],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(
        with_clashing_columns(labelled), docs_per_language=10, dictionary_bytes=900
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES) and all(
        800 < len(content) <= 901 for content in dictionaries.values()
    )
    assert (
        train_dictionaries(
            labelled.repartition(5), docs_per_language=10, dictionary_bytes=900
        )
        == dictionaries
    )


def test_handles_edge_case_texts(spark, dictionaries):
    cases = {
        None: ("und", True),
        "": ("und", True),
        "12 ½ 😀 !?": ("und", True),
        "語": ("aa", True),
        random_text(99, 12, SYLLABLES["cc"]).upper(): ("cc", False),
        random_text(99, 500, SYLLABLES["aa"])
        + random_text(99, 60_000, SYLLABLES["bb"]): ("bb", False),
    }
    predictions = identify_language(
        with_clashing_columns(make_documents(spark, [*cases, *cases])), dictionaries
    )
    assert_rows_equal(
        predictions.filter(F.col("score").between(0, 1)).select(
            "lang_pred", "rejected"
        ),
        [*cases.values()] * 2,
    )


def test_evenly_mixed_languages_have_low_margin(dictionaries):
    tied_classifier = CompressionClassifier(
        {"aa": dictionaries["aa"], "ab": dictionaries["aa"]}
    )
    assert tied_classifier.predict(random_text(5, 50, SYLLABLES["aa"])) == ("aa", 0.0)
    classifier = CompressionClassifier(dictionaries)
    aa_text = random_text(5, 50, SYLLABLES["aa"])
    assert (
        classifier.predict(f"{aa_text} {random_text(5, 50, SYLLABLES['bb'])}")[1]
        < classifier.predict(aa_text)[1] / 3
    )


def test_handles_one_or_zero_languages(spark, dictionaries):
    lang, margin = CompressionClassifier({"bb": dictionaries["bb"]}).predict(
        random_text(7, 20, SYLLABLES["bb"])
    )
    assert lang == "bb" and margin > 0.1
    predictions = identify_language(
        make_documents(spark, ["words"]),
        train_dictionaries(table(spark, LABELLED_SCHEMA, [])),
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )
    assert_rows_equal(identify_language(make_documents(spark, []), dictionaries), [])


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(labelled, max_languages=2)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, medium_tables
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_tables, "documents")
    }
    predictions = jobs.document_languages(spark, medium_tables).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels) and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert fmean(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in held_out if not row.rejected
        )
        > 0.99
    )
    assert fmean(row.rejected for row in held_out) < 0.03
