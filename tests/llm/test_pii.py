"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from keymood.llm import jobs
from keymood.llm.pii import BASIC_RECOGNIZERS, detect_pii, mask_pii
from tests.brute_force import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan, to_row_tuples


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    rows = (
        detect_pii(make_documents(spark, texts), **options)
        .orderBy("doc_id")
        .select("spans")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


def test_spans_match_reference_patterns_on_random_texts(spark):
    fragments = [
        *" .-+@_(é😀\n07",
        "a",
        "ab@c.de",
        "1.2.3",
        "255",
        "256",
        "0000000000001",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100 22"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(3000)),
    ]
    actual = collect_spans(spark, texts, recognizers=BASIC_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.8)],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "4111-1111-1111-1111 is the serial": [("card", 0.6)],
        "card 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.55)],
        "BE68 5390 0754 7034 EUR": [("iban", 0.9)],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "card 4222222222222": [("short_card", 0.65)],
        "cardigan 4222222222222": [],
        "TÉLÉPHONE (555) 555-0100": [("local_phone", 0.65)],
        "call +1 (555) 555-0100": [("phone", 1.0)],
        "call" + " and wait" * 9 + " 555-555-0100": [],
        "+1 (555) 555-0100 4111111111111111": [
            ("adjoining_phone", 0.6),
            ("adjoining_card", 0.6),
        ],
        "4111 1111 1111 1111 10.0.0.1": [("adjoining_card", 0.6), ("ip", 0.75)],
        "order 2024 4111111111111111": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 666-45-6789 or 123-00-6789": [],
        "part 123-45-6789": [],
    }
    assert [
        [(span[0], span[3]) for span in spans] for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000 + " x@y.z",
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1;" * 20_000,
    ]
    masked_rows = to_row_tuples(
        mask_pii(make_documents(spark, texts)).orderBy("doc_id").select("text")
    )
    assert masked_rows == [
        ("7" * 300_000 + " <EMAIL>",),
        (texts[1],),
        ("<EMAIL>",),
        ("é <IP>;" * 20_000,),
    ]


def test_masking_changes_only_detected_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀a@b.cd\ufeff, 10.0.0.1": "😀<EMAIL>\ufeff, <IP>",
        "root@10.0.0.1 and +1 555 555 0100@x.yz!": "<EMAIL> and <PHONE>!",
    }
    docs_df = with_clashing_columns(make_documents(spark, [*cases, *cases])).withColumn(
        "doc_id", F.lit(None)
    )
    assert mask_pii(docs_df).columns == docs_df.columns
    assert_rows_equal(
        mask_pii(docs_df).select("text", "spans"),
        [(text, "mine") for text in cases.values()] * 2,
    )
    assert_rows_equal(mask_pii(make_documents(spark, [])), [])


def test_report_matches_reference_without_python_udf_or_shuffle(spark, medium_tables):
    def build_expected_row(row):
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == entity_type for span in spans)
            for entity_type in REFERENCE_RULES
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report_df = jobs.pii_report(spark, medium_tables)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    basic_spans = F.filter(
        F.split("spans", ","),
        lambda span: F.substring_index(span, ":", 1).isin(*REFERENCE_RULES),
    )
    expected = map(build_expected_row, read_rows(medium_tables, "documents"))
    assert_rows_equal(
        report_df.withColumn("spans", F.array_join(basic_spans, ",")), expected
    )
