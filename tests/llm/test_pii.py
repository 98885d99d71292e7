"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from forecourt.llm.pii import BASE_KINDS, find_pii, redact_pii
from forecourt.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_rows


def naive_base_spans(text):
    def is_valid_card_number(value):
        digits = list(map(int, re.findall("[0-9]", value)))[::-1]
        checksum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in rules.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]


def detect_pii_spans(spark, texts):
    pii_df = find_pii(
        with_conflicting_columns(documents(spark, texts), "personal_data")
    ).orderBy("doc_id")
    return [
        [tuple(span.values()) for span in spans]
        for (spans,) in collect_rows(pii_df, "personal_data")
    ]


def test_base_spans_match_naive_regex_scan(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
    ]
    fragments += ["😀", "٣", "4111 1111 1111 1111", "4222222222222", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    actual = [
        [span[:3] for span in spans if span[0] in BASE_KINDS]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert actual == list(map(naive_base_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_additional_pii_kinds_use_validators_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 1.0)],
        "GB83WEST12345698765432": [],
        "SSN 219-09-9999": [("ssn", "219-09-9999", 0.8)],
        "order 219-09-9999, or 666-09-9999": [],
        "routing 123456780 and 123456781": [("routing", "123456780", 0.6)],
        "123456780": [],
        "(202) 555-0143 is my mobile": [("local_phone", "(202) 555-0143", 0.6)],
        "recall 202-555-0143": [],
        "from 2a00:1:2::5 at 12:30:45": [("ipv6", "2a00:1:2::5", 0.6)],
        "visa 4111111111111111": [("card", "4111111111111111", 0.9)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    }
    for (text, expected), spans in zip(
        cases.items(), detect_pii_spans(spark, cases), strict=True
    ):
        assert [
            (kind, text[start:end], pytest.approx(score))
            for kind, start, end, score in spans
        ] == expected


def test_detects_pii_after_long_character_runs(spark):
    texts = [
        f"{fragment * 400_000} ; me@example.com"
        for fragment in ("a", "1", "1 ", "9999.", "@", "a:", "+1")
    ]
    for text, spans in zip(texts, detect_pii_spans(spark, texts), strict=True):
        assert spans == [("email", len(text) - 14, len(text), 0.8)]


def test_redaction_handles_overlapping_spans_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["é me@10.0.0.1, +1 202 555 0143.", None, "clean"])
    redacted_df = redact_pii(docs_df.union(docs_df)).orderBy("doc_id")
    assert [text for _, text in collect_rows(redacted_df)] == [
        "é <EMAIL>, <PHONE>."
    ] * 2 + [None] * 2 + ["clean"] * 2
    assert find_pii(docs_df.limit(0)).count() == 0


def test_report_counts_and_hashes_base_spans(spark, sample):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, reported_spans in collect_rows(
        personal_data_spans(spark, sample)
    ):
        base_spans = naive_base_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and reported_spans.startswith(serialized)
