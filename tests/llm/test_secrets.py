"""All keys, tokens and passwords in these tests are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from forecourt.llm.queries import secret_spans
from forecourt.llm.secrets import CHARACTER_CLASSES, find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import explain_plan, collect_rows

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2LxV9mKc4RtY8bNw3HsD6fGj"


def naive_base_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return spans + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


def naive_spans(text):
    spans = [(*span, None) for span in naive_base_spans(text)]
    for char_class in CHARACTER_CLASSES:
        size = char_class.window
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{size},}}", text
        ):
            windows = [
                Counter(match[0][start : start + size]).values()
                for start in range(len(match[0]) - size + 1)
            ]
            max_entropy = max(
                -sum(count / size * math.log2(count / size) for count in counts)
                for counts in windows
            )
            if round(max_entropy, 6) >= char_class.min_entropy:
                spans.append(
                    (
                        char_class.kind,
                        *match.span(),
                        pytest.approx(max_entropy, abs=1e-5),
                    )
                )
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [
        [tuple(span.values()) for span in spans]
        for (spans,) in collect_rows(df.orderBy("doc_id"), "secrets")
    ]


def test_spans_match_naive_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "ABCD1234",
        "abc",
    ]
    fragments += [
        "0f1e2d3c",
        "b4a59687",
        "aaaaaaaaaaaa",
        RANDOM_KEY[:15],
        RANDOM_KEY[15:],
        "token=token: hunter22",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    texts += [
        RANDOM_KEY.lower(),
        RANDOM_KEY.upper(),
        re.sub("[89]", "", RANDOM_KEY.upper()),
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, texts), "secrets"), allow_list=()
    )
    assert collect_spans(secrets_df) == [naive_spans(text or "") for text in texts]
    assert len({span[0] for spans in collect_spans(secrets_df) for span in spans}) == 8


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("digits", [string.digits, "234567"])
def test_detects_standalone_tokens_from_smaller_alphabets(spark, letters, digits):
    rng = random.Random(2)
    tokens = ["".join(rng.choices(letters + digits, k=32)) for _ in range(2000)]
    false_negatives = (
        find_secrets(documents(spark, tokens)).filter("size(secrets) = 0").count()
    )
    assert false_negatives <= 0.03 * len(tokens)


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    text = "x" * 200 + RANDOM_KEY + "x" * 200
    assert [
        span[:3] for span in collect_spans(find_secrets(documents(spark, [text])))[0]
    ] == [("entropy_base64", 0, 428)]


def test_allow_list_suppresses_only_entropy_spans(spark):
    benign_texts = [
        f"sha256-{RANDOM_KEY}",
        "abcdefghijklmnopqrstuvwxyz",
        "src/QuickBrownFox/jumps_over/lazy-dog",
    ]
    docs_df = documents(
        spark, [*benign_texts, f"token={RANDOM_KEY}EXAMPLE", RANDOM_KEY]
    )
    assert all(collect_spans(find_secrets(docs_df, allow_list=())))
    kinds = [
        [span[0] for span in spans] for spans in collect_spans(find_secrets(docs_df))
    ]
    assert kinds == [[], [], [], ["assign"], ["entropy_base64"]]


def test_long_texts_are_fully_scanned(spark):
    texts = ["é token=abcdef" * 20_000, "Ab-" * 10_000 + RANDOM_KEY, "word/" * 30_000]
    assignment_spans, long_run_spans, word_spans = collect_spans(
        find_secrets(documents(spark, texts))
    )
    assert (
        assignment_spans == naive_spans(texts[0])
        and long_run_spans == naive_spans(texts[1])
        and word_spans == []
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    docs_df = documents(spark, [RANDOM_KEY])
    assert (
        collect_spans(find_secrets(docs_df.union(docs_df)))
        == [naive_spans(RANDOM_KEY)] * 2
    )
    assert find_secrets(docs_df.limit(0)).count() == 0


def test_report_counts_and_hashes_base_spans_without_python_udfs_or_shuffle(
    spark, sample
):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    )
    report_df = secret_spans(spark, sample)
    for doc_id, *counts, digest, reported_spans in collect_rows(report_df):
        base_spans = sorted(naive_base_spans(texts[doc_id]), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(
            ",".join(serialized).encode()
        ).hexdigest() and set(serialized) <= set(reported_spans.split(","))
    assert not any(
        keyword in explain_plan(report_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
