import math
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.bm25 import Bm25Index
from forecourt.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from forecourt.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def naive_scores(entries, query):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    for entry in entries:
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for word, term_freq in Counter(entry).items()
        }
        yield sum(weights.get(word, 0) for word in query) / sum(weights.values())


def naive_leaks(items, text):
    """Apply the 4-gram overlap rule to every benchmark item, without candidate retrieval."""
    words = text.split()
    ngrams = {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
    for item_id, question, answer in items:
        item_words, question_len = f"{question} {answer}".split(), len(question.split())
        matched = {
            i + j
            for i in range(len(item_words) - 3)
            if tuple(item_words[i : i + 4]) in ngrams
            for j in range(4)
        }
        spans = {
            name: span
            for name, span in [
                ("question", range(question_len)),
                ("answer", range(question_len, len(item_words))),
            ]
            if span
        }
        counts = {name: len(matched.intersection(span)) for name, span in spans.items()}
        leaked = [name for name, span in spans.items() if 2 * counts[name] >= len(span)]
        if len(leaked) == len(spans) or any(counts[name] >= 10 for name in leaked):
            yield item_id, "both" if len(leaked) == 2 else leaked[0]


def partial_quotes(items):
    """Yield texts quoting each item's start, middle and end at several lengths, plus one with widely spaced 4-grams."""
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        for size in (
            math.ceil(len(words) * fraction) for fraction in (0.3, 0.4, 0.5, 2 / 3)
        ):
            for start in (0, (len(words) - size) // 2, len(words) - size):
                yield " ".join(
                    [
                        random_text(97, 50 + start),
                        *words[start : start + size],
                        random_text(98, 20),
                    ]
                )
        yield f" {random_text(99, 150)} ".join(
            " ".join(words[start : start + 4]) for start in range(0, len(words), 6)
        )


def collect_leaks(df):
    rows = collect_rows(df.orderBy("doc_id"), "leaks")
    return [[(leak["item_id"], leak["leaked"]) for leak in leaks] for (leaks,) in rows]


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7, 1.0])
def test_pruned_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 300).tolist() for _ in range(75)]
    index = Bm25Index(
        np.concatenate(entries), lengths_to_offsets(list(map(len, entries))), threshold
    )
    queries = [
        set((rng.zipf(1.3, size) % 300).tolist()) for size in range(0, 300, 5)
    ] + list(map(set, entries[:9]))
    terms = [
        np.flatnonzero(np.isin(index.vocabulary, list(query))) for query in queries
    ]
    hits = index.search(
        np.concatenate(terms), lengths_to_offsets(list(map(len, terms)))
    )
    expected = {
        (query_id, entry): score
        for query_id, query in enumerate(queries)
        for entry, score in enumerate(naive_scores(entries, query))
        if score >= threshold - 1e-9
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [10**6, 1500])
def test_detects_leaks_regardless_of_position_and_formatting(spark, index_bytes):
    items = [
        (n, random_text(n, 12 + 9 * n), random_text(200 + n, 1 + 2 * n))
        for n in range(12)
    ]
    contaminated = [
        f"{random_text(99, i)} {items[i % 12][1]} {items[i % 12][2]} {random_text(98, i % 3)}"
        for i in range(200)
    ]
    _, question, answer = items[8]
    edited = " ".join(
        "other" if i % 15 == 7 else word
        for i, word in enumerate(f"{question} {answer}".split())
    )
    cases = {
        f"“{question.upper().replace(' ', ', ')}”—{answer}!": [(8, "both")],
        edited: [(8, "both")],
        f"{question} {random_text(97, 30)}": [(8, "question")],
        f"{random_text(97, 30)} {answer}": [(8, "answer")],
        f"{random_text(96, 400_000)} {question} {answer} {items[0][1]} {items[0][2]}": [
            (0, "both"),
            (8, "both"),
        ],
        " ".join(sorted(f"{question} {answer}".split())): [],
        items[2][2]: [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    result = find_leaks(
        documents(spark, [*contaminated, *cases]),
        make_df(spark, ITEMS_SCHEMA, items),
        index_bytes=index_bytes,
    )
    assert collect_leaks(result) == [
        *([(i % 12, "both")] for i in range(200)),
        *cases.values(),
    ]


@pytest.mark.parametrize("vocabulary", [12, 5000])
def test_retrieval_finds_every_quote_matching_the_overlap_rule(spark, vocabulary):
    lengths = [
        (23, 7),
        (12, 3),
        (45, 14),
        (5, 40),
        (6, 6),
        (10, 1),
        (0, 9),
        (20, 0),
        (2, 2),
        (150, 70),
    ]
    items = [
        (
            n,
            random_text(n, question_len, vocabulary),
            random_text(200 + n, answer_len, vocabulary),
        )
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    texts = list(partial_quotes(items))
    expected = [list(naive_leaks(items, text)) for text in texts]
    assert any(expected) and not all(expected)
    assert (
        collect_leaks(
            find_leaks(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items))
        )
        == expected
    )


def test_short_answer_is_scored_with_preceding_context(spark):
    question = random_text(1, 23)
    answer = random_text(2, 7)
    suffix = " ".join(f"{question} {answer}".split()[10:])
    result = find_leaks(
        documents(spark, [suffix]),
        make_df(spark, ITEMS_SCHEMA, [(1, question, answer)]),
    )
    assert collect_rows(result.selectExpr("inline(leaks)")) == [
        (1, "both", 1.0, pytest.approx(13 / 23), 1.0)
    ]


@pytest.mark.parametrize("index_bytes", [10**6, 500])
def test_scores_are_independent_of_benchmark_sharding(spark, index_bytes):
    items = [
        (
            item_id,
            random_text(item_id, 18 + item_id, 90),
            random_text(200 + item_id, 10 + item_id, 90),
        )
        for item_id in range(10)
    ]
    entries = [part.split() for _, *parts in items for part in parts]
    quotes = [question.split()[:-3] for _, question, _ in items]
    scores = [
        max(list(naive_scores(entries, set(quote)))[2 * n : 2 * n + 2])
        for n, quote in enumerate(quotes)
    ]
    result = find_leaks(
        documents(spark, map(" ".join, quotes)),
        make_df(spark, ITEMS_SCHEMA, items),
        index_bytes=index_bytes,
    )
    scored = sorted(
        collect_rows(
            result.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "score"
        )
    )
    assert scored == [
        (item_id, item_id, pytest.approx(score, abs=1e-8))
        for item_id, score in enumerate(scores)
    ]


def test_handles_edge_case_items_duplicate_rows_and_empty_input(spark):
    items = [(1, "What is the capital of France?", "Paris")] * 2 + [
        (2, None, None),
        (3, "the", "capital"),
    ]
    items = make_df(spark, ITEMS_SCHEMA, [*items, (None, None, "a stitch in time")])
    docs = with_conflicting_columns(
        documents(
            spark, ["what is the capital of france: paris", "A stitch in time", "no"]
        )
    )
    docs = docs.union(docs).withColumn("leaks", docs.doc_id)
    assert collect_leaks(find_leaks(docs, items)) == [[(1, "both")]] * 2 + [
        [(None, "answer")]
    ] * 2 + [[], []]
    assert collect_rows(drop_contaminated(docs, items)) == collect_rows(
        docs.filter("doc_id = 2")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 6
    assert find_leaks(docs.limit(0), items).count() == 0


def test_item_texts_are_split_into_question_and_answer(spark):
    benchmark = make_df(
        spark,
        "item_id bigint, text string",
        [(1, "Who? Why? So."), (2, "a b\nc d"), (3, None)],
    )
    assert collect_rows(split_questions_and_answers(benchmark)) == [
        (1, "Who? Why?", " So."),
        (2, "a b c", "d"),
        (3, "", ""),
    ]


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, sample):
    def read_normalized(table):
        rows = collect_rows(spark.read.parquet(f"{sample}/{table}.parquet"))
        return {row[0]: "".join(filter(str.isalnum, row[1].lower())) for row in rows}

    items = read_normalized("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized("documents").items()
    }
    assert any(expected.values())
    assert (
        dict(collect_rows(benchmark_leaks(spark, sample), "doc_id", "contaminated"))
        == expected
    )
