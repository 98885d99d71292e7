import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.cross_entropy import score_cross_entropy_difference
from forecourt.llm.queries import quality_cross_entropy
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_rows


def naive_losses(texts, in_target, order, prior):
    """Compute each document's leave-one-out cross-entropy under the target and background n-gram models."""
    word_counts = Counter(
        word
        for text, selected in zip(texts, in_target)
        if selected
        for word in words_of(text)
    )
    vocab = {word for word, count in word_counts.items() if count >= 2}
    tokens = [
        [word if word in vocab else 1 for word in words_of(text)] for text in texts
    ]
    tokens = [[0, *doc, 0] if doc else [] for doc in tokens]
    ngram_counts = [
        Counter(
            tuple(doc[end - n : end])
            for end in range(2, len(doc) + 1)
            for n in range(min(order, end) + 1)
        )
        for doc in tokens
    ]
    models = [
        sum(
            (
                doc_counts
                for doc_counts, selected in zip(ngram_counts, mask)
                if selected
            ),
            Counter(),
        )
        for mask in (in_target, ngram_counts)
    ]

    def compute_loss(doc, counts, scale):
        bits = 0
        for end in range(2, len(doc) + 1):
            prob = 1 / (len(vocab) + 2)
            for n in range(1, min(order, end) + 1):
                ngram = tuple(doc[end - n : end])
                weight = len(vocab) + 2 if n == 1 else prior
                prob = (scale * counts[ngram] + weight * prob) / (
                    scale * counts[ngram[:-1]] + weight
                )
            bits -= math.log2(prob)
        return bits / (len(doc) - 1) if doc else None

    target, background = models
    return [
        (
            compute_loss(doc, target - doc_counts if selected else target, 1),
            compute_loss(doc, background - doc_counts, target[()] / background[()]),
        )
        for doc, doc_counts, selected in zip(tokens, ngram_counts, in_target)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_losses_match_reference(spark, order):
    texts = [
        random_text(seed, 5 + seed * 3, 12 if seed % 3 == 0 else 40)
        for seed in range(30)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], texts[1], "w1 W2 " * 400]
    docs = with_conflicting_columns(documents(spark, texts), "in_target")
    scored = sorted(
        collect_rows(
            score_cross_entropy_difference(
                docs, F.col("doc_id") % 3 == 0, order, prior=5
            )
        )
    )
    expected = naive_losses(
        texts, [doc_id % 3 == 0 for doc_id in range(len(texts))], order, prior=5
    )
    for (_, _, n_tokens, target, background, score), losses, text in zip(
        scored, expected, texts, strict=True
    ):
        assert (target, background) == pytest.approx(losses)
        assert (n_tokens, score) == (
            (len(words_of(text)) + 1, target - background)
            if words_of(text)
            else (0, None)
        )


def test_text_longer_than_a_chunk_is_scored_in_full(spark):
    filler = "pad " * 600_000
    texts = ["good words here"] * 5 + [
        filler + "good words here " * 50,
        filler + "bad stuff there " * 50,
    ]
    *_, good, bad = sorted(
        collect_rows(
            score_cross_entropy_difference(documents(spark, texts), F.col("doc_id") < 5)
        )
    )
    assert good[2] == bad[2] == 600_151 and good[-1] < bad[-1]


def test_rare_target_words_map_to_unknown_token(spark):
    docs = documents(
        spark, ["a a a a a b b b b c c c d d"] * 3 + ["b", "c", "d", "never"]
    )
    scores = [
        row[-1]
        for row in sorted(
            collect_rows(
                score_cross_entropy_difference(docs, F.col("doc_id") < 3, min_count=12)
            )
        )
    ]
    assert scores[3] != scores[4] == scores[5] == scores[6]


def test_vocabulary_includes_target_words_repeated_across_chunks(spark):
    words = [f"w{i}" for i in range(70_000)]
    texts = [
        " ".join(words),
        " ".join(reversed(words)),
        "once " + random_text(0, 50),
        random_text(1, 300, 100_000),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).repartitionByRange(len(texts), "doc_id")
    scored = sorted(
        collect_rows(score_cross_entropy_difference(docs, F.col("doc_id") < 3, prior=5))
    )
    expected = naive_losses(texts, [True, True, True, False], order=2, prior=5)
    assert [row[3:5] for row in scored] == [
        pytest.approx(losses, rel=1e-9) for losses in expected
    ]


def test_preserves_null_and_duplicate_ids_and_scores_zero_without_target(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, "a b"), (1, "a b"), (1, "a b")]
    )
    scored = score_cross_entropy_difference(docs, F.lit(None).cast("boolean"))
    assert Counter(collect_rows(scored, "doc_id", "score")) == {(None, 0): 1, (1, 0): 2}
    assert score_cross_entropy_difference(docs.limit(0), F.lit(True)).count() == 0


def test_chunk_without_words_returns_null_scores(spark):
    scored = score_cross_entropy_difference(
        documents(spark, [None, "", " "], partitions=1), F.lit(True)
    )
    assert collect_rows(scored, "n_tokens", "score") == [(0, None)] * 3


@pytest.mark.parametrize("setting", ["order", "min_count", "prior"])
def test_zero_setting_raises_value_error(spark, setting):
    with pytest.raises(ValueError, match=setting):
        score_cross_entropy_difference(
            documents(spark, ["a"]), F.lit(True), **{setting: 0}
        )


def test_low_quality_documents_score_worse(spark, sample):
    scored = quality_cross_entropy(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    rows = collect_rows(scored, "quality", "score")
    good_scores, poor_scores = (
        [score for quality, score in rows if quality == label] for label in (1, 0)
    )
    assert (
        sum(good < poor for good in good_scores for poor in poor_scores)
        / (len(good_scores) * len(poor_scores))
        > 0.7
    )
