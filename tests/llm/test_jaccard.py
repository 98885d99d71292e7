import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import mix64
from forecourt.llm.components import connected_components
from forecourt.llm.jaccard import drop_near_duplicates, jaccard_join
from forecourt.llm.partenum import signatures
from forecourt.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_rows, session_settings


def naive_join(texts, percent=75, width=5):
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        - {()}
        for words in map(words_of, texts)
    ]
    components, link_counts = list(range(len(shingle_sets))), Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        ):
            link_counts.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = [low if label == high else label for label in components]
    return [
        (doc_id, len(shingles), components[doc_id], link_counts[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters, texts sharing a passage, and pairs on either side of the threshold."""
    rng, corpus = random.Random(4), []
    for seed, (length, n_variants) in enumerate(
        [(150, 70), (40, 20), (12, 8), (3000, 5), (64, 10)]
    ):
        cluster = [random_text(seed, length).split()]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(length // 50 + 2)):
                position = rng.randrange(len(words))
                words[position : position + 1] = rng.choice(
                    [[], [f"new{rng.randrange(99)}"]]
                )
            cluster.append(words)
        corpus += map(" ".join, cluster)
    corpus += [
        f"{random_text(50, 60)} {random_text(seed, seed % 25)}"
        for seed in range(100, 140)
    ]
    corpus += [
        random_text(seed, length)
        for seed in range(60, 76)
        for length in (seed * 3 + 4, seed * 4 + 4 + seed % 2)
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 5,
        "x " * 900,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "percent, width, block_sets", [(75, 5, 512), (75, 5, 7), (50, 2, 30), (100, 3, 512)]
)
def test_components_and_link_counts_match_brute_force(
    spark, texts, percent, width, block_sets
):
    docs = with_conflicting_columns(documents(spark, texts), "component_id")
    result = jaccard_join(docs, percent / 100, width, block_sets=block_sets)
    assert sorted(collect_rows(result)) == naive_join(texts, percent, width)


def test_components_match_brute_force_without_link_counting(spark, texts, at_scale):
    result = jaccard_join(documents(spark, texts), count_links=False, block_sets=7)
    assert sorted(collect_rows(result)) == [row[:3] for row in naive_join(texts)]


def test_sample_components_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = [
        text
        for _, text in sorted(
            collect_rows(
                spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
            )
        )
    ]
    assert sorted(collect_rows(near_duplicate_components(spark, folder))) == naive_join(
        texts
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = random_text(1, 400_000)
    rows = [
        (7, "a b"),
        (7, "a b"),
        (9, "A B"),
        (None, "a b"),
        (None, "c"),
        (3, None),
        (4, None),
    ]
    rows += [
        (1, long_text),
        (2, f"{long_text} end"),
        (5, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "content"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(deduplicated)) == {
        7: 1,
        None: 2,
        3: 1,
        4: 1,
        1: 1,
        5: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(1, 20), st.randoms(use_true_random=True))
def test_sets_at_the_threshold_share_a_signature(overlap, numerator, rng):
    threshold = Fraction(numerator, 20)
    assignments = [rng.randrange(4) for _ in range(int(overlap / threshold) - overlap)]
    elements = mix64(np.arange(overlap + len(assignments)) + rng.getrandbits(40))
    frequencies = np.array([float(rng.choice([2, 2, 3, 50])) for _ in elements])

    def get_signatures(side):
        mask = np.array(
            [True] * overlap + [assignment == side for assignment in assignments]
        )
        return set(
            signatures(
                elements[mask],
                frequencies[mask],
                assignments.count(side + 2),
                threshold,
            )
        )

    assert get_signatures(0) & get_signatures(1)


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(500)]
        + [(-1, node) for node in range(1000, 3000)]
        + [(9999, 9999)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = collect_rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", edges), edges_per_task=40
            )
        )
    assert sorted(Counter(label for _, label in labels).values()) == [1, 501, 2001]
    assert len(dict(labels)) == len(labels)
