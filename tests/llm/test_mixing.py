from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    make_df,
    max_partition_share,
    explain_plan,
    collect_rows,
    session_settings,
)

SCHEMA = "doc_id bigint, source string, text string"
SOURCES = ["", "B", "a", "hot", "é", "😀", None]


@pytest.fixture(scope="module")
def rows():
    doc_counts = dict(zip(SOURCES, [20, 1, 12, 150, 9, 30, 25]))
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    records = [
        (source, random_text(seed, 1 + seed * 7 % 40))
        for seed, source in enumerate(sources)
    ]
    records += [("hot", text) for text in [*EDGE_CASE_TEXTS, random_text(0, 3000)]]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


def naive_targets(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in over_cap
        }


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_plan_matches_sequential_budget_allocation(spark, rows, partitions):
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows), "taken")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        plan = (
            plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]))
            .orderBy(F.xxhash64(F.lit(0), "doc_id", "size"))
            .collect()
        )
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words_of(text)) for doc_id, _, text in rows
    }
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in SOURCES
    }
    targets = naive_targets(sizes, dict(zip(SOURCES, [1, 2, 3] * 3)))
    assert sum(targets[source] == 3 * sizes[source] for source in SOURCES) > 1
    for source, target in targets.items():
        source_rows, allocated, remaining = (
            [row for row in plan if row.source == source],
            Counter(),
            int(target + 0.5),
        )
        for row in source_rows * 3:
            allocated[row.doc_id] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert {row.doc_id: row.taken for row in source_rows} == allocated


def test_mixed_corpus_word_counts_match_plan(spark, rows):
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows), "epoch")
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    mixed = mix_sources(docs, weights)
    word_counts = Counter()
    for doc_id, text, n_words, passthrough in collect_rows(
        mixed, "doc_id", "text", "n_words", "size"
    ):
        assert (
            rows[doc_id][2].startswith(text)
            and len(words_of(text)) == n_words > 0
            and passthrough == "mine"
        )
        word_counts[doc_id] += n_words
    assert word_counts == Counter(
        dict(collect_rows(plan_mix(docs, weights), "doc_id", "taken"))
    )
    assert mixed.columns == [*docs.columns, "n_words"]
    assert not any(
        keyword in explain_plan(mixed)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_counts_duplicate_rows_and_allocates_nothing_to_unweighted_or_empty_sources(
    spark,
):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "b", "p q r"),
        (3, "c", None),
    ]
    docs = make_df(spark, SCHEMA, rows)
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("a", 2.0), ("b", None), ("c", 5.0)],
    )
    source_totals = (
        plan_mix(docs, weights).groupBy("source").agg(F.count("*"), F.sum("taken"))
    )
    assert sorted(collect_rows(source_totals)) == [
        ("a", 3, 8),
        ("b", 1, 0),
        ("c", 1, 0),
    ]
    assert (
        mix_sources(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).count()
        == 0
    )


def test_skewed_source_is_spread_across_partitions(spark, at_scale):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'a b c' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            max_partition_share(
                plan_mix(docs, assign_cyclic_weights(docs, [1]), share=0.5)
            )
            < 0.3
        )
