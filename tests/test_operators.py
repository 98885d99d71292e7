"""Tests that the generic operators match reference implementations and spread hot keys across partitions."""

import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from forecourt.operators import groups, joins
from forecourt.operators.columns import (
    MissingColumnsError,
    add_audit_columns,
    require_columns,
)
from forecourt.operators.hierarchy import find_roots
from forecourt.operators.ordering import OrderedGroups, sort_global, sort_within_key
from forecourt.operators.queries import filter_equal
from forecourt.operators.skew import HotKeys, find_hot_keys, sample_hot_keys
from forecourt.session import materialize
from tests.support import (
    RUN_TS,
    assert_same_rows,
    with_read_counter,
    make_df,
    max_partition_share,
    explain_plan,
    collect_rows,
    session_settings,
)

SCHEMA = "key bigint, day int, value double"


def skewed_rows(seed, hot_key=1, copies=0, count=3000):
    """Generate ``count`` rows, about half with the hot key, plus ``copies`` identical hot-key rows."""
    rng = random.Random(seed)
    rows = [
        (
            hot_key if rng.random() < 0.5 else rng.choice([None, *range(100)]),
            rng.choice([None, *range(40)]),
            rng.choice([None, rng.random(), float(rng.randrange(3))]),
        )
        for _ in range(count)
    ]
    rows += [(hot_key, 20, 0.5)] * copies
    rng.shuffle(rows)
    return rows


def sort_nulls_last(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@pytest.mark.parametrize(
    "hot_key, copies", [(1, 0), (None, 0), (1, 2000), (None, 2000)]
)
@pytest.mark.usefixtures("at_scale")
class TestHotKey:
    def test_is_detected(self, spark, hot_key, copies):
        assert list(
            find_hot_keys(
                make_df(spark, SCHEMA, skewed_rows(0, hot_key, copies)), "key"
            ).slices
        ) == [hot_key]

    def test_ordered_groups_match_sequential_reference(self, spark, hot_key, copies):
        rows = skewed_rows(1, hot_key, copies)
        value = F.col("value")
        is_non_decreasing = ~F.coalesce(value < F.col("previous"), F.lit(False))
        result = (
            OrderedGroups.of(make_df(spark, SCHEMA, rows), "key", ["day"])
            .with_row_number("row_no")
            .with_previous(previous="value")
            .with_latest("second_previous", F.col("previous"), inclusive=False)
            .with_latest("standing", value, where=is_non_decreasing)
            .with_final(value, last_early=F.col("day") < 5)
        )
        rows_by_key, expected = defaultdict(list), []
        for row in sort_nulls_last(rows):
            rows_by_key[row[0]].append(row)
        for group_rows in rows_by_key.values():
            last_early = [
                None,
                *(value for _, day, value in group_rows if day is not None and day < 5),
            ][-1]
            previous = second_previous = last_non_decreasing = None
            for row_number, row in enumerate(group_rows, start=1):
                if None in (previous, row[2]) or row[2] >= previous:
                    last_non_decreasing = row[2]
                expected.append(
                    (
                        *row,
                        row_number,
                        previous,
                        second_previous,
                        last_non_decreasing,
                        last_early,
                    )
                )
                previous, second_previous = row[2], previous
        assert_same_rows(collect_rows(result.rows()), expected)

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "full"])
    def test_salted_join_matches_unsalted_join(self, spark, hot_key, copies, how):
        fact_df = make_df(spark, SCHEMA, skewed_rows(2, hot_key, copies))
        lookup_df = make_df(
            spark, "key bigint, tag int", [(1, 1), (1, 2), (None, 3), (5, 4), (1000, 5)]
        )
        expected_df = fact_df.join(
            lookup_df, fact_df.key.eqNullSafe(lookup_df.key), how
        )
        if how not in ("semi", "anti"):
            expected_df = expected_df.select(
                F.coalesce(fact_df.key, lookup_df.key), "day", "value", "tag"
            )
        assert_same_rows(
            collect_rows(joins.salted_join(fact_df, lookup_df, "key", how)),
            collect_rows(expected_df),
        )

    def test_lookup_is_joined_to_every_hot_key_slice(self, spark, hot_key, copies):
        fact_df = make_df(spark, SCHEMA, skewed_rows(2, hot_key, copies))
        lookup_df = make_df(
            spark, "key int, tag int", [(1, 1), (1, 2), (None, 3), (5, 4), (1000, 5)]
        )
        expected_df = fact_df.join(
            lookup_df, fact_df.key.eqNullSafe(lookup_df.key), "left"
        ).drop(lookup_df.key)
        assert_same_rows(
            collect_rows(
                OrderedGroups.of(fact_df, "key", ["day"]).with_lookup(lookup_df).rows()
            ),
            collect_rows(expected_df),
        )

    def test_is_spread_across_partitions(self, spark, hot_key, copies):
        df = materialize(
            make_df(spark, SCHEMA, skewed_rows(3, hot_key, 5 * copies, count=10_000))
        )
        with session_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            assert (
                max_partition_share(
                    OrderedGroups.of(df, "key", ["day"])
                    .with_row_number("row_no")
                    .rows()
                )
                < 0.2
            )
            assert (
                max_partition_share(
                    joins.join_lookup(df, df.groupBy("key").count(), "key", "left")
                )
                < 0.2
            )
            assert max_partition_share(sort_global(df, [F.asc("key")])) < 0.2


@pytest.mark.usefixtures("at_scale")
def test_ordered_groups_handle_thousands_of_slice_boundaries_across_hot_keys(spark):
    rows, expected = skewed_rows(7), []
    for _, group in groupby(sort_nulls_last(rows), key=lambda row: row[0]):
        group_rows = list(group)
        previous = [None, *(value for _, _, value in group_rows)]
        expected += [(*row, i + 1, previous[i]) for i, row in enumerate(group_rows)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        ordered_groups = OrderedGroups.of(make_df(spark, SCHEMA, rows), "key", ["day"])
    assert len(ordered_groups.hot_keys.slices) > 90
    assert_same_rows(
        collect_rows(
            ordered_groups.with_row_number("row_no")
            .with_previous(before="value")
            .rows()
        ),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
def test_salting_duplicates_in_one_partition_is_order_independent(spark):
    rows = skewed_rows(8, copies=5000)
    lookup_df = spark.range(100).toDF("key")
    partition_assignments = []
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for input_rows in (rows, rows[::-1]):
            fact_df = make_df(spark, SCHEMA, input_rows).coalesce(1)
            joined_df = joins.salted_join(
                fact_df, lookup_df, "key", "left", HotKeys("key", slices={1: 64})
            )
            assert max_partition_share(joined_df) < 0.25
            partition_assignments.append(
                collect_rows(joined_df, F.spark_partition_id(), "*")
            )
    assert_same_rows(*partition_assignments)


@pytest.mark.parametrize(
    "hot_key, every, slices", [(1, 5, 7), (None, 5, 7), (None, 1, 32)]
)
def test_sampling_detects_hot_keys_of_large_table_in_one_pass(
    spark, hot_key, every, slices
):
    key = F.when(F.col("id") % every == 0, hot_key).otherwise(F.col("id"))
    df, read_counter = with_read_counter(
        spark.range(320_000, numPartitions=4).select(key.alias("key"))
    )
    hot_keys = sample_hot_keys(df, "key")
    assert read_counter.value == 320_000
    assert hot_keys.slices == {
        hot_key: pytest.approx(slices, abs=1)
    } and hot_keys.slice_rows == pytest.approx(10_000, rel=0.1)


@pytest.mark.parametrize("count, hot_keys", [(0, []), (10_000, [1])])
def test_sampling_falls_back_to_counting_for_small_tables(spark, count, hot_keys):
    df = make_df(spark, SCHEMA, skewed_rows(0, count=count))
    result = sample_hot_keys(df, "key")
    assert (
        list(result.slices) == hot_keys
        and result.slice_rows == find_hot_keys(df, "key").slice_rows
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    fact_df = make_df(spark, SCHEMA, skewed_rows(4))
    lookup_df = spark.range(1000).toDF("key")

    def is_salted(threshold):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            return "_salt" in explain_plan(
                joins.join_lookup(fact_df, lookup_df, "key", "left")
            )

    assert [is_salted(threshold) for threshold in ["16KB", "15k", "-1"]] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("hot", [HotKeys("key"), HotKeys("key", slices={1: 8})])
@pytest.mark.usefixtures("at_scale")
def test_sort_merge_join_is_used_only_when_lookup_is_too_large_to_hash(
    spark, monkeypatch, hot
):
    fact_df = make_df(spark, SCHEMA, skewed_rows(4))
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS tag")
    hash_join_df = joins.join_lookup(fact_df, lookup_df, "key", "left", hot=hot)
    assert "ShuffledHashJoin" in explain_plan(
        hash_join_df
    ) and "SortMergeJoin" not in explain_plan(hash_join_df)
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_PARTITION", 1000)
    sort_merge_df = joins.join_lookup(fact_df, lookup_df, "key", "left", hot=hot)
    assert "SortMergeJoin" in explain_plan(sort_merge_df)
    assert_same_rows(collect_rows(hash_join_df), collect_rows(sort_merge_df))


@pytest.mark.usefixtures("at_scale")
def test_sort_global_orders_rows_and_spreads_duplicates_across_partitions(spark):
    rows = skewed_rows(5, copies=2000)
    order = [F.asc_nulls_last(name) for name in ["key", "day", "value"]]
    sorted_df = sort_global(materialize(make_df(spark, SCHEMA, rows)), order)
    assert max_partition_share(sorted_df) < 0.25
    assert collect_rows(sorted_df) == [
        (i, *row) for i, row in enumerate(sort_nulls_last(rows), start=1)
    ]


def test_keyed_operators_exclude_null_keys(spark):
    distinct_rows = [
        (1, None, 1.0),
        (1, 9, 2.0),
        (2, 3, None),
        (2, 3, 4.0),
        (3, 1, 1.0),
        (None, 1, 1.0),
    ]
    df = make_df(spark, SCHEMA, distinct_rows * 2)
    assert_same_rows(
        collect_rows(groups.get_latest_per_key(df, "key", ["day"])),
        [(1, None, 1.0), (2, 3, None), (3, 1, 1.0)],
    )
    assert set(
        collect_rows(
            groups.filter_groups_by_size(df, "key", more_than=2), "key", "group_rows"
        )
    ) == {(1, 4), (2, 4)}
    assert collect_rows(groups.get_most_frequent_key(df, "key")) == [(1,)]
    assert sort_within_key(df, "key", ["day"]).count() == 10


def test_find_roots_on_long_chains_and_cycles(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(5000), 1500)
    chain = nodes[:600]
    cycle = nodes[600:900]
    other_nodes = nodes[900:]
    parents = dict(zip(chain, [None, *chain])) | dict(
        zip(cycle, [*cycle[1:], cycle[200]])
    )
    parents |= {
        node: rng.choice([node, -1, *rng.sample(nodes, 8)]) for node in other_nodes
    }

    def resolve_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        root = min(path[path.index(node) :]) if node in parents else path[-1]
        return path[0], root, path.index(root)

    edges_df = make_df(spark, "id bigint, owner bigint", parents.items())
    assert_same_rows(
        collect_rows(find_roots(edges_df, "id", "owner")), map(resolve_root, nodes)
    )


def test_dealer_filter_is_pushed_down(spark, unruly):
    assert "EqualTo(dealer_id,5)" in explain_plan(
        filter_equal(spark, unruly, dealer_id=5)
    )


def test_audit_columns_come_first(spark):
    assert collect_rows(add_audit_columns(spark.range(1), RUN_TS)) == [
        (RUN_TS, RUN_TS, 0)
    ]


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="numbers lacks the column.* size"):
        require_columns(spark.range(1), "numbers", ["id", "size"])
