"""Check that compaction classifies every row correctly and compares full rows only for duplicate IDs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from unittest.mock import patch

import pytest

from forecourt.plans import compact
from forecourt.schemas import ddl, stored_columns
from forecourt.sources.store import FileStore, TableNotFoundError
from tests.support import make_df, max_partition_share, collect_rows, session_settings

TABLE = "co_op_data"
COLUMNS = stored_columns(TABLE)


def claims(ids):
    """Generate synthetic claims with nullable, low-cardinality columns so that ties and duplicates are common."""
    rng = random.Random(0)
    timestamps = [None, datetime(2024, 1, 1), datetime(2024, 1, 2)]
    choices = [
        [None, 1],
        [None, date(2024, 1, 1)],
        [None, -1.5, 2.0],
        [None, "", "a", "B"],
        timestamps,
        timestamps,
    ]
    return [(claim_id, *map(rng.choice, choices)) for claim_id in ids]


def naive_classify_rows(rows):
    rows_by_id = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: [(value is not None, value) for value in (row[-2], *row)],
        reverse=True,
    ):
        rows_by_id[row[0]].append(row)
    for latest_row, *duplicates in rows_by_id.values():
        yield *latest_row, "kept"
        yield from (
            (*row, "copy" if row[:-2] == latest_row[:-2] else "superseded")
            for row in duplicates
        )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("hot_ids", [[], [7], [7, None]])
def test_keeps_latest_row_for_null_duplicate_and_skewed_ids(
    spark, store, threshold, hot_ids
):
    rows = (
        claims([*range(500), *[None, *range(20)] * 40, *hot_ids * 3000])
        + claims([900]) * 3
    )
    store.append(TABLE, make_df(spark, ddl(COLUMNS), rows), "a")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        compact.compact_table(store, TABLE)
    retained_rows = [
        (*row, "kept") for row in collect_rows(store.read(TABLE), *COLUMNS)
    ]
    assert Counter(
        retained_rows + collect_rows(store.set_aside(TABLE), *COLUMNS, "kind")
    ) == Counter(naive_classify_rows(rows))


@pytest.mark.parametrize("ids", [[], [None, 1, 2]])
def test_table_without_duplicates_is_not_rewritten(spark, store, ids):
    store.append(TABLE, make_df(spark, ddl(COLUMNS), claims(ids)), "a")
    original_files = store.files(TABLE)
    compact.compact_table(store, TABLE)
    assert store.files(TABLE) == original_files


@pytest.mark.usefixtures("at_scale")
def test_scans_full_rows_once_without_materializing_table(spark, store):
    store.append(TABLE, make_df(spark, ddl(COLUMNS), claims([*range(1000), 1, 2])), "a")
    with patch.object(
        compact, "materialize", wraps=compact.materialize
    ) as materialize_spy:
        with patch.object(FileStore, "rewrite") as rewrite_mock:
            compact.compact_table(store, TABLE)
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [2]
    rewritten_df = rewrite_mock.call_args.args[-1]
    assert len(rewritten_df.collect()) == 1002
    final_plan = (
        rewritten_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "FileScan" in line and "dealer_id" in line
            for line in final_plan.splitlines()
        )
        == 1
    )


@pytest.mark.usefixtures("at_scale")
def test_exact_duplicates_do_not_cause_partition_skew(spark, store):
    store.append(
        TABLE,
        make_df(spark, ddl(COLUMNS), claims(range(5000)) + claims([7]) * 5000),
        "a",
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(
        FileStore, "rewrite"
    ) as rewrite_mock:
        compact.compact_table(store, TABLE)
        assert max_partition_share(rewrite_mock.call_args.args[-1]) < 0.2


def test_restores_session_settings_after_failure(spark, store):
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "9m",
    }
    with session_settings(spark, settings):
        with pytest.raises(TableNotFoundError):
            compact.compact_facts(store)
        assert {name: spark.conf.get(name) for name in settings} == settings
