"""Tests for consecutive nightly runs, table compaction, and catalog views."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from forecourt.catalog import load_reference_sql
from forecourt.features.queries import dealer_indicator_changes
from forecourt.ingest.history import DealerHistory
from forecourt.ingest.queries import dealer_master_history
from forecourt.periods import add_months, midnight, run_dates
from forecourt.plans.compact import compact_table
from forecourt.plans.nightly import summarize_nightly_outputs, run_night
from forecourt.plans.publish import OUTPUT_TABLES
from forecourt.plans.queries import query_catalog_views
from forecourt.plans.views import describe_views
from forecourt.schemas import DECLARED_TABLES, FACT_DATES
from forecourt.sources.store import FileStore
from forecourt.sources.tables import LANDING_HISTORY, read_table
from tests.delivery_model import read_deliveries
from tests.support import (
    AS_OF,
    RUN_TS,
    assert_same_rows,
    connect_duckdb,
    file_mtimes,
    make_df,
    landing,
    explain_plan,
    collect_rows,
    make_zip,
)

RUN_DATES = run_dates(AS_OF, 4)


def deliveries_as_of(folder, run_date):
    return read_deliveries(folder, LANDING_HISTORY, midnight(run_date))


def test_nightly_run_loads_incrementally_logs_and_publishes(spark, unruly, tmp_path):
    store = FileStore(spark, str(tmp_path), history=unruly)
    landing_df = read_table(spark, unruly, LANDING_HISTORY)
    summary_df = summarize_nightly_outputs(
        {run_date: run_night(landing_df, store, run_date) for run_date in RUN_DATES}
    )
    baseline = (
        read_table(spark, unruly, "billing_data").filter("dealer_id = 125").count()
    )
    # Dealer 125 gets one master row in the first run and two in the second, and is invoiced in the first and last runs.
    expected = zip(
        RUN_DATES,
        [1, 3, 3, 3],
        [baseline + 1, 3 * (baseline + 1), 3 * (baseline + 1), 3 * (baseline + 2)],
    )
    assert_same_rows(
        collect_rows(
            summary_df.filter("dealer_id = 125"), "run_date", "master_rows", "invoices"
        ),
        expected,
    )
    logs = [
        (tmp_path / f"logs/log_{run_date}.txt").read_text().splitlines()
        for run_date in RUN_DATES
    ]
    assert [len(lines) for lines in logs] == [
        2,
        3,
        2,
        2,
    ] and "_1.zip, member 0) : unreadable" in logs[1][0]
    assert all(
        [line.split()[0] for line in lines[-2:]] == ["start_time", "end_time"]
        for lines in logs
    )


def test_dealer_history_matches_full_change_replay(spark, folder):
    columns = DECLARED_TABLES["dealer_master"]
    snapshot = {
        row[0]: row[:-2]
        for row in collect_rows(read_table(spark, folder, "dealer_master"))
    }
    versions = {dealer_id: [(row, None)] for dealer_id, row in snapshot.items()}
    for run_date in RUN_DATES:
        current = dict(snapshot)
        for change in deliveries_as_of(folder, run_date).typed("dealer_master"):
            existing = current.get(change[0], [None] * len(columns))
            current[change[0]] = tuple(
                old if new is None else new for new, old in zip(change, existing)
            )
        for dealer_id, row in current.items():
            if dealer_id is not None and (
                dealer_id not in versions or versions[dealer_id][-1][0] != row
            ):
                versions.setdefault(dealer_id, []).append((row, run_date))
    expected = [
        (
            dealer_id,
            version,
            *row[1:],
            valid_from,
            history[version][1] if version < len(history) else None,
        )
        for dealer_id, history in versions.items()
        for version, (row, valid_from) in enumerate(history, start=1)
    ]
    assert_same_rows(collect_rows(dealer_master_history(spark, folder)), expected)


def test_dealer_history_apply_is_idempotent(spark, empty, tmp_path):
    history = DealerHistory(spark, str(tmp_path))
    history.start(read_table(spark, empty, "dealer_master"))
    for _ in range(2):
        history.apply(
            landing(spark, make_zip(("dealer_master.csv", "dealer_id\n1\n"))), AS_OF
        )
    assert collect_rows(history.read()) == [(1, 1, *[None] * 6, AS_OF, None)]


def test_indicator_changes_compare_point_in_time_values(spark, folder):
    def compute_indicators(as_of):
        query = load_reference_sql()["dealer_parameter_values"].replace(
            "2024-03-15", str(add_months(as_of, -3))
        )
        with connect_duckdb(folder) as connection:
            for table in FACT_DATES:
                connection.execute(f"DELETE FROM {table} WHERE created_at >= '{as_of}'")
            connection.execute(
                f"UPDATE billing_data SET payment_date = NULL WHERE payment_date >= '{as_of}'"
            )
            connection.execute(
                "DELETE FROM dealer_master WHERE created_at >= '2024-05-15'"
            )
            rows = connection.sql(
                query.replace("2024-04-15", str(add_months(as_of, -2)))
            ).fetchall()
        return {
            (dealer_id, realm_id, name): value
            for dealer_id, realm_id, _, name, value in rows
        }

    def is_flagged(name, value):
        return value is not None and (
            value == 1
            if "billing" in name
            else value < 1 if "pay" in name else value <= 0
        )

    previous = compute_indicators(date(2024, 5, 15))
    current = compute_indicators(AS_OF)
    expected = [
        (
            *key,
            previous[key],
            value,
            "raised" if is_flagged(key[-1], value) else "cleared",
        )
        for key, value in current.items()
        if is_flagged(key[-1], value) != is_flagged(key[-1], previous[key])
    ]
    assert expected
    assert_same_rows(
        collect_rows(dealer_indicator_changes(spark, folder).drop("cancel_date")),
        expected,
    )


def test_catalog_views_are_visible_across_sessions_before_and_after_nightly_run(
    spark, unruly
):
    view_stats = query_catalog_views(spark, unruly, namespace="dealers").collect()
    deliveries = read_deliveries(unruly)
    counts = {
        (row.reporting_date, row.kind, row.table_name): row.row_count
        for row in view_stats
    }
    for table in deliveries.loaded_tables | set(DECLARED_TABLES):
        initial_count = (
            read_table(spark, unruly, table).count()
            if table in DECLARED_TABLES
            else None
        )
        assert counts.get((date(2024, 6, 14), "stored", table)) == initial_count
        assert counts[AS_OF, "stored", table] == (initial_count or 0) + len(
            deliveries.kept(table)
        )
    assert {table for _, kind, table in counts if kind == "published"} == set(
        OUTPUT_TABLES
    )
    assert (
        counts[AS_OF, "published", "ad_features"]
        > counts[date(2024, 6, 14), "published", "ad_features"]
    )
    leads_schema = {
        row.column_name: row.data_type
        for row in view_stats
        if row.table_name == "leads"
    }
    assert {
        "rate": "double",
        "flag": "boolean",
        "a.b `c`": "string",
    }.items() <= leads_schema.items()


def test_view_counts_skip_adaptive_execution_and_include_empty_tables(spark, empty):
    with patch(
        "forecourt.plans.queries.describe_views", wraps=describe_views
    ) as describe_spy:
        stats_df = query_catalog_views(spark, empty, namespace="nothing")
    assert "AdaptiveSparkPlan" not in explain_plan(
        describe_views(*describe_spy.call_args.args)
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    counts = set(collect_rows(stats_df, "table_name", "row_count", "filled_rows"))
    assert counts == {(table, 0, 0) for table in [*DECLARED_TABLES, *OUTPUT_TABLES]}


@pytest.mark.parametrize("is_stopped", [False, True])
def test_compaction_is_atomic_and_preserves_later_appends(
    spark, store, tmp_path, is_stopped
):
    schema = "ad_id bigint, photo_count bigint, created_at timestamp_ntz"
    old_ts = datetime(2024, 1, 1)
    new_ts = RUN_TS
    store.append(
        "ads_data",
        make_df(
            spark,
            schema,
            [(1, 9, old_ts), (1, 2, new_ts), (1, 2, new_ts), (2, 4, old_ts)],
        ),
        "b",
    )
    compact_table(store, "ads_data")
    if is_stopped:
        next((tmp_path / "store/rewrites").rglob("_SUCCESS")).unlink()
        assert store.read("ads_data").count() == 4
        compact_table(store, "ads_data")
    mtimes_before = file_mtimes(tmp_path)
    compact_table(store, "ads_data")
    assert file_mtimes(tmp_path) == mtimes_before
    assert sorted(collect_rows(store.set_aside("ads_data"), "photo_count", "kind")) == [
        (2, "copy"),
        (9, "superseded"),
    ]
    store.append("ads_data", make_df(spark, schema, [(2, 5, new_ts)]), "a")
    assert store.read("ads_data").count() == 3
    compact_table(store, "ads_data")
    assert sorted(collect_rows(store.read("ads_data"), "ad_id", "photo_count")) == [
        (1, 2),
        (2, 5),
    ]
