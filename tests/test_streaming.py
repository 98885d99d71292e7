"""Tests that streaming jobs handle late data and recover from failures without data loss or duplicates."""

from datetime import datetime
from itertools import pairwise, permutations, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forecourt.catalog import load_reference_sql
from forecourt.features.queries import dealer_realm_map
from forecourt.schemas import stored_columns
from forecourt.sources.parts import PartFolder
from forecourt.sources.store import FileStore
from forecourt.sources.upserts import UpsertTable
from forecourt.streaming.archives import ContinuousLoad
from forecourt.streaming.billing_status import BillingStatus
from forecourt.streaming.feeds import landing_feed, read_feed
from forecourt.streaming.photo_means import AdPhotoMeans
from forecourt.streaming.sessions import VisitorSessions
from forecourt.streaming.totals import ActivityWindows, DailyHits
from tests.support import (
    AS_OF,
    assert_same_rows,
    connect_duckdb,
    make_df,
    landing,
    collect_rows,
    make_zip,
)

JOBS = {
    "stream_web_hits_daily": DailyHits,
    "stream_billing_status": BillingStatus,
    "stream_ad_photo_means": lambda spark, path, realm_map: AdPhotoMeans(
        spark, path, realm_map, AS_OF
    ),
    "stream_activity_windows": lambda spark, path, realm_map: ActivityWindows(
        spark, path
    ),
    "stream_visitor_sessions": lambda spark, path, realm_map: VisitorSessions(
        spark, path
    ),
}


def stop_after_first_write_of_second_batch(monkeypatch):
    original_write = PartFolder.write

    def write_then_fail(self, label, *args, **kwargs):
        path = original_write(self, label, *args, **kwargs)
        if label.endswith("0001"):
            raise RuntimeError("stopped for the test")
        return path

    monkeypatch.setattr(PartFolder, "write", write_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(
    spark, unruly, tmp_path, monkeypatch, name
):
    def create_job():
        return JOBS[name](spark, str(tmp_path / "job"), dealer_realm_map(spark, unruly))

    table_name = create_job().TABLE
    feed_dir = tmp_path / "feed"
    source_table = pq.read_table(f"{unruly}/{table_name}.parquet")
    feed_dir.mkdir()
    for file_index in range(3):
        pq.write_table(source_table[file_index::3], feed_dir / f"{file_index}.parquet")
    stream_df = read_feed(
        spark, str(feed_dir), stored_columns(table_name), files_per_batch=1
    )

    stop_after_first_write_of_second_batch(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        create_job().catch_up(stream_df)
    monkeypatch.undo()
    with connect_duckdb(unruly) as connection:
        assert_same_rows(
            collect_rows(create_job().catch_up(stream_df)),
            connection.sql(load_reference_sql()[name]).fetchall(),
        )


def test_archives_are_loaded_exactly_once_after_restart(
    spark, store, tmp_path, monkeypatch
):
    def run_stream():
        stream_df = landing_feed(
            spark, str(landing_dir), str(tmp_path / "listings"), files_per_batch=1
        )
        return ContinuousLoad(FileStore(spark, store.root)).catch_up(stream_df)

    landing_dir = tmp_path / "inbox"
    archive = make_zip(("category.csv", "id\n1\n"), ("notes.csv", "text\nhello\nNA\n"))
    landing_dir.mkdir()
    for name in ("a.zip", "b.zip"):
        (landing_dir / name).write_bytes(archive)
    stop_after_first_write_of_second_batch(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    monkeypatch.undo()
    (landing_dir / "c.zip").write_bytes(archive[:50])
    expected = [
        ("a.zip", True, 2, 0, 2, 1),
        ("b.zip", True, 2, 0, 2, 1),
        ("c.zip", False, 0, 0, 0, 0),
    ]
    assert_same_rows(collect_rows(run_stream()), expected)
    assert store.read("category").count() == store.read("notes").count() == 2


def test_archive_stream_retries_failed_table_write(spark, store, tmp_path, monkeypatch):
    def run_stream():
        return ContinuousLoad(store).catch_up(
            landing_feed(spark, str(landing_dir), f"{tmp_path}/listings", 1)
        )

    def raise_storage_error(*args):
        raise OSError("storage is away for the test")

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.zip").write_bytes(
        make_zip(("category.csv", "id\n1\n"), ("notes.csv", "text\nhello\n"))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(FileStore, "append", raise_storage_error)
        run_stream()
    assert collect_rows(run_stream()) == [("a.zip", True, 2, 0, 2, 0)]
    assert store.read("category").count() == store.read("notes").count() == 1


def test_late_hit_merges_two_sessions(spark, tmp_path):
    job = VisitorSessions(spark, str(tmp_path))
    schema = "dealer_id bigint, visitor_id bigint, hit_date timestamp_ntz"
    start_ts, late_ts, end_ts, next_session_ts = (
        datetime.fromisoformat(f"2024-01-{day_time}")
        for day_time in ["01 23:30", "02 00:00", "02 00:30", "02 01:00:01"]
    )
    job.write_batch(
        make_df(
            spark, schema, [(1, 1, start_ts), (1, 1, end_ts), (1, 1, next_session_ts)]
        ),
        0,
    )
    assert job.read().count() == 3
    job.write_batch(make_df(spark, schema, [(1, 1, late_ts)]), 1)
    assert_same_rows(
        collect_rows(job.read()),
        [(1, 1, start_ts, end_ts, 3), (1, 1, next_session_ts, next_session_ts, 1)],
    )


def test_billing_status_is_independent_of_arrival_order(spark, tmp_path):
    amount_histories = product([None, 1.0, 2.0, 3.0], repeat=4)
    dealer_cases = list(product(amount_histories, permutations(range(4))))
    job = BillingStatus(
        spark, str(tmp_path), make_df(spark, "dealer_id bigint, realm_id bigint", [])
    )
    schema = (
        "dealer_id bigint, invoice_date date, invoice_no bigint, invoice_amount double"
    )
    for batch_id in range(4):
        batch_invoices = [
            (amounts, arrival_order[batch_id])
            for amounts, arrival_order in dealer_cases
        ]
        rows = [
            (dealer_id, None, invoice_no, amounts[invoice_no])
            for dealer_id, (amounts, invoice_no) in enumerate(batch_invoices)
        ]
        job.write_batch(make_df(spark, schema, rows), batch_id)

    def get_last_non_decreasing_amount(amounts):
        return [
            curr
            for prev, curr in pairwise([None, *amounts])
            if None in (prev, curr) or curr >= prev
        ][-1]

    expected = [
        (dealer_id, 4, get_last_non_decreasing_amount(amounts))
        for dealer_id, (amounts, _) in enumerate(dealer_cases)
    ]
    assert_same_rows(
        collect_rows(job.read(), "dealer_id", "invoices", "last_month_billing_amount"),
        expected,
    )


def test_compaction_preserves_rows_and_limits_part_count(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["id"],
        "id bigint, value int",
        partition=1,
        compact_every=2,
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )
        assert collect_rows(table.lookup(batch_df, batch_id)) == (
            [(batch_id, batch_id - 1)] if batch_id else []
        )
        table.upsert(batch_id, batch_df)
    assert_same_rows(
        collect_rows(table.read()), [(key, min(key, 5)) for key in range(7)]
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_lookup_and_compaction_skip_unaffected_partitions(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["id"],
        "id bigint",
        partition=F.col("id") % 4,
        compact_every=3,
    )
    table.upsert(0, spark.range(8))
    for batch_id in range(1, 5):
        assert all(
            "part=1" in path
            for path in table.lookup(spark.range(1, 2), batch_id).inputFiles()
        )
        table.upsert(batch_id, spark.range(1, 2))
    assert [
        len(list(tmp_path.glob(f"*/part={partition_id}"))) for partition_id in (0, 2, 3)
    ] == [1, 1, 1]
    assert list(tmp_path.glob("*_whole.*/part=1")) and table.read().count() == 8


@pytest.mark.parametrize("values", [("007", "A1"), ("A1", "007")])
def test_raw_strings_are_preserved_in_any_arrival_order(spark, store, values):
    for batch_id, value in enumerate(values):
        ContinuousLoad(store).write_batch(
            landing(spark, make_zip(("leads.csv", f"zone\n{value}"))), batch_id
        )
    assert sorted(collect_rows(store.read("leads"), "zone")) == [("007",), ("A1",)]


def test_photo_means_handle_late_arriving_dealer(spark, tmp_path):
    schema = "ad_id bigint, created_at timestamp_ntz, dealer_id bigint, photo_count bigint, create_date date"
    batches = [
        ([], [(1, "2024-06-01", 9, 8, AS_OF), (2, "2024-06-01", 9, 2, AS_OF)]),
        ([(9, 1)], [(1, "2024-06-02", 9, 4, AS_OF)]),
    ]
    for batch_id, (dealers, ads) in enumerate(batches):
        job = AdPhotoMeans(
            spark,
            str(tmp_path),
            make_df(spark, "dealer_id bigint, realm_id bigint", dealers),
            AS_OF,
        )
        job.write_batch(job.transform(make_df(spark, schema, ads)), batch_id)
    assert collect_rows(job.read()) == [(9, 1, 2, 3.0)]


def test_stream_skips_uncommitted_parts(spark, store, tmp_path):
    invoice_df = make_df(spark, "invoice_no bigint, dealer_id bigint", [(1, 1)])
    table_dir = tmp_path / "store/tables/billing_data"
    job = BillingStatus(
        spark,
        f"{tmp_path}/job",
        make_df(spark, "dealer_id bigint, realm_id bigint", []),
    )
    counts = []
    store.append("billing_data", invoice_df, "load")
    next(table_dir.rglob("_SUCCESS")).unlink()
    for load_id in ("load", "next", "next"):
        counts.append(
            collect_rows(
                job.catch_up(
                    read_feed(spark, str(table_dir), stored_columns(job.TABLE), 9)
                ),
                "invoices",
            )
        )
        store.append("billing_data", invoice_df, load_id)
    assert counts == [[], [(1,)], [(2,)]]
