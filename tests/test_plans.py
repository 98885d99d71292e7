"""End-to-end tests for pipeline jobs, covering idempotent reruns and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from forecourt.catalog import discover_queries
from forecourt.cli import main
from forecourt.features import activity, ads, payments, web
from forecourt.features.queries import payment_features
from forecourt.ingest.upsert import CurrentTable
from forecourt.operators.columns import MissingColumnsError
from forecourt.plans.backfill import backfill_features
from forecourt.plans.publish import OUTPUT_TABLES, Publication, publish_features
from forecourt.plans.refresh import BillingChanges
from forecourt.schemas import DECLARED_TABLES
from forecourt.session import get_scratch_root
from forecourt.sources.store import FileStore, TableNotFoundError
from forecourt.sources.tables import LANDING_TABLE, read_tables
from forecourt.sources.versions import DatedTable
from forecourt.streaming.billing_status import BillingStatus
from tests.support import (
    AS_OF,
    RUN_TS,
    assert_same_rows,
    with_read_counter,
    file_mtimes,
    landing,
    explain_plan,
    collect_rows,
    make_zip,
)
from tests.unruly_tables import NUM_DEALERS


@pytest.fixture
def tables(spark, unruly):
    return read_tables(spark, unruly)


@pytest.fixture
def inbox(tmp_path):
    """Return a landing folder with one archive that creates every declared table."""
    members = [
        (f"{table}.csv", ",".join(columns))
        for table, columns in DECLARED_TABLES.items()
    ]
    members += [
        ("realm_type.csv", "id,name\n1,bikes\n"),
        ("dealer_master.csv", "dealer_id,realm_name\n1,bikes\n"),
        ("billing_data.csv", "invoice_no,dealer_id,invoice_amount\n1,1,499.99\n"),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "night.zip").write_bytes(make_zip(*members))
    return tmp_path / "inbox"


def test_republish_overwrites_only_target_date(spark, tables, unruly, tmp_path):
    earlier_publication = publish_features(tables, str(tmp_path), date(2024, 5, 15))
    publish_features(
        {**tables, "ads_data": tables["ads_data"].limit(1)}, str(tmp_path), AS_OF
    )
    publish_features(tables, str(tmp_path), AS_OF)
    publication = Publication(spark, str(tmp_path), AS_OF)
    for name in OUTPUT_TABLES:
        assert_same_rows(
            collect_rows(publication.read(name)),
            collect_rows(discover_queries()[name](spark, unruly)),
        )
    assert set(
        collect_rows(earlier_publication.read("billing_features"), "event_date")
    ) == {(date(2024, 4, 30),)}


@pytest.mark.usefixtures("at_scale")
def test_payment_features_are_published_without_reshuffling_invoices(tables, tmp_path):
    dealers_df = tables["dealer_master"]
    missing_id_df = dealers_df.filter("dealer_id < 3").drop("dealer_id")
    tables["dealer_master"] = dealers_df.union(dealers_df).unionByName(
        missing_id_df, allowMissingColumns=True
    )
    with patch.object(
        Publication, "write", autospec=True, side_effect=Publication.write
    ) as write_spy:
        publication = publish_features(tables, str(tmp_path), AS_OF)
    assert "Exchange" not in explain_plan(
        dict(call.args[1:] for call in write_spy.call_args_list)["payment_features"]
    )
    expected_df = payments.payment_features(
        tables["billing_data"], publication.read("dealer_realm_map")
    )
    assert_same_rows(
        collect_rows(publication.read("payment_features")), collect_rows(expected_df)
    )


@pytest.mark.parametrize("source", ["unruly", "empty"])
@pytest.mark.usefixtures("at_scale")
def test_publish_scans_web_hits_once_and_keeps_duplicate_and_null_keys(
    spark, request, tmp_path, source
):
    tables = read_tables(spark, request.getfixturevalue(source))
    dealers_df = tables["dealer_master"]
    hits_df = tables["omniture_data"]
    missing_id_df = dealers_df.filter("dealer_id < 3").drop("dealer_id")
    tables["dealer_master"] = dealers_df.union(dealers_df).unionByName(
        missing_id_df, allowMissingColumns=True
    )
    tables["omniture_data"], read_counter = with_read_counter(hits_df)
    publication = publish_features(tables, str(tmp_path), AS_OF)
    assert read_counter.value == hits_df.count()
    assert not list(Path(get_scratch_root(spark)).glob("publication-*/*"))
    realm_map = publication.read("dealer_realm_map")
    expected = {
        "ad_features": ads.ad_features(tables["ads_data"], realm_map, AS_OF),
        "activity_features": activity.activity_features(
            tables["dealer_activity"], realm_map, AS_OF
        ),
        "web_hits_60_90": web.web_hits_60_90(hits_df, realm_map, AS_OF),
    }
    for name, expected_df in expected.items():
        assert publication.read(name).dtypes == expected_df.dtypes
        assert_same_rows(
            collect_rows(publication.read(name)), collect_rows(expected_df)
        )


def test_publish_reports_missing_column_before_writing(tables, tmp_path):
    tables["billing_data"] = tables["billing_data"].drop("payment_due_date")
    with pytest.raises(MissingColumnsError, match="billing_data .* payment_due_date"):
        publish_features(tables, str(tmp_path), AS_OF)
    assert not file_mtimes(tmp_path)


def test_backfill_rerun_preserves_other_dates(spark, tables, tmp_path):
    april, may = date(2024, 4, 30), date(2024, 5, 31)
    backfill_features(tables, str(tmp_path), [april, may])
    backfill_features(
        {**tables, "dealer_master": tables["dealer_master"].limit(3)},
        str(tmp_path),
        [april],
    )
    history_df = DatedTable(spark, str(tmp_path), "as_of").read()
    assert dict(collect_rows(history_df.groupBy("as_of").count())) == {
        april: 3,
        may: NUM_DEALERS,
    }


def test_refresh_is_idempotent(spark, tables, tmp_path):
    changes = BillingChanges(spark, str(tmp_path))
    billing_df = tables["billing_data"]
    results = []
    changes.build(billing_df.filter("created_at < '2024-06-12'"))
    for _ in range(2):
        changes.refresh(billing_df, datetime(2024, 6, 12))
        results.append(collect_rows(changes.read()))
    assert_same_rows(*results)


def test_merge_is_idempotent(spark, tables, tmp_path):
    invoices = CurrentTable(spark, str(tmp_path), "billing_data")
    results = []
    invoices.start(tables["billing_data"])
    for _ in range(2):
        invoices.merge(tables[LANDING_TABLE], RUN_TS)
        results.append(collect_rows(invoices.read()))
    assert_same_rows(*results)


def test_small_refresh_or_merge_writes_only_affected_rows(spark, tables, tmp_path):
    def count_written_rows(folder):
        [batch_dir] = (tmp_path / folder).glob("batch*1.*")
        assert len(list(batch_dir.glob("part=*"))) == 1
        return spark.read.parquet(str(batch_dir)).count()

    billing_df = tables["billing_data"]
    changes = BillingChanges(spark, f"{tmp_path}/changes")
    invoices = CurrentTable(spark, f"{tmp_path}/invoices", "billing_data")
    changes.build(billing_df)
    invoices.start(billing_df)
    mtimes_before = file_mtimes(tmp_path)
    changes.refresh(billing_df.filter("dealer_id = 5"), datetime(2020, 1, 1))
    invoices.merge(
        landing(
            spark, make_zip(("billing_data.csv", "invoice_no,invoice_amount\n7,1\n"))
        ),
        RUN_TS,
    )
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()
    assert (
        count_written_rows("changes") == billing_df.filter("dealer_id = 5").count()
        and count_written_rows("invoices") == 1
    )


def test_publish_reports_missing_table_before_writing(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="dealer_master"):
        publish_features(
            FileStore(spark, str(tmp_path), history=f"{tmp_path}/mistyped").tables(),
            str(tmp_path),
            AS_OF,
        )
    assert not file_mtimes(tmp_path)


def test_query_reports_missing_column(spark, tables, tmp_path):
    for name in ("billing_data", "dealer_master", "realm_type"):
        tables[name].drop("payment_date").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(AnalysisException, match="payment_date"):
        payment_features(spark, str(tmp_path))


def test_load_command_filters_landing_table_without_duplicating_rows(
    spark, store, tmp_path, capsys
):
    archive = make_zip(("category.csv", "id\n1\n"))
    landing(spark, archive, archive, make_zip(("zzz.csv", ""))).write.parquet(
        f"{tmp_path}/landing.parquet"
    )
    for day, pattern, expected_count in [
        (15, "1.*", 1),
        (16, "nothing", 1),
        (17, "*", 2),
    ]:
        capsys.readouterr()
        command = f"load --landing {tmp_path}/landing.parquet --store {store.root} --as-of 2024-06-{day}"
        main([*command.split(), "--pattern", pattern])
        assert store.read("category").count() == expected_count
    stdout = capsys.readouterr().out
    assert stdout.index("zzz") < stdout.index("category")


def test_stream_commands_can_be_chained(spark, inbox, tmp_path):
    store = FileStore(spark, f"{tmp_path}/store")
    common_args = f"--store {store.root} --as-of {AS_OF}"
    main(f"stream archives --feed {inbox} {common_args} --namespace streamed".split())
    assert collect_rows(spark.table("streamed.billing_data"), "invoice_no") == [(1,)]
    main(
        f"stream billing-status --feed {store.root}/tables/billing_data {common_args}".split()
    )
    status_df = BillingStatus(
        spark, f"{store.root}/streams/billing-status", realm_map=None
    ).read()
    assert collect_rows(status_df) == [(1, 1, 1, 1, "A", 499.99, 1)]


def test_query_command(spark, unruly, tmp_path):
    main(
        f"query dealer_parameter_values --tables {unruly} --as-of 2024-03-10 --output {tmp_path}/out".split()
    )
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/out"), "event_date")) == {
        (date(2024, 2, 29),)
    }
