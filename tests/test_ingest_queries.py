"""Check the built-in ingestion and delivery validation queries against a naive reader of the same archives."""

import json
from collections import defaultdict

from forecourt.ingest import queries
from forecourt.plans.queries import nightly_run
from forecourt.schemas import DECLARED_TABLES
from forecourt.sources import queries as sources
from forecourt.sources.tables import read_table
from forecourt.streaming.queries import stream_ingest_archives
from tests.delivery_model import read_deliveries, typed_row
from tests.support import RUN_TS, assert_same_rows, collect_rows

AUDIT_TIMESTAMPS = (RUN_TS, RUN_TS)


def test_archive_members(spark, folder):
    assert_same_rows(
        collect_rows(sources.archive_members(spark, folder)),
        read_deliveries(folder).entries,
    )


def test_read_zipped_csv(spark, folder):
    for table_name in ("co_op_data", "billing_data"):
        expected = [
            (*member.key, record_no, *typed_row(record, DECLARED_TABLES[table_name]))
            for member in read_deliveries(folder).of(table_name)
            if member.sound
            for record_no, record in enumerate(member.records, start=1)
        ]
        assert_same_rows(
            collect_rows(sources.read_zipped_csv(spark, folder, table_name)), expected
        )


def test_schema_drift(spark, folder):
    members = read_deliveries(folder).members
    expected = [
        (*member.key, member.table, *finding)
        for member in members
        for finding in member.drift
    ]
    assert_same_rows(
        collect_rows(queries.delivery_schema_drift(spark, folder)), expected
    )


def test_detects_duplicate_deliveries(spark, folder):
    first_seen, expected = {}, []
    for member in read_deliveries(folder).members:
        original = first_seen.setdefault((member.table, member.content), member)
        if member.content is not None and original is not member:
            expected.append(
                (*member.key, member.table, len(member.content), *original.key)
            )
    assert_same_rows(collect_rows(queries.repeated_deliveries(spark, folder)), expected)


def test_billing_upsert(spark, folder):
    def recency_key(row):
        return [(value is not None, value) for value in (row[-2], *row)]

    target_rows = sorted(
        collect_rows(read_table(spark, folder, "billing_data")), key=recency_key
    )
    expected = {row[0]: (*row, "kept") for row in target_rows}
    changes = {
        row[0]: row
        for row in read_deliveries(folder).typed("billing_data")
        if row[0] is not None
    }
    for invoice_no, change in changes.items():
        if existing_row := expected.get(invoice_no):
            merged_values = (
                old if new is None else new for new, old in zip(change, existing_row)
            )
            expected[invoice_no] = (*merged_values, existing_row[-3], RUN_TS, "updated")
        else:
            expected[invoice_no] = (*change, *AUDIT_TIMESTAMPS, "inserted")
    assert_same_rows(
        collect_rows(queries.billing_upsert(spark, folder)), expected.values()
    )


def test_stream_ingest_archives(spark, folder):
    deliveries, expected = read_deliveries(folder), []
    for key in deliveries.archives:
        members = [member for member in deliveries.members if member.object_key == key]
        valid_members = [member for member in members if member.sound]
        is_readable = all(member.member_no for member in members)
        rows_loaded = sum(len(member.kept) for member in valid_members)
        rows_read = sum(len(member.records) for member in valid_members)
        expected.append(
            (
                key,
                is_readable,
                len(valid_members),
                len(members) - len(valid_members) if is_readable else 0,
                rows_loaded,
                rows_read - rows_loaded,
            )
        )
    assert_same_rows(collect_rows(stream_ingest_archives(spark, folder)), expected)


def test_nightly_run_includes_join_fan_out_from_duplicate_dealers(spark, folder):
    deliveries = read_deliveries(folder)

    def get_combined_rows(table_name):
        return [
            row[:-2] for row in collect_rows(read_table(spark, folder, table_name))
        ] + deliveries.typed(table_name)

    realms = get_combined_rows("realm_type")
    realms_by_dealer = defaultdict(list)
    invoices_by_dealer = defaultdict(list)
    for dealer, _, realm_name, *_ in get_combined_rows("dealer_master"):
        realms_by_dealer[dealer] += [
            realm for realm, name in realms if name == realm_name
        ] or [None]
    for invoice_no, dealer, amount, invoice_date, *_ in get_combined_rows(
        "billing_data"
    ):
        invoices_by_dealer[dealer] += [
            (invoice_date, invoice_no, amount, realm)
            for realm in realms_by_dealer.get(dealer, [None])
        ]

    expected = []
    thresholds = {1: 500, 2: 350, 3: 270, 4: 325}
    for dealer, invoices in invoices_by_dealer.items():
        invoices.sort(key=lambda row: [(value is None, value) for value in row])
        amounts = [amount for _, _, amount, _ in invoices]
        eligible_amounts = [
            curr
            for prev, curr in zip([None, *amounts], amounts)
            if None in (prev, curr) or curr >= prev
        ]
        last_amount = None if dealer is None else eligible_amounts[-1]
        for invoice_date, invoice_no, _, realm in invoices:
            low_billing_flags = [
                int(
                    realm == flag_realm
                    and last_amount is not None
                    and last_amount < threshold
                )
                for flag_realm, threshold in thresholds.items()
            ]
            label = (
                f"last30_billing_{thresholds[realm]}" if realm in thresholds else "NaN"
            )
            expected.append(
                (
                    invoice_no,
                    dealer,
                    realm,
                    last_amount,
                    *([None] * 4 if dealer is None else low_billing_flags),
                    invoice_date,
                    label,
                )
            )
    assert_same_rows(collect_rows(nightly_run(spark, folder)), expected)
