"""Check the feature rules on small inputs against hand-computed expected values."""

from datetime import date

import pytest

from forecourt import periods, rules
from forecourt.features import (
    activity,
    ads,
    billing,
    dimensions,
    indicators,
    payments,
    web,
)
from forecourt.sources.tables import read_tables
from tests.support import AS_OF, assert_same_rows, make_df, collect_rows

ADS_SCHEMA = "ad_id bigint, dealer_id bigint, photo_count bigint, create_date {}"
ACTIVITY_SCHEMA = (
    "id bigint, dealer_id bigint, total_time_spend bigint, total_visits bigint, date {}"
)
INVOICES_SCHEMA = (
    "invoice_no bigint, dealer_id bigint, invoice_amount double, invoice_date {}"
)
REALM_MAP_SCHEMA = "dealer_id bigint, realm_id bigint"

dates_or_timestamps = pytest.mark.parametrize("day_type", ["date", "timestamp_ntz"])


@pytest.fixture
def realm_map(spark):
    return make_df(
        spark,
        REALM_MAP_SCHEMA,
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, 1), (7, 1), (8, 3)],
    )


def assert_cases(cases, result_df, key_column, *columns):
    """Assert that the result matches `cases`, a mapping of input rows (key column first) to expected values."""
    assert_same_rows(
        collect_rows(result_df, key_column, *columns),
        [(row[0], *expected) for row, expected in cases.items()],
    )


@pytest.mark.parametrize(
    "as_of, expected",
    [
        ("2024-01-15", ["2023-10-15", "2023-11-15", "2023-12-31"]),
        ("2024-03-31", ["2023-12-31", "2024-01-31", "2024-02-29"]),
        ("2024-04-30", ["2024-01-30", "2024-02-29", "2024-03-31"]),
        ("2024-05-31", ["2024-02-29", "2024-03-31", "2024-04-30"]),
    ],
)
def test_cutoffs(as_of, expected):
    cutoff_fns = [
        periods.recent_cutoff,
        periods.band_cutoff,
        periods.previous_month_end,
    ]
    assert [
        str(cutoff_fn(date.fromisoformat(as_of))) for cutoff_fn in cutoff_fns
    ] == expected


def test_dealer_dimension_name_joins_are_exact_and_null_safe(spark):
    dealers = [(1, "a", "gold"), (2, "A", None), (3, None, ""), (4, "a ", "twice")]
    tables = {
        "dealer_master": make_df(
            spark, "dealer_id bigint, realm_name string, category_name string", dealers
        ),
        "realm_type": make_df(spark, "id bigint, name string", [(1, "a")]),
        "category": make_df(
            spark,
            "id bigint, name string",
            [(1, "gold"), (2, None), (3, "twice"), (4, "twice")],
        ),
    }
    expected = [(1, 1, 1), (2, None, 2), (3, None, None), (4, None, 3), (4, None, 4)]
    assert_same_rows(collect_rows(dimensions.dealer_dimension(tables)), expected)


@dates_or_timestamps
def test_ad_features(spark, realm_map, day_type):
    all_ads_param = "tot_posted_ad_pic_last3mon_per"
    many_photos_param = "tot_posted_ad_5pic_last3mon_per"
    cases = {
        (1, 1, 4, "2024-04-01"): (1, 1, 4, 0, 0, all_ads_param),
        (2, 1, 8, "2024-07-01"): (1, 1, 4, 0, 0, all_ads_param),
        (3, 1, None, "2024-05-01"): (1, 1, 4, 0, 0, all_ads_param),
        (4, 1, 9, "2024-03-15"): (1, 1, 0, 0, 0, all_ads_param),
        (5, 2, 6, "2024-04-01"): (2, 2, 0, 0, 7.5, many_photos_param),
        (6, 2, 9, "2024-05-01"): (2, 2, 0, 0, 7.5, many_photos_param),
        (7, 2, 5, "2024-05-01"): (2, 2, 0, 0, 0, many_photos_param),
        (8, 3, 10, "2024-03-16"): (3, 3, 0, 10, 0, many_photos_param),
        (9, 4, 10, "2024-05-01"): (4, 4, 0, 0, 0, "NaN"),
        (10, 99, 7, "2024-05-01"): (99, 0, 0, 0, 0, "NaN"),
        (11, None, 7, "2024-05-01"): (0, 0, 0, 0, 0, "NaN"),
        (12, 1, 7, None): (1, 1, 0, 0, 0, all_ads_param),
    }
    result_df = ads.ad_features(
        make_df(spark, ADS_SCHEMA.format(day_type), cases), realm_map, AS_OF
    )
    mean_columns = [
        f"{realm}_tot_posted_ad_pic_last" for realm in ("cycle", "truck", "rv")
    ]
    assert_cases(
        cases,
        result_df,
        "ad_id",
        "dealer_id",
        "realm_id",
        *mean_columns,
        "parameter_name",
    )


@dates_or_timestamps
def test_activity_features(spark, realm_map, day_type):
    cases = {
        (1, 1, 100, 1, "2024-03-15"): (1, 0, 0),
        (2, 1, 10, 2, "2024-03-16"): (1, 14, 30),
        (3, 1, 20, 3, "2024-04-14"): (1, 14, 30),
        (4, 1, 40, 4, "2024-04-15"): (1, 14, 0),
        (5, 1, 80, 5, "2024-06-01"): (1, 14, 0),
        (6, 2, 50, 9, "2024-04-01"): (2, 0, 0),
        (7, None, 50, 9, "2024-04-01"): (None, 0, 0),
        (8, 6, None, None, "2024-04-01"): (1, 0, 0),
    }
    result_df = activity.activity_features(
        make_df(spark, ACTIVITY_SCHEMA.format(day_type), cases), realm_map, AS_OF
    )
    assert_cases(
        cases,
        result_df,
        "id",
        "realm_id",
        "total_days_visit_last3mon",
        "avg_TimeSpent_60_90",
    )


@dates_or_timestamps
def test_billing_features(spark, realm_map, day_type):
    cases = {
        (1, 1, 400, "2024-01-01"): (0, "A", 600, 0, 0, 0, 0),
        (2, 1, 600, "2024-02-01"): (200, "U", 600, 0, 0, 0, 0),
        (3, 1, 450, "2024-05-01"): (-150, "D", 600, 0, 0, 0, 0),
        (4, 2, 300, "2024-01-01"): (0, "A", 340, 0, 1, 0, 0),
        (5, 2, 340, "2024-01-01"): (40, "U", 340, 0, 1, 0, 0),
        (6, 3, 270, "2024-01-01"): (0, "A", 270, 0, 0, 0, 0),
        (7, 3, 270, "2024-02-01"): (0, "A", 270, 0, 0, 0, 0),
        (8, 4, 300, "2024-01-01"): (0, "A", 320, 0, 0, 0, 1),
        (9, 4, 320, None): (20, "U", 320, 0, 0, 0, 1),
        (10, 6, 100, "2024-01-01"): (0, "A", None, 0, 0, 0, 0),
        (11, 6, None, "2024-02-01"): (0, "A", None, 0, 0, 0, 0),
        (12, None, 100, "2024-01-01"): (0, "A", None, None, None, None, None),
        (13, None, 200, "2024-02-01"): (0, "A", None, None, None, None, None),
        (14, 5, 100, "2024-01-01"): (0, "A", 100, 0, 0, 0, 0),
        (15, 7, 499, "2024-01-01"): (0, "A", 499, 1, 0, 0, 0),
        (16, 8, 269, "2024-01-01"): (0, "A", 269, 0, 0, 1, 0),
    }
    result_df = billing.billing_features(
        make_df(spark, INVOICES_SCHEMA.format(day_type), cases), realm_map, AS_OF
    )
    flag_columns = [f"last30_billing_{threshold}" for threshold in (500, 350, 270, 325)]
    assert_cases(
        cases,
        result_df,
        "invoice_no",
        billing.CHANGE,
        billing.STATUS,
        billing.LAST_AMOUNT,
        *flag_columns,
    )
    assert [row.invoice_no for row in result_df.collect()] == [
        1,
        4,
        5,
        6,
        8,
        10,
        12,
        14,
        15,
        16,
        2,
        7,
        11,
        13,
        3,
        9,
    ]


def test_duplicate_dealer_mapping_duplicates_fact_rows(spark):
    realm_map_df = make_df(spark, REALM_MAP_SCHEMA, [(1, 1), (1, 1)])
    invoices_df = make_df(
        spark,
        INVOICES_SCHEMA.format("date"),
        [(1, 1, 600, "2024-01-01"), (2, 1, 450, "2024-02-01")],
    )
    assert_same_rows(
        collect_rows(
            billing.billing_features(invoices_df, realm_map_df, AS_OF),
            "invoice_no",
            billing.STATUS,
            billing.LAST_AMOUNT,
        ),
        [(1, "A", 450), (1, "A", 450), (2, "D", 450), (2, "A", 450)],
    )
    visits_df = make_df(
        spark, ACTIVITY_SCHEMA.format("date"), [(1, 1, 10, 3, "2024-04-01")]
    )
    assert collect_rows(
        activity.activity_features(visits_df, realm_map_df, AS_OF),
        rules.VISITS_PARAMETER,
    ) == [(6,), (6,)]


def test_billing_change_appears_only_on_first_dealer_mapping(spark, at_scale):
    realm_map_df = make_df(
        spark,
        REALM_MAP_SCHEMA,
        [(1, None), (1, 3), (1, 2), (1, 2), *[(None, None)] * 5000],
    )
    rows = [
        (1, 1, 600, "2024-01-01"),
        (2, 1, 450, "2024-02-01"),
        (3, 9, 100, "2024-02-01"),
    ]
    changes_df = billing.compute_changes_with_realm(
        make_df(spark, INVOICES_SCHEMA.format("date"), rows), realm_map_df
    )
    assert_same_rows(
        collect_rows(
            changes_df.filter("invoice_no > 1"),
            "invoice_no",
            "realm_id",
            billing.STATUS,
        ),
        [(2, 2, "D"), (2, 2, "A"), (2, 3, "A"), (2, None, "A"), (3, None, "A")],
    )


def test_payment_features(spark, realm_map):
    cases = {
        (1, 1, "2024-01-01", "2024-01-31"): (0, "on time", "on_time_payments_1"),
        (2, 3, "2024-01-01", "2024-02-01"): (1, "1.0", "on_time_payments_2"),
        (3, 4, "2024-01-01", "2023-12-27"): (-35, "on time", "on_time_payments_3"),
        (4, 2, "2024-01-01", "2024-02-05"): (5, "5.0", "NaN"),
        (5, 1, "2024-01-01", None): (None, "on time", "on_time_payments_1"),
        (6, 1, "2024-01-01 18:00", "2024-02-01 06:00"): (
            0,
            "on time",
            "on_time_payments_1",
        ),
        (7, 1, "2024-01-01 18:00", "2024-01-01 06:00"): (
            -31,
            "on time",
            "on_time_payments_1",
        ),
    }
    schema = "invoice_no bigint, dealer_id bigint, payment_due_date timestamp_ntz, payment_date timestamp_ntz"
    result_df = payments.payment_features(make_df(spark, schema, cases), realm_map)
    assert_cases(
        cases,
        result_df,
        "invoice_no",
        "payment_time",
        "on_time_payments",
        "parameter_name",
    )


def test_web_hit_cutoffs_are_exclusive(spark, realm_map):
    timestamps = [
        "2024-03-15",
        "2024-03-15 00:00:01",
        "2024-04-14 23:59:59",
        "2024-04-15",
        None,
    ]
    rows = [
        (hit_id, dealer, hit_ts)
        for hit_id, hit_ts in enumerate(timestamps)
        for dealer in (1, 2, None)
    ]
    hits_df = make_df(
        spark, "id bigint, dealer_id bigint, hit_date timestamp_ntz", rows
    )
    assert_same_rows(
        collect_rows(web.web_hits_60_90(hits_df, realm_map, AS_OF), "id", "dealer_id"),
        [(1, 2), (2, 2)],
    )


def test_health_index_weights_indicators_by_realm(spark, empty):
    tables = read_tables(spark, empty)
    tables["realm_type"] = make_df(
        spark, "id bigint, name string", [(2, "campers"), (4, "machines"), (5, "boats")]
    )
    realms = ["machines"] * 4 + ["campers"] * 2 + ["boats"]
    dealers = [
        (dealer, realm, None) for dealer, realm in enumerate(realms, start=1)
    ] + [(8, "campers", AS_OF)]
    tables["dealer_master"] = make_df(
        spark, "dealer_id bigint, realm_name string, cancel_date date", dealers
    )
    on_time = ("2024-01-01", "2024-01-02")
    late = ("2024-01-01", "2024-03-01")
    invoices = [
        (1, 900, on_time),
        (2, 900, late),
        (3, 100, on_time),
        (5, 900, on_time),
        (6, 900, on_time),
    ]
    tables["billing_data"] = make_df(
        spark,
        INVOICES_SCHEMA.format(
            "date, payment_due_date timestamp_ntz, payment_date timestamp_ntz"
        ),
        [
            (dealer, dealer, amount, "2024-01-01", *payment_dates)
            for dealer, amount, payment_dates in invoices
        ],
    )
    tables["ads_data"] = make_df(
        spark, ADS_SCHEMA.format("date"), [(1, 5, 20, "2024-05-01")]
    )
    assert_same_rows(
        collect_rows(indicators.health_index(tables, AS_OF)),
        [
            (1, 4, 100, 2, None, "healthy"),
            (2, 4, 60, 2, "on_time_payments_3", "watch"),
            (3, 4, 40, 2, "last30_billing_325", "watch"),
            (4, 4, 0, 1, "last30_billing_325", "at_risk"),
            (
                5,
                2,
                round(100 * (2 * 0.75 + 3 + 2 * 0.5) / 7, 4),
                3,
                "clicks_dealer_website_60_90",
                "healthy",
            ),
            (
                6,
                2,
                round(100 * (2 * 0.25 + 3 + 2 * 0.5) / 7, 4),
                3,
                "tot_posted_ad_5pic_last3mon_per",
                "watch",
            ),
            (8, 2, None, None, None, "cancelled"),
        ],
    )
