"""Tests for data quality checks and reports, using a synthetic three-dealer dataset with hand-computed results."""

from datetime import date, datetime

import pytest

from forecourt.catalog import discover_queries
from forecourt.models.churn import compute_score_calibration
from forecourt.quality.profiles import column_completeness
from forecourt.sources.tables import read_tables
from tests.support import assert_same_rows, make_df, collect_rows
from tests.unruly_tables import write_table


def day(month, day_of_month=1):
    return date(2024, month, day_of_month)


def make_timestamp(month, day_of_month=1):
    return datetime(2024, month, day_of_month)


LOADED_AT = make_timestamp(6)

TABLES = {
    "realm_type": [(1, "bikes"), (2, "campers")],
    "category": [(1, "gold")],
    "dealer_master": [
        (1, "One", "bikes", "gold", None, day(3), None),
        (2, "Two", "campers", " Gold ", 1, day(3), None),
        (3, "Three", "bikes", "gold", 99, day(3), day(4, 10)),
    ],
    "dealer_rep_manager_mapping": [
        (1, 10, 20, day(3)),
        (1, 11, 20, day(5)),
        (2, 10, 20, day(3)),
    ],
    "rep_master": [(10, "Ten"), (11, "Eleven")],
    "manager_master": [(20, "North")],
    "billing_data": [
        (1, 1, 400.0, day(3, 10), make_timestamp(3, 20), make_timestamp(3, 25)),
        (2, 1, 450.0, day(4, 10), make_timestamp(4, 20), None),
        (3, 1, 300.0, day(5, 10), make_timestamp(5, 20), None),
        (4, 2, 600.0, day(3, 10), make_timestamp(3, 20), make_timestamp(3, 21)),
        (5, 2, 600.0, day(5, 10), None, None),
        (6, 3, 700.0, day(3, 10), make_timestamp(3, 20), make_timestamp(3, 21)),
        (7, 3, 50.0, day(5, 10), make_timestamp(5, 20), make_timestamp(5, 21)),
    ],
    "co_op_data": [(1, 1, day(4, 5), 90.0, ""), (2, 2, day(4, 5), 10.0, "")],
    "dealer_activity": [(1, 3, 60, 1, day(3, 5)), (2, 77, 0, 0, None)],
    "omniture_data": [
        (hit_id, dealer_id, hit_ts, None, None, visitor_id, ad_id, "/")
        for hit_id, dealer_id, hit_ts, visitor_id, ad_id in [
            (1, 1, make_timestamp(3, 10), 6, 1),
            (2, 2, make_timestamp(4, 9), 6, 1),
            (3, 1, make_timestamp(4), 7, None),
            *(
                (hit_id, 2, make_timestamp(4), 5, None)
                for hit_id in [100, *range(100, 400)]
            ),
        ]
    ],
}
ADS = [
    (1, 1, 3, day(3, 10), make_timestamp(3, 11)),
    (1, 1, 8, day(3, 10), make_timestamp(3, 20)),
    (2, 2, None, day(4), LOADED_AT),
]

# Maps each query name to a filter on its result and the expected matching rows.
CASES = {
    "column_completeness": (
        "table_name = 'billing_data' AND null_rows > 0",
        [
            ("billing_data", "payment_date", 7, 4, 3, 2),
            ("billing_data", "payment_due_date", 7, 4, 1, 0),
        ],
    ),
    "repeated_key_report": (
        "true",
        [
            ("ads_data", 1, 2, 2, make_timestamp(3, 11), make_timestamp(3, 20)),
            ("omniture_data", 100, 2, 1, LOADED_AT, LOADED_AT),
        ],
    ),
    "late_arrival_report": (
        "load_date < '2024-06-01' OR undated_rows > 0",
        [
            ("ads_data", day(3, 11), 1, 0, 0, 0, 1),
            ("ads_data", day(3, 20), 1, 0, 0, 1, 10),
            ("dealer_activity", day(6), 2, 1, 0, 1, 88),
        ],
    ),
    "foreign_key_violations": (
        "true",
        [
            ("dealer_master", "parent_dealer_id", 99, 1, LOADED_AT),
            ("dealer_activity", "dealer_id", 77, 1, LOADED_AT),
        ],
    ),
    "unresolved_lookup_names": ("true", [("category", " Gold ", 1, 1)]),
    "monthly_billing_movement": (
        "realm_id = 1",
        [
            (day(3), 1, "new", 2, 1100.0),
            (day(4), 1, "up", 1, 50.0),
            (day(4), 1, "lost", 1, -700.0),
            (day(5), 1, "down", 1, -150.0),
            (day(5), 1, "returned", 1, 50.0),
        ],
    ),
    "receivables_aging": (
        "true",
        [
            (1, "31_60", 1, 450.0),
            (1, "in_grace", 1, 300.0),
            (2, "no_due_date", 1, 600.0),
        ],
    ),
    "billing_contract_mismatches": (
        "true",
        [(2, day(4), "unbilled", 0, 0), (3, day(5), "outside_contract", 1, 50.0)],
    ),
    "co_op_monthly_totals": (
        "true",
        [(1, 2024, 4, 1, 90.0, 450.0, 0.2), (2, 2024, 4, 1, 10.0, 0.0, None)],
    ),
    "dealer_ownership_groups": (
        "true",
        [(1, 1, 0, 2, 1350.0), (2, 1, 1, 2, 1350.0), (3, 3, 0, 1, 50.0)],
    ),
    "dealer_assignment_periods": (
        "dealer_id = 1",
        [(1, 10, 20, day(3), day(4, 30)), (1, 11, 20, day(5), None)],
    ),
    "low_billing_call_list": (
        "true",
        [(1, 1, 450.0, 50.0, 11, "Eleven", 20, "North", 1)],
    ),
    "rep_manager_billing_rollup": (
        "month_start = '2024-05-01'",
        [
            (day(5), "rep", 20, 11, 1, 1, 300.0),
            (day(5), "rep", 20, 10, 1, 1, 600.0),
            (day(5), "rep", None, None, 1, 1, 50.0),
            (day(5), "manager", 20, None, 2, 2, 900.0),
            (day(5), "manager", None, None, 1, 1, 50.0),
            (day(5), "all", None, None, 3, 3, 950.0),
        ],
    ),
    "billing_cohort_retention": (
        "true",
        [(day(3), 0, 3, 3, 1.0), (day(3), 1, 3, 1, 1 / 3), (day(3), 2, 3, 3, 1.0)],
    ),
    "dealer_survival_curve": ("true", [(1, 40, 2, 1, 0.5)]),
    "churn_rate_by_indicator": (
        "realm_id = 1 AND flagged",
        [
            (1, "no_ads", True, 1, 1, 1.0),
            (1, "no_visits", True, 1, 0, 0.0),
            (1, "low_billing", True, 1, 0, 0.0),
        ],
    ),
    "ad_hits_by_photo_count": ("true", [(1, 8, 1, 1, 1, 1.0), (2, None, 1, 0, 0, 0.0)]),
    "dealer_click_quality": ("true", [(2, 302, 1, 300, 1)]),
    "dealer_health_index": (
        "true",
        [
            (1, 1, 44.4444, 5, "last30_billing_500", "watch"),
            (2, 2, 71.4286, 3, "tot_posted_ad_5pic_last3mon_per", "healthy"),
            (3, 1, None, None, None, "cancelled"),
        ],
    ),
}


@pytest.fixture(scope="module")
def marketplace(tmp_path_factory):
    folder = tmp_path_factory.mktemp("marketplace")
    for name, rows in TABLES.items():
        write_table(folder, name, [(*row, LOADED_AT, LOADED_AT) for row in rows])
    write_table(folder, "ads_data", [(*row, LOADED_AT) for row in ADS])
    return str(folder)


@pytest.mark.parametrize("name", CASES)
def test_report(spark, marketplace, name):
    condition, expected = CASES[name]
    assert_same_rows(
        collect_rows(discover_queries()[name](spark, marketplace).filter(condition)),
        expected,
    )


def test_click_quality_totals_match_dealer_web_clicks(spark, sample):
    quality_query, clicks_query = (
        discover_queries()[name]
        for name in ("dealer_click_quality", "dealer_web_clicks")
    )
    assert_same_rows(
        collect_rows(quality_query(spark, sample), "dealer_id", "clicks"),
        collect_rows(clicks_query(spark, sample)),
    )


def test_score_calibration_bins(spark):
    scores_df = make_df(
        spark,
        "churn_score double, churned boolean",
        [(0.2, True), (0.4, False), (0.005, False)],
    )
    assert_same_rows(
        collect_rows(compute_score_calibration(scores_df)),
        [(0.2, 2, 1, 0.3, 0.5), (0.0, 1, 0, 0.005, 0.0)],
    )


def test_column_completeness_on_wide_table(spark, empty):
    tables = read_tables(spark, empty)
    tables["category"] = spark.range(101).selectExpr(
        *(f"nullif(id, {i}) AS c{i}" for i in range(100))
    )
    profile_df = column_completeness(tables).filter("table_name = 'category'")
    assert_same_rows(
        collect_rows(profile_df),
        [("category", f"c{i}", 101, 1, 1, 1) for i in range(100)],
    )
