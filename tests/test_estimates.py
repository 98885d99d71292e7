"""Check that sketch-based reports stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from forecourt.features.queries import billing_features, payment_features
from forecourt.reports import queries, traffic
from forecourt.reports.revenue import PERCENTS
from forecourt.sources.tables import read_table
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate hits with too many visitors for exact sketch counts, plus heavy hitters around the reporting thresholds."""
    rng = random.Random(0)
    visitors = [rng.randrange(1000, 60_000) for _ in range(150_000)]
    visitors += [visitor for visitor in range(30) for _ in range(50 * visitor)]
    rows = [
        (int(rng.paretovariate(1)), visitor, datetime(2024, rng.choice([1, 2, 4]), 9))
        for visitor in visitors
    ]
    return make_df(
        spark, "dealer_id bigint, visitor_id bigint, hit_date timestamp_ntz", rows
    )


@pytest.fixture(params=["sample", "unruly", "crowd"])
def hits(request, spark):
    source = request.getfixturevalue(request.param)
    return (
        source
        if request.param == "crowd"
        else read_table(spark, source, "omniture_data")
    )


def month_index(timestamp):
    return timestamp.year * 12 + timestamp.month


def test_distinct_visitor_estimates_are_within_error_bounds(hits):
    visitors_by_dealer_month = defaultdict(list)
    for dealer, visitor, hit_ts in collect_rows(
        hits.select("dealer_id", "visitor_id", "hit_date").dropna()
    ):
        visitors_by_dealer_month[dealer, month_index(hit_ts)].append(visitor)
    estimates = collect_rows(traffic.estimate_distinct_visitors(hits))
    outlier_count = 0
    assert sorted(
        (dealer, month_index(month)) for dealer, month, *_ in estimates
    ) == sorted(visitors_by_dealer_month)
    for dealer, month, hit_count, *visitor_estimates in estimates:
        monthly_visitors = [
            visitors_by_dealer_month.get((dealer, month_index(month) - lag), [])
            for lag in range(3)
        ]
        assert hit_count == len(monthly_visitors[0])
        for estimate, exact in zip(
            visitor_estimates,
            [len(set(monthly_visitors[0])), len(set().union(*monthly_visitors))],
        ):
            assert abs(estimate - exact) <= max(0.25 * exact, 5)
            outlier_count += abs(estimate - exact) > max(0.1 * exact, 2)
    assert outlier_count <= 0.01 * len(estimates)


def test_heavy_hitter_estimates_are_within_error_bounds(hits):
    rows = [
        (month_index(hit_ts), visitor)
        for visitor, hit_ts in collect_rows(
            hits.select("visitor_id", "hit_date").dropna()
        )
    ]
    exact_counts = Counter(rows)
    monthly_totals = Counter(month for month, _ in rows)
    reported = {
        (month_index(month), visitor): metrics
        for month, visitor, *metrics in collect_rows(traffic.find_heavy_visitors(hits))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[0]]
    } <= set(reported)
    for key, (total, estimate) in reported.items():
        assert total == monthly_totals[key[0]]
        assert exact_counts[key] >= 0.0025 * total >= abs(estimate - exact_counts[key])


def test_billing_quantiles_are_within_rank_error_bounds(spark, folder):
    values = defaultdict(list)
    for measure, query in [
        ("invoice_amount", billing_features),
        ("payment_time", payment_features),
    ]:
        for realm, value in collect_rows(
            query(spark, folder).dropna(subset=measure), "realm_id", measure
        ):
            values[realm, measure].append(value)
    estimates = collect_rows(queries.approx_billing_quantiles(spark, folder))
    assert Counter(row[:3] for row in estimates) == Counter(
        (*key, percentile) for key in values for percentile in PERCENTS
    )
    for realm, measure, percentile, count, estimate in estimates:
        sorted_values = sorted(values[realm, measure])
        assert count == len(sorted_values) and estimate in sorted_values
        assert bisect_right(sorted_values, estimate) >= (percentile - 1) / 100 * count
        assert bisect_left(sorted_values, estimate) <= (percentile + 1) / 100 * count
