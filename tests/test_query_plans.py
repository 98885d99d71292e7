"""Tests that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from forecourt.catalog import discover_queries
from forecourt.session import CHECKPOINT_SETTING, new_scratch_path
from tests.support import explain_plan

QUERIES = discover_queries()
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in {"features", "quality", "reports"}
]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, sample, at_scale, name
):
    plan = explain_plan(QUERIES[name](spark, sample))
    assert not re.findall(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["web_hits_60_90", "dealer_web_clicks", "dealer_parameter_values"]
)
def test_date_range_filter_is_pushed_down_to_web_hits_scan(spark, sample, name):
    plan = explain_plan(QUERIES[name](spark, sample))
    assert (
        "GreaterThan(hit_date,2024-03-15T00:00)" in plan
        and "LessThan(hit_date,2024-04-15T00:00)" in plan
    )


def test_scans_prune_unused_columns(spark, sample):
    assert "struct<dealer_id:bigint,hit_date:timestamp_ntz>" in explain_plan(
        QUERIES["dealer_web_clicks"](spark, sample)
    )
    assert "created_at" not in explain_plan(
        QUERIES["billing_parameters"](spark, sample)
    )


@pytest.mark.parametrize(
    "name, shuffles", [("billing_parameters", 1), ("billing_features", 2)]
)
def test_invoices_are_shuffled_once_by_dealer_despite_skew(
    spark, sample, at_scale, tmp_path, name, shuffles
):
    for table in ("billing_data", "dealer_master", "realm_type"):
        df = spark.read.parquet(f"{sample}/{table}.parquet")
        skewed_cols = (
            {"dealer_id": F.expr("IF(invoice_no % 3 = 0, 1, dealer_id)")}
            if table == "billing_data"
            else {}
        )
        df.withColumns(skewed_cols).write.parquet(f"{tmp_path}/{table}.parquet")
    plan = explain_plan(QUERIES[name](spark, str(tmp_path)))
    # Only the hot dealer's invoices need an extra scan and shuffle, to propagate state across its slices.
    hot_key_scans = len(
        re.findall(
            r"PushedFilters: .*(?:EqualTo\(dealer_id,1\)|In\(dealer_id, \[1\b)", plan
        )
    )
    assert (
        hot_key_scans == 1
        and len(re.findall(r"\) Exchange\nInput .*\binvoice_no#", plan))
        == shuffles + hot_key_scans
    )


def test_scratch_paths_use_configured_checkpoint_directory(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/trial-"
    )
