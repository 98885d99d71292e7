"""Web traffic reports on ad performance, click quality and visitors."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.features.web import get_web_dealers
from forecourt.functions.dates import is_in_band, month_index, month_start
from forecourt.functions.numbers import total
from forecourt.operators.groups import get_current_versions, add_totals

EXPOSURE_DAYS = 30

# 2 ** 12 HyperLogLog registers give distinct counts a standard error of 1.6%.
SKETCH_BITS = 12

HEAVY_HITTER_SHARE = 0.005


def hits_by_photo_count(
    ads: DataFrame, hits: DataFrame, realm_map: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate hits in each ad's first 30 days by realm and photo count, excluding ads under 30 days old.

    Hits are pre-aggregated by ad and day before joining to ads, and ads by dealer and photo count before
    joining to realms. This avoids join skew from viral ads and national dealers.
    """
    current_ads = get_current_versions(ads, "ad_id").withColumn(
        "posted", F.to_date("create_date")
    )
    daily_hits = (
        hits.filter("ad_id IS NOT NULL AND hit_date IS NOT NULL")
        .groupBy(F.col("ad_id").alias("shown_ad"), F.to_date("hit_date").alias("day"))
        .count()
    )
    join_condition = F.expr(
        f"ad_id = shown_ad AND day >= posted AND day < date_add(posted, {EXPOSURE_DAYS})"
    )
    dealer_totals = (
        current_ads.filter(F.col("posted") <= as_of - timedelta(days=EXPOSURE_DAYS))
        .join(daily_hits, join_condition, "left")
        .groupBy("ad_id", "dealer_id", "photo_count")
        .agg(total("count").alias("hits"))
        .groupBy("dealer_id", "photo_count")
        .agg(
            F.expr("count(*) AS ads"),
            F.expr("count_if(hits > 0) AS ads_with_hits"),
            F.expr("sum(hits) AS hits"),
        )
    )
    return (
        dealer_totals.join(realm_map, "dealer_id", "left")
        .groupBy("realm_id", "photo_count")
        .agg(*(F.sum(name).alias(name) for name in ["ads", "ads_with_hits", "hits"]))
        .withColumn("hits_per_ad", F.col("hits") / F.col("ads"))
    )


def click_quality(
    hits: DataFrame,
    realm_map: DataFrame,
    as_of: date,
    share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Classify the hits counted in each dealer's web indicator as redelivered (duplicate), crawler or shopper hits.

    Returns a row for every dealer in the realm that uses this indicator. A crawler is a visitor with at least
    ``share`` of the hits across all realms in the indicator's date range. There are at most 1 / ``share``
    crawlers, so they are safe to broadcast.
    """
    period_hits = hits.filter(is_in_band("hit_date", as_of)).select(
        "id", "dealer_id", "visitor_id"
    )
    crawlers = (
        period_hits.groupBy("visitor_id")
        .count()
        .filter(F.col("count") >= share * period_hits.count())
    )
    clicks = (
        period_hits.join(F.broadcast(crawlers), "visitor_id", "left")
        .groupBy("dealer_id", "id")
        .agg(
            F.expr("count(*) AS clicks"),
            F.expr("bool_or(count IS NOT NULL) AS by_crawler"),
        )
        .selectExpr(
            "dealer_id",
            "clicks",
            "clicks - 1 AS redelivered_clicks",
            "int(by_crawler) AS crawler_clicks",
            "int(NOT by_crawler) AS shopper_clicks",
        )
    )
    return add_totals(
        get_web_dealers(realm_map).select("dealer_id"), ["dealer_id"], clicks
    )


def estimate_distinct_visitors(hits: DataFrame) -> DataFrame:
    """Estimate distinct visitors per dealer for each month and for the three-month window ending in that month.

    The three-month estimate is the union of the monthly HyperLogLog sketches, so hits are scanned only once.
    """
    monthly_sketches = (
        hits.filter(
            "dealer_id IS NOT NULL AND visitor_id IS NOT NULL AND hit_date IS NOT NULL"
        )
        .groupBy("dealer_id", month_start("hit_date").alias("month_start"))
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("dealer_id")
        .orderBy(month_index(F.col("month_start")))
        .rangeBetween(-2, 0)
    )
    return monthly_sketches.select(
        "dealer_id",
        "month_start",
        "hits",
        F.hll_sketch_estimate("sketch").alias("visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "visitors_3_months"
        ),
    )


def find_heavy_visitors(
    hits: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find visitors with at least ``share`` of a month's hits. Visitors below half that share are never returned.

    The aggregation shuffles one frequent-items sketch per task and month instead of a count per visitor. A sketch
    with m counters has an error of at most 3.5 / m of the hits, so 16 / share counters keep the error below a
    quarter of ``share``, and a cutoff of 0.75 * ``share`` satisfies both bounds.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    return (
        hits.filter("visitor_id IS NOT NULL AND hit_date IS NOT NULL")
        .groupBy(month_start("hit_date").alias("month_start"))
        .agg(
            F.count("*").alias("month_hits"),
            F.expr(f"approx_top_k(visitor_id, {top_k}, {num_counters}) AS top"),
        )
        .selectExpr(
            "month_start", "month_hits", "inline(top) AS (visitor_id, estimated_hits)"
        )
        .filter(F.col("estimated_hits") >= F.col("month_hits") * (0.75 * share))
        .select("month_start", "visitor_id", "month_hits", "estimated_hits")
    )
