"""Queries that run the end-to-end jobs on a folder of tables, writing to the session's shared scratch folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.operators.columns import union_by_name
from forecourt.periods import DEFAULT_AS_OF, midnight, month_ends, run_dates
from forecourt.plans.backfill import backfill_features
from forecourt.plans.compact import compact_facts, build_duplicate_impact_report
from forecourt.plans.nightly import summarize_nightly_outputs, run_night, run_nightly
from forecourt.plans.publish import publish_features
from forecourt.plans.refresh import BillingChanges
from forecourt.plans.views import Views, describe_views
from forecourt.session import new_scratch_path
from forecourt.sources.store import FileStore
from forecourt.sources.tables import (
    LANDING_HISTORY,
    LANDING_TABLE,
    read_table,
    read_tables,
)


def nightly_run(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest the landing archives on top of the given tables, publish all outputs, and return the billing flags."""
    store = FileStore(spark, new_scratch_path(spark, "store"), history=folder)
    return run_nightly(read_table(spark, folder, LANDING_TABLE), store, as_of).read(
        "billing_parameters"
    )


def publish_feature_tables(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the nine dealer output tables and return the row and dealer counts of each."""
    store = FileStore(spark, new_scratch_path(spark, "store"), history=folder)
    return publish_features(
        store.tables(), new_scratch_path(spark, "features"), as_of
    ).summary()


def monthly_feature_backfill(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Backfill trailing dealer features for past month ends and return the stored history."""
    tables = read_tables(spark, folder)
    return backfill_features(
        tables, new_scratch_path(spark, "history"), month_ends(as_of, months)
    ).read()


def billing_incremental_refresh(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Build billing changes as of ``days`` days earlier, then refresh incrementally with the rows loaded since."""
    billing_df = read_table(spark, folder, "billing_data")
    since = midnight(as_of - timedelta(days=days))
    changes_table = BillingChanges(spark, new_scratch_path(spark, "billing-changes"))
    changes_table.build(
        billing_df.filter(F.col("created_at") < timestamp_ntz_literal(since))
    )
    changes_table.refresh(billing_df, since)
    return changes_table.read()


def run_consecutive_nights(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, nights: int = 4
) -> DataFrame:
    """Run consecutive nightly jobs on a growing landing area and summarize each run's outputs per dealer."""
    store = FileStore(spark, new_scratch_path(spark, "store"), history=folder)
    landing_df = read_table(spark, folder, LANDING_HISTORY)
    return summarize_nightly_outputs(
        {
            run_date: run_night(landing_df, store, run_date)
            for run_date in run_dates(as_of, nights)
        }
    )


def query_catalog_views(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    namespace: str = "forecourt",
) -> DataFrame:
    """Describe the catalog views from a separate session, on the day before a nightly run and after the run."""
    store = FileStore(spark, new_scratch_path(spark, "store"), history=folder)
    views = Views(spark, namespace, f"{store.root}/catalog")
    reader_session = spark.newSession()
    snapshot_path = f"{store.root}/seen"
    # Counts shuffle one row per task, so AQE has nothing to optimize but would replan the query after each table.
    reader_session.conf.set("spark.sql.adaptive.enabled", "false")

    def snapshot_views(reporting_date: date) -> None:
        views_by_kind = {"stored": views.stored, "published": views.published}
        summary_dfs = [
            describe_views(reader_session, names).select(
                F.lit(reporting_date).alias("reporting_date"),
                F.lit(kind).alias("kind"),
                "*",
            )
            for kind, names in views_by_kind.items()
        ]
        union_by_name(summary_dfs).write.parquet(snapshot_path, mode="append")

    previous_date = as_of - timedelta(days=1)
    views.show_store(store)
    views.show_publication(
        publish_features(store.tables(), f"{store.root}/features", previous_date)
    )
    snapshot_views(previous_date)
    run_nightly(read_table(spark, folder, LANDING_TABLE), store, as_of, views=views)
    snapshot_views(as_of)
    return spark.read.parquet(snapshot_path)


def compact_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact tables by id and report how much duplicates had inflated each dealer's totals."""
    store = FileStore(spark, new_scratch_path(spark, "store"), history=folder)
    compact_facts(store)
    return build_duplicate_impact_report(store)
