"""The nightly job: ingest pending archives, then publish the features."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.functions.numbers import or_zero, total
from forecourt.ingest.load import Load
from forecourt.ingest.run_log import run_with_logging
from forecourt.operators.columns import union_by_name
from forecourt.periods import midnight
from forecourt.plans.publish import Publication, publish_features
from forecourt.plans.views import Views
from forecourt.sources.landing import matching
from forecourt.sources.store import FileStore, LoadTarget


def run_nightly(
    objects: DataFrame,
    store: FileStore,
    as_of: date,
    *,
    output: str | None = None,
    run_ts: datetime | None = None,
    target: LoadTarget | None = None,
    quarantine: bool = False,
    views: Views | None = None,
) -> Publication:
    """Ingest new archives, write the audit and run log, and publish features from the updated tables.

    Failed archive members and writes are recorded without aborting, and a run with no archives still logs and
    publishes. Rerunning a ``run_ts`` (default: midnight of ``as_of``) resumes an interrupted run without loading
    anything twice. ``output`` defaults to ``<store>/features``. ``views``, if given, are refreshed.
    """
    run_with_logging(
        Load(store, run_ts or midnight(as_of), target=target, only_new=True),
        objects,
        quarantine,
    )
    if views:
        views.show_store(store)
    publication = publish_features(
        (target or store).tables(), output or f"{store.root}/features", as_of
    )
    if views:
        views.show_publication(publication)
    return publication


def run_night(
    landing: DataFrame, store: FileStore, run_date: date, pattern: str = "", **options
) -> Publication:
    """Call ``run_nightly`` on the landing objects last modified before the start of ``run_date``.

    ``pattern`` filters by object key. Later arrivals and non-matching archives are deferred to a later run.
    """
    eligible_df = matching(landing, pattern).filter(
        F.col("last_modified") < timestamp_ntz_literal(midnight(run_date))
    )
    return run_nightly(eligible_df, store, run_date, **options)


def summarize_nightly_outputs(publications: Mapping[date, Publication]) -> DataFrame:
    """Return output row counts and main measures per run date, for each dealer in that run's realm map."""
    any_flag_set = " OR ".join(
        f"{name} = 1" for name in rules.BILLING_PARAMETERS.values()
    )
    photo_mean_columns = ", ".join(rules.PHOTO_MEAN_COLUMNS.values())
    measures = {
        "dealer_realm_map": ["1 AS master_rows"],
        "ad_features": ["1 AS ads", f"greatest({photo_mean_columns}) AS photo_mean"],
        "billing_parameters": [
            "1 AS invoices",
            f"int({any_flag_set}) AS flagged_invoices",
        ],
        "web_hits_60_90": ["1 AS hits"],
        "activity_features": [f"{rules.VISITS_PARAMETER} AS visits"],
    }
    measures_df = union_by_name(
        publication.read(name).selectExpr(
            f"DATE '{run_date}' AS run_date", "dealer_id", *columns
        )
        for run_date, publication in publications.items()
        for name, columns in measures.items()
    )
    summary_df = measures_df.groupBy("run_date", "dealer_id").agg(
        *(
            total(name).alias(name)
            for name in ("master_rows", "ads", "invoices", "hits")
        ),
        *(or_zero(F.max(name)).alias(name) for name in ("photo_mean", "visits")),
        total("flagged_invoices").alias("flagged_invoices"),
    )
    return summary_df.filter("dealer_id IS NOT NULL AND master_rows > 0")
