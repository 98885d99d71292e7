"""The command line: ``python -m forecourt <command>``, or ``forecourt/__main__.py`` under spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forecourt.catalog import discover_queries
from forecourt.features.dimensions import dealer_realm_map
from forecourt.ingest.load import Load
from forecourt.ingest.reconcile import summarize_load_by_table
from forecourt.ingest.run_log import run_with_logging
from forecourt.periods import midnight, month_ends
from forecourt.plans.backfill import backfill_features
from forecourt.plans.compact import compact_facts
from forecourt.plans.nightly import run_night, run_nightly
from forecourt.plans.publish import publish_features
from forecourt.plans.views import Views
from forecourt.schemas import stored_columns
from forecourt.session import build_session
from forecourt.sources.database import DatabaseStore
from forecourt.sources.landing import read_landing
from forecourt.sources.store import FileStore, LoadTarget
from forecourt.streaming.archives import ContinuousLoad
from forecourt.streaming.billing_status import BillingStatus
from forecourt.streaming.feeds import landing_feed, read_feed
from forecourt.streaming.photo_means import AdPhotoMeans
from forecourt.streaming.sessions import VisitorSessions
from forecourt.streaming.totals import ActivityWindows, DailyHits

# How to set up each streaming job from a store, the job's own folder and the reporting date.
STREAMING_JOBS = {
    "archives": lambda store, path, as_of: ContinuousLoad(store),
    "daily-hits": lambda store, path, as_of: DailyHits(
        store.spark, path, dealer_realm_map(store.tables())
    ),
    "activity-windows": lambda store, path, as_of: ActivityWindows(store.spark, path),
    "visitor-sessions": lambda store, path, as_of: VisitorSessions(store.spark, path),
    "billing-status": lambda store, path, as_of: BillingStatus(
        store.spark, path, dealer_realm_map(store.tables())
    ),
    "photo-means": lambda store, path, as_of: AdPhotoMeans(
        store.spark, path, dealer_realm_map(store.tables()), as_of
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the waiting deliveries, then publish the feature tables."""
    publication = (run_night if options.until_midnight else run_nightly)(
        read_landing(spark, options.landing, options.pattern),
        _store(spark, options),
        options.as_of,
        output=options.output,
        run_ts=options.run_ts,
        target=_create_load_target(spark, options),
        quarantine=options.quarantine,
        views=_create_views(spark, options),
    )
    publication.summary().show(truncate=False)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the waiting deliveries, and show the tables with the most failures first."""
    store = _store(spark, options)
    run_ts = options.run_ts or midnight(options.as_of)
    run = Load(
        store,
        run_ts,
        target=_create_load_target(spark, options),
        only_new=not options.again,
    )
    run_with_logging(
        run, read_landing(spark, options.landing, options.pattern), options.quarantine
    )
    if views := _create_views(spark, options):
        views.show_store(store)
    outcomes = summarize_load_by_table(run.report())
    outcomes.orderBy(F.desc("failed_members"), "table_name").show(100, truncate=60)
    totals = [
        f"sum({name}) AS {name}"
        for name in ("loaded_members", "failed_members", "rows_written", "rows_dropped")
    ]
    outcomes.selectExpr(
        "count(table_name) AS tables",
        "count_if(failed_members > 0) AS with_failures",
        *totals,
    ).show()


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Derive the feature tables of one reporting date from the stored tables."""
    publication = publish_features(
        _create_load_target(spark, options).tables(), options.output, options.as_of
    )
    if views := _create_views(spark, options):
        views.show_publication(publication)
    publication.summary().show(truncate=False)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the store's fact tables with one current row per id."""
    compact_facts(store := _store(spark, options))
    if views := _create_views(spark, options):
        views.show_store(store)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the dealer measures of the month ends before the reporting date."""
    backfill_features(
        _create_load_target(spark, options).tables(),
        options.output,
        month_ends(options.as_of, options.months),
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table under <store>/streams current from the files that arrive in a folder."""
    store = _store(spark, options)
    job = STREAMING_JOBS[options.job](
        store, f"{store.root}/streams/{options.job}", options.as_of
    )
    if isinstance(job, ContinuousLoad):
        feed = partial(
            landing_feed,
            spark,
            options.feed,
            f"{job.path}/listings",
            options.files_per_batch,
        )
    else:
        feed = partial(
            read_feed,
            spark,
            options.feed,
            stored_columns(job.TABLE),
            options.files_per_batch,
        )
    views = _create_views(spark, options)
    job.follow(feed, options.pause, partial(views.show_store, store) if views else None)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    dated = {"as_of": options.as_of} if "as_of" in options else {}
    result = discover_queries()[options.name](spark, options.tables, **dated)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _store(spark: SparkSession, options: argparse.Namespace) -> FileStore:
    return FileStore(spark, options.store, options.history)


def _create_load_target(spark: SparkSession, options: argparse.Namespace) -> LoadTarget:
    if options.database is None:
        return _store(spark, options)
    properties = json.loads(options.database.read_text())
    return DatabaseStore(spark, properties.pop("url"), properties)


def _create_views(spark: SparkSession, options: argparse.Namespace) -> Views | None:
    return (
        Views(spark, options.namespace, f"{options.store}/catalog")
        if options.namespace
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--store",
        required=True,
        help="shared folder for tables, audit, logs and progress",
    )
    stored.add_argument(
        "--history",
        help="folder of <table>.parquet files that the store's tables start from",
    )

    dated = argparse.ArgumentParser(add_help=False, parents=[stored])
    dated.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the reporting date"
    )

    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--namespace",
        help="catalog namespace in which to keep a view of each table that is written",
    )

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC 'url' and properties of a SQL store",
    )

    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument(
        "--landing",
        required=True,
        help="folder of archives, or a .parquet table of objects",
    )
    loading.add_argument(
        "--pattern",
        default="",
        help="glob that picks keys or folders of the landing area",
    )
    loading.add_argument(
        "--run-ts",
        type=datetime.fromisoformat,
        help="the run's stamp (default: midnight of --as-of)",
    )
    loading.add_argument(
        "--quarantine",
        action="store_true",
        help="keep the records dropped as incomplete",
    )

    parser = argparse.ArgumentParser(
        prog="forecourt", description="Dealer data loads and retention features."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    running = command(nightly, loading, dated, database, catalog)
    running.add_argument("--output", help="default: <store>/features")
    running.add_argument(
        "--until-midnight",
        action="store_true",
        help="let what arrived on --as-of or later wait",
    )

    appending = command(load, loading, dated, database, catalog)
    appending.add_argument(
        "--again",
        action="store_true",
        help="also load the archives that earlier runs have taken",
    )

    command(publish, dated, database, catalog).add_argument("--output", required=True)
    command(compact, stored, catalog)

    backfilling = command(backfill, dated, database)
    backfilling.add_argument("--output", required=True)
    backfilling.add_argument("--months", type=int, default=12)

    streaming = command(stream, dated, catalog)
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--feed", required=True, help="folder in which archives or Parquet files arrive"
    )
    streaming.add_argument("--files-per-batch", type=int, default=1000)
    streaming.add_argument(
        "--pause",
        type=float,
        help="keep running, with so many seconds between catch-ups",
    )

    names = command(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in discover_queries().items():
        summary = inspect.getdoc(function).splitlines()[0]
        named = names.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        named.add_argument(
            "--tables", required=True, help="folder of <table>.parquet files"
        )
        named.add_argument(
            "--output",
            help="write the result to this new folder instead of showing its first rows",
        )
        if as_of := inspect.signature(function).parameters.get("as_of"):
            named.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=as_of.default,
                help="default: %(default)s",
            )
    return parser
