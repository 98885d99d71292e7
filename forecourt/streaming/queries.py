"""Queries that replay a stored table through a streaming job and return the final result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.features.queries import dealer_realm_map
from forecourt.periods import DEFAULT_AS_OF, midnight
from forecourt.session import materialize, new_scratch_path
from forecourt.sources.store import FileStore
from forecourt.sources.tables import read_table
from forecourt.streaming.archives import ContinuousLoad
from forecourt.streaming.billing_status import BillingStatus
from forecourt.streaming.feeds import replay
from forecourt.streaming.job import StreamingJob
from forecourt.streaming.photo_means import AdPhotoMeans
from forecourt.streaming.sessions import VisitorSessions
from forecourt.streaming.totals import ActivityWindows, DailyHits

BATCHES = 3


def stream_ingest_archives(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Load archives in micro-batches, each exactly once, and report each archive's outcome."""
    job = ContinuousLoad(
        FileStore(spark, new_scratch_path(spark, "store")), run_ts=midnight(as_of)
    )
    return _replay_into(job, spark, folder, num_batches)


def stream_web_hits_daily(
    spark: SparkSession, folder: str, num_batches: int = BATCHES
) -> DataFrame:
    """Count daily web hits per dealer and realm, before and after deduplication."""
    job = DailyHits(
        spark, new_scratch_path(spark, "daily-hits"), _stored_realm_map(spark, folder)
    )
    return _replay_into(job, spark, folder, num_batches)


def stream_activity_windows(
    spark: SparkSession, folder: str, num_batches: int = BATCHES
) -> DataFrame:
    """Aggregate each dealer's portal visits and time spent over sliding 90-day windows."""
    job = ActivityWindows(spark, new_scratch_path(spark, "activity-windows"))
    return _replay_into(job, spark, folder, num_batches)


def stream_visitor_sessions(
    spark: SparkSession, folder: str, num_batches: int = BATCHES
) -> DataFrame:
    """Sessionize web hits by dealer and visitor."""
    job = VisitorSessions(spark, new_scratch_path(spark, "visitor-sessions"))
    return _replay_into(job, spark, folder, num_batches)


def stream_billing_status(
    spark: SparkSession, folder: str, num_batches: int = BATCHES
) -> DataFrame:
    """Compute each dealer's current billing status and low-billing flag."""
    job = BillingStatus(
        spark,
        new_scratch_path(spark, "billing-status"),
        _stored_realm_map(spark, folder),
    )
    return _replay_into(job, spark, folder, num_batches)


def stream_ad_photo_means(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Compute each dealer's photo indicator from the latest version of each ad."""
    job = AdPhotoMeans(
        spark,
        new_scratch_path(spark, "photo-means"),
        _stored_realm_map(spark, folder),
        as_of,
    )
    return _replay_into(job, spark, folder, num_batches)


def _replay_into(
    job: StreamingJob, spark: SparkSession, folder: str, num_batches: int
) -> DataFrame:
    history = read_table(spark, folder, job.TABLE).select(*job.COLUMNS)
    return job.catch_up(replay(history, new_scratch_path(spark, "feed"), num_batches))


def _stored_realm_map(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the realm map to avoid recomputing it in every micro-batch."""
    return materialize(dealer_realm_map(spark, folder))
