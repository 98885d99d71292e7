"""Incrementally sessionize web hits by dealer and visitor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable
from forecourt.streaming.job import StreamingJob

GAP_MINUTES = 30
_VISITOR = ["dealer_id", "visitor_id"]


class VisitorSessions(StreamingJob):
    """Group hits by dealer and visitor into sessions that end after more than 30 minutes of inactivity.

    Spark's session windows either close at the watermark or emit every session in every batch. This job uses the
    stored sessions as state instead: a late hit extends one or merges two, and only that visitor's rows are rewritten.
    """

    TABLE = "omniture_data"
    COLUMNS = (*_VISITOR, "hit_date")

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(path)
        schema = "dealer_id bigint, visitor_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint"
        self._sessions = UpsertTable(
            spark, f"{self.path}/sessions", _VISITOR, schema, num_buckets
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.COLUMNS).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions = build_partial_sessions(batch_df).unionByName(
            self._sessions.lookup(batch_df, batch_id)
        )
        self._sessions.upsert(batch_id, merge_sessions(sessions))

    def read(self) -> DataFrame:
        return self._sessions.read()


def build_partial_sessions(hits: DataFrame) -> DataFrame:
    """Pre-aggregate hits per visitor and 30-minute window, since such hits always belong to the same session.

    This runs before the shuffle and limits even a crawler to 48 rows per day.
    """
    return (
        hits.groupBy(*_VISITOR, F.window("hit_date", f"{GAP_MINUTES} minutes"))
        .agg(
            F.min("hit_date").alias("session_start"),
            F.max("hit_date").alias("session_end"),
            F.count("*").alias("hits"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each visitor's partial and stored sessions that overlap or fall within the inactivity gap."""
    visitor_window = Window.partitionBy(*_VISITOR).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.expr(
        f"INTERVAL {GAP_MINUTES} MINUTES"
    )
    return (
        sessions.withColumn("starts_anew", is_new_session)
        .withColumn("session_no", F.count_if("starts_anew").over(visitor_window))
        .groupBy(*_VISITOR, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").alias("hits"),
        )
        .drop("session_no")
    )
