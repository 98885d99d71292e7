"""Running daily and sliding-window totals, stored in time-partitioned tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import total
from forecourt.operators.groups import sum_by_key
from forecourt.sources.upserts import UpsertTable
from forecourt.streaming.job import StreamingJob


class DailyHits(StreamingJob):
    """Count web hits per dealer and day, before and after deduplicating redelivered hits.

    Seen hit IDs are stored in their own table. Each partition spans ``days_per_partition`` days and a batch reads
    only those covering its hits, so its cost doesn't grow with history and arbitrarily late hits are still counted.
    """

    TABLE = "omniture_data"
    COLUMNS = ("id", "dealer_id", "hit_date")
    KEYS = ("dealer_id", "hit_day")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        realm_map: DataFrame,
        days_per_partition: int = 30,
    ):
        super().__init__(path)
        self._realm_map = realm_map
        partition = _period_index("hit_day", days_per_partition)
        keys_ddl = "dealer_id bigint, hit_day date"
        schema = f"{keys_ddl}, realm_id bigint, hits bigint, distinct_hits bigint"
        self._days = UpsertTable(
            spark, f"{self.path}/days", self.KEYS, schema, partition
        )
        self._seen = UpsertTable(
            spark,
            f"{self.path}/seen",
            [*self.KEYS, "id"],
            f"{keys_ddl}, id bigint",
            partition,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "dealer_id", "to_date(hit_date) AS hit_day", "id"
        ).dropna(subset=self.KEYS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update daily counts. Hits are deduplicated map-side, then shuffled by ID to avoid skew from large dealers."""
        new_hits = (
            batch_df.dropna()
            .distinct()
            .join(self._seen.lookup(batch_df, batch_id), batch_df.columns, "anti")
        )
        totals = sum_by_key(
            self.KEYS,
            batch_df.selectExpr(*self.KEYS, "1 AS hits"),
            self._seen.upsert(batch_id, new_hits).selectExpr(
                *self.KEYS, "1 AS distinct_hits"
            ),
            self._days.lookup(batch_df, batch_id).drop("realm_id").distinct(),
        )
        self._days.upsert(batch_id, totals.join(self._realm_map, "dealer_id", "left"))

    def read(self) -> DataFrame:
        return self._days.read()


class ActivityWindows(StreamingJob):
    """Aggregate each dealer's portal visits and time spent over 90-day windows that slide every 30 days."""

    TABLE = "dealer_activity"
    COLUMNS = ("dealer_id", "date", "total_visits", "total_time_spend")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = "dealer_id bigint, window_start date, window_end date, row_count bigint, visits bigint, time_spent bigint"
        keys = ["dealer_id", "window_start"]
        partition = _period_index("window_start", 90)
        self._windows = UpsertTable(
            spark, f"{self.path}/windows", keys, schema, partition
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate over ``timestamp_ntz`` windows so that their boundaries fall at midnight in any time zone."""
        window = F.window(F.col("date").cast("timestamp_ntz"), "90 days", "30 days")
        return (
            stream_df.dropna(subset=["dealer_id", "date"])
            .groupBy("dealer_id", window)
            .agg(
                F.count("*").alias("row_count"),
                total("total_visits").alias("visits"),
                total("total_time_spend").alias("time_spent"),
            )
            .withColumns(
                {
                    "window_start": F.to_date("window.start"),
                    "window_end": F.to_date("window.end"),
                }
            )
            .drop("window")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._windows.read()


def _period_index(date_column: str, period_days: int) -> Column:
    return F.floor(F.unix_date(date_column) / period_days)
