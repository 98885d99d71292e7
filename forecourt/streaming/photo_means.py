"""Incrementally update each dealer's photo indicator from a stream of new and corrected ads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.ads import (
    PHOTO_COUNTS,
    has_photo_rule,
    compute_photo_counts,
    build_photo_metrics,
)
from forecourt.operators.groups import sum_by_key
from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable
from forecourt.streaming.job import StreamingJob

# Structs are compared field by field, so this field order determines which ad version is newer.
_VERSION = "struct<created_at: timestamp_ntz, dealer_id: bigint, photo_count: bigint, create_date: date>"


class AdPhotoMeans(StreamingJob):
    """Maintain mean photos per qualifying ad for one reporting date, using only each ad's latest version.

    A newer version is added to its dealer's totals and the superseded version is subtracted from its own
    dealer's, so the cost of a correction is independent of dealer size. Totals are valid for only one
    reporting date, so each date has its own folder. They are maintained for every dealer under both photo
    rules, so results stay correct if a dealer is added, or changes realm, after its ads have arrived.
    """

    TABLE = "ads_data"
    COLUMNS = ("ad_id", "created_at", "dealer_id", "photo_count", "create_date")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        realm_map: DataFrame,
        as_of: date,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(f"{path.rstrip('/')}/as_of={as_of}")
        self._ruled_dealers = realm_map.filter(has_photo_rule())
        self._as_of = as_of
        self._ads = UpsertTable(
            spark,
            f"{self.path}/ads",
            ["ad_id"],
            f"ad_id bigint, version {_VERSION}, replaced {_VERSION}",
            num_buckets,
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in PHOTO_COUNTS)
        self._dealers = UpsertTable(
            spark,
            f"{self.path}/dealers",
            ["dealer_id"],
            f"dealer_id bigint, {counts_ddl}",
            num_buckets,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "ad_id",
            "struct(created_at, dealer_id, photo_count, create_date) AS version",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_ads = self._ads.lookup(batch_df, batch_id).selectExpr(
            "ad_id", "version AS replaced"
        )
        latest_ads = batch_df.groupBy("ad_id").agg(F.max("version").alias("version"))
        updates = latest_ads.join(existing_ads, "ad_id", "left").filter(
            "replaced IS NULL OR version > replaced"
        )
        upserted_ads = self._ads.upsert(batch_id, updates)

        additions = compute_photo_counts(upserted_ads.select("version.*"), self._as_of)
        deltas = additions.unionByName(
            compute_photo_counts(
                upserted_ads.select("replaced.*"), self._as_of, weight=-1
            )
        )
        self._dealers.upsert(
            batch_id,
            sum_by_key(["dealer_id"], deltas, self._dealers.lookup(deltas, batch_id)),
        )

    def read(self) -> DataFrame:
        means = (
            self._dealers.read()
            .join(self._ruled_dealers, "dealer_id")
            .withColumns(build_photo_metrics())
        )
        return means.filter("qualifying_ads > 0").select(
            "dealer_id", "realm_id", "qualifying_ads", "photo_mean"
        )
