"""Build and write the nine dealer output tables for one reporting date."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features import activity, ads, billing, dimensions, payments, web
from forecourt.operators.columns import require_columns, select_existing, union_by_name
from forecourt.operators.joins import fits_broadcast
from forecourt.operators.skew import sample_hot_keys
from forecourt.schemas import DECLARED_TABLES
from forecourt.session import materialize, run_concurrently, new_scratch_path
from forecourt.sources.parts import PartFolder
from forecourt.sources.tables import Tables
from forecourt.sources.versions import VersionedTable

log = logging.getLogger(__name__)

OUTPUT_TABLES = (
    "dealer_dimension",
    "dealer_realm_map",
    "co_op_calendar",
    "ad_features",
    "activity_features",
    "billing_features",
    "billing_parameters",
    "payment_features",
    "web_hits_60_90",
)

# Input columns required to compute the outputs. Extra columns pass through where an output keeps them.
REQUIRED_COLUMNS = {
    "dealer_master": ["dealer_id", "realm_name", "category_name"],
    "omniture_data": ["dealer_id", "hit_date"],
    "co_op_data": ["co_op_date"],
    "realm_type": DECLARED_TABLES["realm_type"],
    "category": DECLARED_TABLES["category"],
    "ads_data": DECLARED_TABLES["ads_data"],
    "dealer_activity": DECLARED_TABLES["dealer_activity"],
    "billing_data": DECLARED_TABLES["billing_data"],
}


class Publication:
    """The output tables for one reporting date, each stored under ``<output>/<table>/as_of=<date>``."""

    def __init__(self, spark: SparkSession, output: str, as_of: date):
        self._spark = spark
        self._tables = {
            name: VersionedTable(spark, f"{output.rstrip('/')}/{name}/as_of={as_of}")
            for name in OUTPUT_TABLES
        }

    def write(self, name: str, df: DataFrame) -> None:
        """Atomically replace an output table. Readers see the previous version until the write completes."""
        self._tables[name].replace(df)
        log.info("published %s", name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of an output table."""
        return self._tables[name].read()

    def folders(self, name: str) -> list[str]:
        """Return the folders containing an output table's current files."""
        return self._tables[name].current()

    def summary(self) -> DataFrame:
        """Return the row count and distinct dealer count of each output table, including empty ones."""
        output_dfs = [
            select_existing(self.read(name), ["dealer_id"]).selectExpr(
                "*", f"{table_id} AS id", "1 AS stored"
            )
            for table_id, name in enumerate(OUTPUT_TABLES)
        ]
        table_ids_df = self._spark.range(0, len(OUTPUT_TABLES), numPartitions=1)
        return (
            union_by_name([*output_dfs, table_ids_df])
            .groupBy("id")
            .agg(
                F.count("stored").alias("row_count"),
                F.count_distinct("dealer_id").alias("dealer_count"),
            )
            .select(
                F.get(F.lit(list(OUTPUT_TABLES)), "id").alias("output_table"),
                "row_count",
                "dealer_count",
            )
        )


def publish_features(tables: Tables, output: str, as_of: date) -> Publication:
    """Write all output tables for ``as_of``, overwriting only that date's partitions.

    Inputs are validated before any write. The realm map is written first and read back, so the other
    outputs share one copy of known size; they are then written concurrently. The two billing tables
    share one sort of the invoices, and the payment table reuses their join to the realm map.

    If the dealer lookup is too large to broadcast, each join needs its hot keys, found in one scan of its fact table.
    In that case the 60-90 day band of web hits is staged first, so their full history is scanned only once.
    """
    spark = tables["dealer_master"].sparkSession
    run_concurrently(
        spark,
        lambda name: require_columns(tables[name], name, REQUIRED_COLUMNS[name]),
        REQUIRED_COLUMNS,
    )
    publication = Publication(spark, output, as_of)
    publication.write("dealer_realm_map", dimensions.dealer_realm_map(tables))
    realm_map_df = publication.read("dealer_realm_map")
    invoices_df = tables["billing_data"]
    # The web dealer lookup is the smallest, so if it can't be broadcast, none can.
    needs_shuffle = not fits_broadcast(web.get_web_dealers(realm_map_df))
    scratch = PartFolder(spark, new_scratch_path(spark, "publication"))

    def build_features(
        feature_fn: Callable[..., DataFrame], fact_df: DataFrame
    ) -> DataFrame:
        return feature_fn(
            fact_df,
            realm_map_df,
            as_of,
            sample_hot_keys(fact_df, "dealer_id") if needs_shuffle else None,
        )

    def build_web_outputs() -> Tables:
        hits_df = tables["omniture_data"]
        if needs_shuffle:
            hits_df = scratch.read(
                [scratch.write("band", web.filter_hits_in_band(hits_df, as_of))]
            )
        return {"web_hits_60_90": build_features(web.web_hits_60_90, hits_df)}

    def build_billing_outputs() -> Tables:
        changes_df = materialize(
            billing.compute_changes_with_realm(invoices_df, realm_map_df)
        )
        return {
            "billing_features": billing.format_billing_features(changes_df, as_of),
            "billing_parameters": billing.format_billing_parameters(changes_df),
            "payment_features": payments.compute_payment_features_from_joined(
                changes_df
            ),
        }

    def write_outputs(builder: Callable[[], Tables]) -> None:
        run_concurrently(
            spark,
            lambda name_and_df: publication.write(*name_and_df),
            builder().items(),
        )

    builders = [
        build_billing_outputs,
        lambda: {"ad_features": build_features(ads.ad_features, tables["ads_data"])},
        lambda: {
            "activity_features": build_features(
                activity.activity_features, tables["dealer_activity"]
            )
        },
        build_web_outputs,
        lambda: {"dealer_dimension": dimensions.dealer_dimension(tables)},
        lambda: {"co_op_calendar": dimensions.co_op_calendar(tables["co_op_data"])},
    ]
    run_concurrently(spark, write_outputs, builders)
    for path in scratch.finished().values():
        scratch.discard_own(path)
    return publication
