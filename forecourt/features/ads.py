"""Photo coverage features for dealers' recent ads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import is_recent
from forecourt.functions.labels import parameter_name
from forecourt.functions.numbers import ratio_or_zero
from forecourt.operators.groups import add_totals
from forecourt.operators.joins import join_lookup
from forecourt.operators.skew import HotKeys

_HAS_ENOUGH_PHOTOS = f"photo_count > {rules.FEW_PHOTOS}"

# SQL expressions for a recent ad's contribution to each dealer-level count.
PHOTO_COUNTS = {
    "recent_ads": "1",
    "recent_photos": "photo_count",
    "pictured_ads": "int(photo_count > 0)",
    "well_pictured_ads": f"int({_HAS_ENOUGH_PHOTOS})",
    "well_pictured_photos": f"IF({_HAS_ENOUGH_PHOTOS}, photo_count, 0)",
}


def compute_photo_counts(ads: DataFrame, as_of: date, weight: int = 1) -> DataFrame:
    """Return each recent ad's contribution to its dealer's counts under both photo rules.

    Covering both rules allows ads to be aggregated before the realm lookup.
    A ``weight`` of -1 retracts ads from the totals.
    """
    count_exprs = (
        f"{weight} * {expr} AS {name}" for name, expr in PHOTO_COUNTS.items()
    )
    return ads.filter(is_recent("create_date", as_of)).selectExpr(
        "dealer_id", *count_exprs
    )


def build_photo_metrics() -> dict[str, Column]:
    """Build realm-specific metric expressions over the per-dealer totals of ``compute_photo_counts``."""

    def select_by_realm(any_ad_col: str, enough_photos_col: str) -> Column:
        return F.expr(
            f"IF(realm_id = {rules.ANY_AD_REALM}, {any_ad_col}, {enough_photos_col})"
        )

    qualifying_ads = select_by_realm("recent_ads", "well_pictured_ads")
    photo_total = select_by_realm("recent_photos", "well_pictured_photos")
    return {
        "qualifying_ads": qualifying_ads,
        "photo_total": photo_total,
        "photo_mean": ratio_or_zero(photo_total, qualifying_ads),
        "pictured_share": ratio_or_zero(
            select_by_realm("pictured_ads", "well_pictured_ads"), "recent_ads"
        ),
    }


def has_photo_rule() -> Column:
    """Return whether the row's realm has a photo rule."""
    return F.col("realm_id").isin(*rules.AD_PARAMETERS)


def summarize_photos(ads: DataFrame, realm_map: DataFrame, as_of: date) -> DataFrame:
    """Return photo metrics for each dealer whose realm has a photo rule. Null photo counts are treated as 0."""
    totals = add_totals(
        realm_map.filter(has_photo_rule()),
        ["dealer_id"],
        compute_photo_counts(ads, as_of),
    )
    metrics = build_photo_metrics()
    return totals.withColumns(metrics).select(
        "dealer_id", "realm_id", "recent_ads", *metrics
    )


def ad_features(
    ads: DataFrame, realm_map: DataFrame, as_of: date, hot: HotKeys | None = None
) -> DataFrame:
    """Add the realm's label to every ad, and the dealer's mean photos per qualifying ad to those that qualify.

    Each realm has its own mean column, which is 0 on all other rows. Null numeric values are also filled with 0.
    ``hot`` optionally provides the precomputed hot dealer keys of ``ads``.
    """
    totals = add_totals(realm_map, ["dealer_id"], compute_photo_counts(ads, as_of))
    joined = join_lookup(
        ads.select("dealer_id", "ad_id", "photo_count", "create_date"),
        totals.select(
            "dealer_id",
            "realm_id",
            build_photo_metrics()["photo_mean"].alias("photo_mean"),
        ),
        "dealer_id",
        "left",
        lookup_like=realm_map,
        hot=hot,
    )
    realm = F.col("realm_id")
    qualifies = is_recent("create_date", as_of) & (
        (realm == rules.ANY_AD_REALM) | F.expr(_HAS_ENOUGH_PHOTOS)
    )
    mean_columns = [
        F.when(qualifies & (realm == realm_id), F.col("photo_mean"))
        .otherwise(0.0)
        .alias(name)
        for realm_id, name in rules.PHOTO_MEAN_COLUMNS.items()
    ]
    return joined.select(
        "dealer_id",
        "ad_id",
        "realm_id",
        "photo_count",
        "create_date",
        *mean_columns,
        parameter_name(rules.AD_PARAMETERS),
    ).fillna(0, ["dealer_id", "ad_id", "realm_id", "photo_count"])
