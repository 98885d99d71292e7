"""Query entry points that train and apply the models on a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.features.dimensions import dealer_realm_map
from forecourt.models import churn, segments
from forecourt.models.late_payment import compute_late_payment_scores
from forecourt.models.outlook import forecast_billing_status
from forecourt.periods import DEFAULT_AS_OF, add_months
from forecourt.sources.tables import read_tables


def churn_risk_model(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the churn model: return scores as of three months earlier, with the actual outcomes."""
    return churn.compute_churn_scores(
        read_tables(spark, folder), add_months(as_of, -churn.HORIZON_MONTHS)
    )


def churn_risk_reasons(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each current dealer's churn score and top three risk indicators."""
    return churn.explain_churn_scores(read_tables(spark, folder), as_of)


def churn_score_calibration(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare predicted and actual churn over the last three months by score band."""
    return churn.compute_score_calibration(churn_risk_model(spark, folder, as_of))


def churn_revenue_at_risk(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the expected quarterly billing loss from churn for each manager and rep."""
    return churn.compute_revenue_at_risk(read_tables(spark, folder), as_of)


def late_payment_model(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the late payment probability of each invoice in the reporting year from prior years' data."""
    tables = read_tables(spark, folder)
    return compute_late_payment_scores(
        tables["billing_data"], dealer_realm_map(tables), date(as_of.year, 1, 1)
    )


def dealer_segments(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster current dealers into five segments by advertising, portal usage, traffic and billing."""
    return segments.segment_dealers(read_tables(spark, folder), as_of)


def billing_status_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast per-realm probabilities of an increase, decrease or no change over a dealer's next twelve invoices."""
    tables = read_tables(spark, folder)
    return forecast_billing_status(tables["billing_data"], dealer_realm_map(tables))
