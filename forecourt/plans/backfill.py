"""Backfill the dealer feature history by reporting date."""

from collections.abc import Sequence
from datetime import date

from forecourt.features.snapshots import build_feature_history
from forecourt.sources.tables import Tables
from forecourt.sources.versions import DatedTable


def backfill_features(
    tables: Tables, output_path: str, reporting_dates: Sequence[date]
) -> DatedTable:
    """Compute features for the given reporting dates in one pass and overwrite only those dates in the history."""
    history_df = build_feature_history(tables, reporting_dates)
    table = DatedTable(history_df.sparkSession, output_path, "as_of", history_df.schema)
    table.replace_dates(history_df)
    return table
