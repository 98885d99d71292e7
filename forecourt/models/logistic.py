"""Logistic regression, trained with MLlib and applied as a plain column expression."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point partial sums are merged in task completion order. Rounding keeps results reproducible.
_DIGITS = 8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, with weights and training-set means keyed by feature column."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = " + ".join(
            f"{weight!r}D * {name}" for name, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {terms})))")

    def contribution(self, feature_cols: Iterable[str]) -> Column:
        """Return the log-odds contribution of ``feature_cols`` relative to their training-set means."""
        return F.expr(
            " + ".join(
                f"{self.weights[name]!r}D * ({name} - {self.means[name]!r}D)"
                for name in feature_cols
            )
        )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on non-null feature columns and a boolean label.

    If either class is missing from the training data, fall back to a smoothed base rate with zero weights.
    """
    row_count, positive_count, *raw_means = train_df.agg(
        F.count("*"), F.count_if(label_col), *map(F.avg, feature_cols)
    ).first()
    means = {
        name: round(mean or 0.0, _DIGITS) for name, mean in zip(feature_cols, raw_means)
    }
    if positive_count in (0, row_count):
        return LogisticModel(
            math.log((positive_count + 1) / (row_count - positive_count + 1)),
            dict.fromkeys(feature_cols, 0.0),
            means,
        )
    vectors_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=l2_penalty, family="binomial").fit(vectors_df)
    weights = {
        name: round(float(weight), _DIGITS)
        for name, weight in zip(feature_cols, model.coefficients)
    }
    return LogisticModel(round(model.intercept, _DIGITS), weights, means)
