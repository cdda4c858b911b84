"""Ordinary least squares for a small number of features, fitted with a single aggregation over the training rows."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DOUBLE, LONG, TEXT, record

_WEIGHTS_SCHEMA = record(term=TEXT, weight=DOUBLE, n_training_rows=LONG)

# Features are treated as collinear if their correlation matrix has a relative singular value below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If the fit is rank-deficient, `is_unique` is false and the minimum-norm solution is used."""

    intercept: float
    weights: dict[str, float]
    n_rows: int
    is_unique: bool

    def predict(self) -> Column:
        """Return the prediction expression for a DataFrame that has the feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        terms = {"intercept": self.intercept, **self.weights}
        return create_literal_df(
            spark,
            [(term, weight, self.n_rows) for term, weight in terms.items()],
            _WEIGHTS_SCHEMA,
        )


def fit_least_squares(df: DataFrame, features: list[str], target: str) -> LinearModel:
    """Fit OLS on rows that must not contain nulls. Online covariances give a constant feature exactly zero variance."""
    columns, k = [*features, target], len(features)
    index_pairs = list(combinations_with_replacement(range(k + 1), 2))[:-1]
    covariances = F.array(
        *(F.covar_pop(columns[i], columns[j]) for i, j in index_pairs)
    )
    n_rows, means, moments = df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), covariances
    ).first()
    if n_rows == 0:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), 0, False)
    covariance = np.zeros((k + 1, k + 1))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    stddevs = np.sqrt(covariance.diagonal()[:k])
    stddevs[stddevs == 0] = 1
    correlation = covariance[:k, :k] / np.outer(stddevs, stddevs)
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:k, k] / stddevs, rcond=_COLLINEARITY_TOLERANCE
    )
    weights = scaled_weights / stddevs
    intercept = means[k] - weights @ means[:k]
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist())), n_rows, bool(rank == k)
    )
