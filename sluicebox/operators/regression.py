"""Ordinary least squares regression computed with a single aggregation."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model and its root mean square error (RMSE) on the training data."""

    intercept: float
    slopes: Mapping[str, float]
    rms_error: float

    def predict(self) -> Column:
        terms = (col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features``, ignoring rows with missing values.

    Spark computes means and covariances, and only that small matrix is solved on the driver.
    Constant or collinear features are supported: predictions are unique even if the slopes are not.
    Returns an all-zero fit if there are no complete rows.
    """
    columns = [*features, target]
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    mean_exprs = [f"avg({name})" for name in columns]
    cov_exprs = [f"covar_pop({columns[i]}, {columns[j]})" for i, j in pairs]
    moments = df.dropna(subset=columns).selectExpr(*mean_exprs, *cov_exprs).first()
    if moments[0] is None:
        return LinearFit(0.0, dict.fromkeys(features, 0.0), 0.0)

    means = np.array(moments[: len(columns)], dtype=float)
    cov = np.zeros((len(columns),) * 2)
    for (i, j), covariance in zip(pairs, moments[len(columns) :], strict=True):
        cov[i, j] = cov[j, i] = covariance
    # Solving on correlations makes the rank cut-off independent of the features' units.
    stddev = np.sqrt(np.diag(cov)[:-1])
    stddev[stddev == 0] = 1.0
    correlations = cov[:-1, :-1] / np.outer(stddev, stddev)
    slopes = (
        np.linalg.lstsq(correlations, cov[:-1, -1] / stddev, rcond=1e-12)[0] / stddev
    )
    residual_variance = cov[-1, -1] - slopes @ cov[:-1, -1]
    return LinearFit(
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist(), strict=True)),
        rms_error=math.sqrt(max(residual_variance, 0.0)),
    )
