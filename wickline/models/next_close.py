"""Forecast the next hourly close with one least-squares model per pair.

A linear fit depends on the data only through means and covariances. Spark aggregates these in one
pass, so no single task needs all of a pair's examples, only its 7-by-7 covariance matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, pandas_udf

from wickline.cluster import pickle_module_by_value
from wickline.functions.numbers import safe_divide
from wickline.models.examples import FEATURE_COLUMNS
from wickline.operators.crowding import salted_join
from wickline.schema import CLOSE, PAIR

pickle_module_by_value(__name__)

MIN_EXAMPLES = 30

# Features are normalized by price, so a standard deviation below this is only rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-14
# Correlation eigenvalues below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-13


def fit(train_df: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Fit each pair's ``intercept`` and ``slopes`` to predict the ratio of next close to close.

    If the least-squares solution is not unique, the slopes with the minimum L2 norm are used.
    """
    variables = [*FEATURE_COLUMNS, "_target"]
    covariances = [
        covar_pop(variables[row], variables[column])
        for row, column in zip(*np.triu_indices(len(variables)))
    ]

    @pandas_udf("array<double>")
    def solve_slopes(triangles: pd.Series) -> pd.Series:
        return triangles.map(_solve_min_norm_coefficients)

    mean_effect = sum(
        col("slopes")[i] * col(name) for i, name in enumerate(FEATURE_COLUMNS)
    )
    return (
        train_df.withColumn("_target", safe_divide("next_close", CLOSE))
        .groupBy(PAIR)
        .agg(
            count("*").alias("examples"),
            array(*covariances).alias("_covariances"),
            *[avg(name).alias(name) for name in variables],
        )
        .where(col("examples") >= min_examples)
        .withColumn("slopes", solve_slopes("_covariances"))
        .select(
            PAIR,
            "examples",
            (col("_target") - mean_effect).alias("intercept"),
            "slopes",
        )
    )


def predict(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``predicted_close``, which is null for a pair without a model."""
    terms = (col("slopes")[i] * col(name) for i, name in enumerate(FEATURE_COLUMNS))
    prediction = col(CLOSE) * sum(terms, col("intercept"))
    return salted_join(df, models, [PAIR], "left").select(
        *df.columns, prediction.alias("predicted_close")
    )


def _solve_min_norm_coefficients(triangle: np.ndarray) -> np.ndarray:
    """Solve the normal equations from the covariance matrix's upper triangle, with the target last.

    Feature scales differ by many orders of magnitude, so rank is determined after standardization.
    """
    n_features = len(FEATURE_COLUMNS)
    covariance = np.zeros((n_features + 1, n_features + 1))
    covariance[np.triu_indices(n_features + 1)] = triangle
    stddev = np.sqrt(np.maximum(np.diag(covariance)[:n_features], 0))
    nonconstant = np.flatnonzero(stddev > _CONSTANT_FEATURE_TOLERANCE)
    slopes = np.zeros(n_features)
    if nonconstant.size == 0:
        return slopes

    scale = stddev[nonconstant]
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation, UPLO="U")
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
    eigenvectors = eigenvectors / scale[:, None]
    basis = eigenvectors[:, is_nonzero]
    null_space = eigenvectors[:, ~is_nonzero]
    solution = basis @ (
        basis.T @ covariance[nonconstant, n_features] / eigenvalues[is_nonzero]
    )
    slopes[nonconstant] = (
        solution - null_space @ np.linalg.lstsq(null_space, solution)[0]
    )
    return slopes
