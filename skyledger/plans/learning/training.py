"""Shared helpers for supervised models: the train/test cutoff and linear model fitting."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, exp, expr, lit

TRAIN_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)
"""Default train/test cutoff for jobs that read from a data directory."""

# Minimal regularisation to keep the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    samples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit least squares in one pass and return the prediction as an expression of the feature columns.

    An empty training set yields a prediction of 0, so choose a label for which 0 is a safe default.
    """
    train_df = _build_training_data(samples, features, label)
    if train_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    samples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability as an expression of the feature columns.

    With fewer than two classes there is nothing to fit, so the result is the Laplace-smoothed positive rate.
    """
    train_df = _build_training_data(samples, features, label)
    num_samples, num_positives = train_df.agg(
        count("*"), expr("count_if(label = 1)")
    ).first()
    if num_positives in (0, num_samples):
        return lit((num_positives + 1) / (num_samples + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _build_training_data(
    samples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return samples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        f"{float(weight)}D * {feature}" for feature, weight in zip(features, weights)
    ]
    return expr(" + ".join([f"{intercept}D", *terms]))
