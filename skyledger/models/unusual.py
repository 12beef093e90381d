"""Multivariate anomaly detection for readings that pass the validation rules but have inconsistent measures.

Each measure is transformed so that it relates roughly linearly to the others. The model is the mean and
covariance of these features over the history, and the score is a reading's Mahalanobis distance from that mean.
The history also contains anomalies, so the model is refitted without the outliers found by the first fit.
"""

from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of, prevent_inlining
from skyledger.operators.readings import build_plausibility_checks
from skyledger.schema import MEASURE_FIELDS
from skyledger.scratch import materialize

# One feature per measure, plus the city's mean temperature for context.
_FEATURES = tuple(f"_{name}" for name in (*MEASURE_FIELDS, "usual_c"))

# Added to the covariance diagonal so that a constant measure still gives finite scores.
_VARIANCE_FLOOR = 1e-4
# With normally distributed features, one reading in 10,000 would exceed this score.
_REFIT_SCORE_THRESHOLD = 6
# Magnus formula coefficients for saturation vapor pressure (Alduchov and Eskridge, 1996).
_MAGNUS_FACTOR, _MAGNUS_OFFSET_C = 17.625, 243.04


@dataclass(frozen=True)
class ReadingAnomalyModel:
    """The fitted feature means (`centre`) and `covariance`, with each city's mean temperature (`usual_c`) in `cities`."""

    cities: DataFrame
    centre: np.ndarray
    covariance: np.ndarray
    threshold: float = float("inf")


def train(history_df: DataFrame, alarm_rate: float = 0.01) -> ReadingAnomalyModel:
    """Fit the model on the rows that pass the plausibility checks.

    The threshold is the `1 - alarm_rate` quantile of their scores. `alarm_rate` must exceed the history's own anomaly
    rate, or the threshold would fall among the anomalous scores and similar anomalies would go undetected.
    """
    valid_df = history_df.filter(~any_of(build_plausibility_checks().values()))
    cities_df = materialize(
        valid_df.groupBy("city").agg(F.avg("temperature_c").alias("usual_c"))
    )
    if cities_df.isEmpty():
        raise ValueError("The history has no possible reading to learn from")
    features_df = _with_features(valid_df, cities_df)
    inliers_df = _with_score(features_df, _fit(features_df, cities_df)).filter(
        F.col("score") < _REFIT_SCORE_THRESHOLD
    )
    model = _fit(inliers_df, cities_df)
    (threshold,) = _with_score(features_df, model).approxQuantile(
        "score", [1 - alarm_rate], alarm_rate / 10
    )
    return replace(model, threshold=threshold)


def score(df: DataFrame, model: ReadingAnomalyModel) -> DataFrame:
    """Add `score`, the `is_unusual` flag and `suspect_measure`, the measure with the largest standardized residual."""
    scales = np.sqrt(np.linalg.inv(model.covariance).diagonal()).tolist()
    residuals = (
        F.struct(
            (F.abs(f"_{measure}_misfit") / scale).alias("error"),
            F.lit(measure).alias("measure"),
        )
        for measure, scale in zip(MEASURE_FIELDS, scales)
    )
    return (
        _with_score(_with_features(df, model.cities), model)
        .select(
            *df.columns,
            "score",
            F.greatest(*residuals)["measure"].alias("suspect_measure"),
        )
        .withColumn("is_unusual", F.col("score") > model.threshold)
    )


def _with_score(features_df: DataFrame, model: ReadingAnomalyModel) -> DataFrame:
    """Add the Mahalanobis `score` and, up to a scale factor, each feature's residual when regressed on the others."""
    # Impute missing measures with the mean.
    centered = {
        f"{name}_centred": F.zeroifnull(F.col(name) - mean)
        for name, mean in zip(_FEATURES, model.centre.tolist())
    }
    residuals = {
        f"{name}_misfit": F.expr(
            " + ".join(
                f"{column} * {weight:.17e}" for column, weight in zip(centered, weights)
            )
        )
        for name, weights in zip(_FEATURES, np.linalg.inv(model.covariance))
    }
    distance = F.sqrt(
        F.abs(
            sum(
                F.col(feature) * F.col(residual)
                for feature, residual in zip(centered, residuals)
            )
        )
    )
    return (
        features_df.withColumns(centered)
        .withColumns(residuals)
        .withColumn("score", prevent_inlining(distance))
    )


def _with_features(df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add the transformed features.

    Temperatures are converted to log vapor pressure, on which scale dew point and humidity relate exactly linearly.
    """

    def signed_sqrt(value: Column) -> Column:
        return F.signum(value) * F.sqrt(F.abs(value))

    def log_vapor_pressure(celsius: Column) -> Column:
        return F.try_divide(_MAGNUS_FACTOR * celsius, _MAGNUS_OFFSET_C + celsius)

    transforms = dict.fromkeys(("wind_kph", "gust_kph", "precip_mm"), signed_sqrt) | {
        "pressure_mb": lambda value: value - 1000,
        "humidity": lambda value: F.log(F.greatest(value, F.lit(1)) / 100),
    }
    # For unseen cities, `usual_c` falls back to the reading's own temperature, so any temperature counts as typical.
    values = {name: F.col(name) for name in MEASURE_FIELDS} | {
        "usual_c": F.coalesce("usual_c", "temperature_c")
    }
    features = (
        transforms.get(name, log_vapor_pressure)(value)
        for name, value in values.items()
    )
    return df.join(cities_df, "city", "left").withColumns(
        dict(zip(_FEATURES, features))
    )


def _fit(features_df: DataFrame, cities_df: DataFrame) -> ReadingAnomalyModel:
    """Estimate the feature means and covariance matrix in a single pass."""
    dim = len(_FEATURES)
    pairs = list(combinations_with_replacement(range(dim), 2))
    terms = ["1", *_FEATURES, *(f"{_FEATURES[i]} * {_FEATURES[j]}" for i, j in pairs)]
    count, *sums = features_df.selectExpr(*(f"sum({term})" for term in terms)).first()
    moments = np.array(sums) / count
    mean = moments[:dim]
    second_moments = np.zeros((dim, dim))
    for (i, j), moment in zip(pairs, moments[dim:]):
        second_moments[i, j] = second_moments[j, i] = moment
    return ReadingAnomalyModel(
        cities_df,
        mean,
        second_moments - np.outer(mean, mean) + _VARIANCE_FLOOR * np.eye(dim),
    )
