"""Forecast the next 24 hourly temperatures with prediction intervals, using one small model per city.

Temperature is modeled as a daily cycle of two harmonics plus an AR(1) residual. The forecast decays the latest
residual forward, and the interval widens with lead time. A task holds one city's hourly means, so its memory use is
bounded by the time span rather than by the city's row count.

The models' own intervals tend to be too narrow. Each model therefore also forecasts its city's last day as a holdout,
and the errors pooled across all cities determine how much to widen the intervals (split conformal prediction).
"""

from datetime import date
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    day_start_epoch_hour,
    from_epoch_hour,
)
from skyledger.functions.naming import parse_batch_timestamp
from skyledger.functions.readable import read_time
from skyledger.models.temperature import build_hourly_series
from skyledger.scratch import materialize

# Priors for the residual standard deviation and AR(1) coefficient, and their weight in hours of observations.
_PRIOR_SD_C = 4.0
_PRIOR_PERSISTENCE = 0.9
_PRIOR_HOURS = 4
# Residuals beyond this many robust standard deviations are treated as sensor faults.
_OUTLIER_SIGMAS = 4.0
_MAD_TO_SD = 1.4826

# Clock skew tolerance: a timestamp further ahead of its fetch time than this is considered invalid.
_MAX_HOURS_AHEAD = 3

_LEAD_HOURS = np.arange(1, HOURS_PER_DAY + 1)
_FORECAST_SCHEMA = "city string, hour bigint, lead_hours bigint, forecast_c double, sd_c double, trial_miss_in_sd double"


def forecast_with_intervals(history_df: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Forecast the 24 hours after each city's last observation, with prediction intervals targeting `coverage`."""
    return _compute_prediction_intervals(
        build_hourly_series(_clamp_future_timestamps(history_df)), coverage
    )


def backtest(history_df: DataFrame, cutoff: date, coverage: float = 0.9) -> DataFrame:
    """Forecast from the hours before `cutoff` and evaluate against the actuals, grouped by lead time.

    `unchanged_error_c` is the mean absolute error of the naive baseline, which repeats the last observed temperature.
    """
    hourly_df = materialize(build_hourly_series(_clamp_future_timestamps(history_df)))
    train_df = hourly_df.where(F.col("hour") < day_start_epoch_hour(cutoff))
    actuals_df = hourly_df.select(
        "city", from_epoch_hour(F.col("hour")).alias("target_hour"), "temp_c"
    )
    actual = F.col("temp_c")
    return (
        _compute_prediction_intervals(train_df, coverage)
        .join(
            train_df.groupBy("city").agg(F.max_by("temp_c", "hour").alias("last_c")),
            "city",
        )
        .join(actuals_df, ["city", "target_hour"])
        .groupBy("lead_hours")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(actual - F.col("forecast_c"))).alias("mean_error_c"),
            F.avg(F.abs(actual - F.col("last_c"))).alias("unchanged_error_c"),
            F.avg(actual.between(F.col("lower_c"), F.col("upper_c")).cast("int")).alias(
                "share_in_band"
            ),
            F.avg(F.col("upper_c") - F.col("lower_c")).alias("mean_band_width_c"),
        )
    )


def _clamp_future_timestamps(history_df: DataFrame) -> DataFrame:
    """Clamp `last_updated` to the fetch time if it is too far ahead, so that it cannot shift the forecast origin."""
    fetched_at = F.greatest(
        read_time(F.col("local_time")), parse_batch_timestamp(F.col("batch_id"))
    )
    is_future = read_time(F.col("last_updated")) > fetched_at + F.make_dt_interval(
        hours=F.lit(_MAX_HOURS_AHEAD)
    )
    clamped = F.when(is_future, fetched_at.cast("string")).otherwise(
        F.col("last_updated")
    )
    return history_df.withColumn("last_updated", clamped)


def _compute_prediction_intervals(hourly_df: DataFrame, coverage: float) -> DataFrame:
    forecasts_df = materialize(
        hourly_df.groupBy("city").applyInArrow(_forecast_city, _FORECAST_SCHEMA)
    )
    conformal_quantile = forecasts_df.agg(
        F.percentile_approx("trial_miss_in_sd", coverage)
    ).scalar()
    margin = F.col("sd_c") * F.greatest(
        conformal_quantile, F.lit(NormalDist().inv_cdf((1 + coverage) / 2))
    )
    return forecasts_df.select(
        "city",
        from_epoch_hour(F.col("hour")).alias("target_hour"),
        "lead_hours",
        "forecast_c",
        (F.col("forecast_c") - margin).alias("lower_c"),
        (F.col("forecast_c") + margin).alias("upper_c"),
    )


def _forecast_city(series: pa.Table) -> pa.Table:
    series = series.sort_by("hour")
    hours = series["hour"].to_numpy()
    temps = series["temp_c"].to_numpy()
    target_hours = hours[-1] + _LEAD_HOURS
    forecasts, stddevs = _forecast(hours, temps, target_hours)
    return pa.table(
        {
            "city": pa.repeat(series["city"][0], len(target_hours)),
            "hour": target_hours,
            "lead_hours": _LEAD_HOURS,
            "forecast_c": forecasts,
            "sd_c": stddevs,
            "trial_miss_in_sd": pa.array(
                _backtest_errors(hours, temps), from_pandas=True
            ),
        }
    )


def _backtest_errors(hours: np.ndarray, temps: np.ndarray) -> np.ndarray:
    """Return the absolute holdout errors for the last 24 hours in standard deviations, with NaN where unavailable."""
    errors = np.full(HOURS_PER_DAY, np.nan)
    holdout_start = hours[-1] - HOURS_PER_DAY + 1
    train_mask = hours < holdout_start
    if train_mask.any():
        forecasts, stddevs = _forecast(
            hours[train_mask], temps[train_mask], hours[~train_mask]
        )
        errors[hours[~train_mask] - holdout_start] = (
            np.abs(temps[~train_mask] - forecasts) / stddevs
        )
    return errors


def _forecast(
    hours: np.ndarray, temps: np.ndarray, target_hours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast temperature and its standard deviation for each future hour in `target_hours`."""
    abs_residuals = np.abs(temps - _harmonics(hours) @ _fit_daily_cycle(hours, temps))
    inlier_mask = abs_residuals <= _OUTLIER_SIGMAS * _MAD_TO_SD * np.median(
        abs_residuals
    )
    hours = hours[inlier_mask]
    temps = temps[inlier_mask]
    coefficients = _fit_daily_cycle(hours, temps)
    residuals = temps - _harmonics(hours) @ coefficients

    variance = (residuals @ residuals + _PRIOR_HOURS * _PRIOR_SD_C**2) / (
        len(hours) + _PRIOR_HOURS
    )
    decay = _estimate_persistence(hours, residuals) ** (target_hours - hours[-1])
    return _harmonics(target_hours) @ coefficients + residuals[-1] * decay, np.sqrt(
        variance * (1 - decay**2)
    )


def _harmonics(hours: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * hours / HOURS_PER_DAY
    return np.column_stack(
        [
            np.ones(len(hours)),
            np.sin(angle),
            np.cos(angle),
            np.sin(2 * angle),
            np.cos(2 * angle),
        ]
    )


def _fit_daily_cycle(hours: np.ndarray, temps: np.ndarray) -> np.ndarray:
    """Fit by least squares with a ridge penalty on the harmonics, so that even one hour gives a unique solution."""
    design = _harmonics(hours)
    return np.linalg.solve(
        design.T @ design + np.diag([0.0, 1, 1, 1, 1]), design.T @ temps
    )


def _estimate_persistence(hours: np.ndarray, residuals: np.ndarray) -> float:
    """Estimate the AR(1) coefficient: the fraction of a residual that remains after one hour."""
    is_consecutive = np.diff(hours) == 1
    lagged = residuals[:-1][is_consecutive]
    current = residuals[1:][is_consecutive]
    ar_coefficient = (lagged @ current + _PRIOR_HOURS * _PRIOR_PERSISTENCE) / (
        lagged @ lagged + _PRIOR_HOURS
    )
    return float(np.clip(ar_coefficient, 0.0, 0.99))
