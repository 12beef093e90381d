"""Forecast each city's temperature `LEAD_HOURS` ahead.

The forecast is the current temperature, plus the change in the city's daily cycle over the lead time, plus mean
reversion toward its recent and long-run levels. A single regression across all cities fits the three weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    day_start_epoch_hour,
    hour_of_day,
    from_epoch_hour,
)
from skyledger.models.linear import LinearModel
from skyledger.operators.readings import (
    city_hour_window,
    distinct_readings,
    has_plausible_temperature,
    aggregate_hourly_temperatures,
    value_at_hour_offset,
)
from skyledger.scratch import materialize

LEAD_HOURS = 6
FEATURES = ("swing", "recent_pull", "long_run_pull")

# Each city's daily cycle is shrunk toward the common cycle, which is weighted as this many days of observations.
_PRIOR_DAYS = 2
_CITY_PROFILES_SCHEMA = "city string, mean_c double, own_cycle map<bigint, double>"
_COMMON_PROFILE_SCHEMA = "common_cycle map<bigint, double>"


def build_hourly_series(history_df: DataFrame) -> DataFrame:
    """Build the hourly time series (`city`, `hour`, `temp_c`) used for training and forecasting."""
    return aggregate_hourly_temperatures(
        distinct_readings(history_df.filter(has_plausible_temperature()))
    ).drop("readings")


def train(hourly_df: DataFrame, model_dir: str) -> None:
    """Fit the daily cycles and regression weights, and save them to a new directory."""
    _write_profiles(hourly_df, model_dir)
    train_df = _with_features(hourly_df, model_dir).dropna(subset="actual_c")
    model = LinearModel.least_squares(
        train_df, FEATURES, F.col("actual_c") - F.col("temp_c")
    )
    model.save(hourly_df.sparkSession, f"{model_dir}/weights")


def forecast(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Forecast `LEAD_HOURS` ahead of each city hour using the saved model, including `actual_c` where known."""
    model = LinearModel.load(hourly_df.sparkSession, f"{model_dir}/weights")
    return _with_features(hourly_df, model_dir).select(
        "city",
        from_epoch_hour(F.col("hour") + LEAD_HOURS).alias("target_hour"),
        "actual_c",
        F.col("temp_c").alias("earlier_c"),
        (F.col("temp_c") + model.score()).alias("forecast_c"),
    )


def backtest(history_df: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on earlier data and forecast the observed hours from `cutoff` onward.

    Training data ends at the origin of the first forecast to prevent data leakage.
    """
    hourly_df = materialize(build_hourly_series(history_df))
    train(
        hourly_df.filter(F.col("hour") <= day_start_epoch_hour(cutoff) - LEAD_HOURS),
        model_dir,
    )
    return (
        forecast(hourly_df, model_dir)
        .filter(F.col("target_hour").cast("date") >= cutoff)
        .dropna(subset="actual_c")
    )


def _write_profiles(hourly_df: DataFrame, model_dir: str) -> None:
    """Write the common and per-city daily temperature profiles.

    The common profile holds the offset from the city mean by hour of day, averaged across all cities. Each city
    profile holds the city's mean and its hourly deviations from the common profile.
    """
    slot = F.col("slot")
    days = F.col("days")
    offset = F.col("offset_c")
    city_window = Window.partitionBy("city")
    offsets_df = (
        hourly_df.groupBy("city", hour_of_day(F.col("hour")).alias("slot"))
        .agg(F.count("*").alias("days"), F.sum("temp_c").alias("temp_sum"))
        .withColumn(
            "mean_c",
            F.sum("temp_sum").over(city_window) / F.sum(days).over(city_window),
        )
        .withColumn("offset_c", F.col("temp_sum") / days - F.col("mean_c"))
    )

    def collect_by_hour(value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(slot, value)))

    common_df = offsets_df.groupBy(slot).agg(
        (F.sum(offset * days) / F.sum(days)).alias("offset_c")
    )
    common_df.agg(collect_by_hour(offset).alias("common_cycle")).write.parquet(
        f"{model_dir}/common_profile"
    )
    city_deviation = (
        (offset - _read_common_profile(hourly_df, model_dir)[slot])
        * days
        / (days + _PRIOR_DAYS)
    )
    city_groups = offsets_df.withColumn("excess_c", city_deviation).groupBy(
        "city", "mean_c"
    )
    city_groups.agg(
        collect_by_hour(F.col("excess_c")).alias("own_cycle")
    ).write.parquet(f"{model_dir}/city_profiles")


def _read_common_profile(hourly_df: DataFrame, model_dir: str) -> Column:
    return (
        hourly_df.sparkSession.read.schema(_COMMON_PROFILE_SCHEMA)
        .parquet(f"{model_dir}/common_profile")
        .scalar()
    )


def _with_features(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the backward-looking features and the `actual_c` label. Unseen cities fall back to the common cycle."""
    profiles_df = hourly_df.sparkSession.read.schema(_CITY_PROFILES_SCHEMA).parquet(
        f"{model_dir}/city_profiles"
    )
    origin, level = F.col("hour"), F.col("level_c")

    def cycle(hour: Column) -> Column:
        slot = hour_of_day(hour)
        return F.zeroifnull(F.col("common_cycle")[slot]) + F.zeroifnull(
            F.col("own_cycle")[slot]
        )

    return (
        hourly_df.join(profiles_df, "city", "left")
        .withColumn("common_cycle", _read_common_profile(hourly_df, model_dir))
        .withColumns(
            {
                "level_c": F.col("temp_c") - cycle(origin),
                "swing": cycle(origin + LEAD_HOURS) - cycle(origin),
            }
        )
        .select(
            *hourly_df.columns,
            "swing",
            (
                F.avg(level).over(city_hour_window().rangeBetween(1 - HOURS_PER_DAY, 0))
                - level
            ).alias("recent_pull"),
            F.zeroifnull(F.col("mean_c") - level).alias("long_run_pull"),
            value_at_hour_offset("temp_c", LEAD_HOURS).alias("actual_c"),
        )
    )
