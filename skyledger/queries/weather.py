"""Entry points for weather reports on the final table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import sketches, weather
from skyledger.sources import tables
from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Warehouse


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature range and mean, humidity, rain, peak gust and most frequent condition per city and day."""
    return weather.daily_summary(read_dataset(spark, data_dir, "weather_history"))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly temperature series per city, interpolating gaps of up to six hours."""
    return weather.interpolate_hourly_series(
        read_dataset(spark, data_dir, "weather_history")
    )


def rolling_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour temperature statistics and the three-hour pressure tendency per city and hour."""
    return weather.compute_rolling_24h_stats(
        read_dataset(spark, data_dir, "weather_history")
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily weather by region, with subtotals by country and a total per day."""
    history = read_dataset(spark, data_dir, "weather_history")
    return weather.rollup_daily_by_region(
        history, read_dataset(spark, data_dir, "places")
    )


def daily_extremes_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest, windiest and wettest cities for each day."""
    return weather.rank_daily_extremes(read_dataset(spark, data_dir, "weather_history"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of wind direction and speed for each city."""
    return weather.compute_wind_roses(read_dataset(spark, data_dir, "weather_history"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's periods of continuous rain, with their duration, total and peak rainfall."""
    return weather.find_wet_spells(read_dataset(spark, data_dir, "weather_history"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-to-hour transitions between sky conditions and their probabilities."""
    return weather.count_sky_transitions(
        read_dataset(spark, data_dir, "weather_history")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of every measure, as a basis for plausibility thresholds."""
    return sketches.estimate_measure_quantiles(
        read_dataset(spark, data_dir, "weather_history")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily cardinality sketches and use them to estimate distinct readings per day and overall."""
    sketch_table = Warehouse.scratch(spark).table(tables.READING_SKETCHES)
    sketch_table.overwrite(
        sketches.build_reading_sketches(
            read_dataset(spark, data_dir, "weather_history")
        )
    )
    return sketches.estimate_distinct_readings(sketch_table.read())
