"""Entry points that train and apply models on the weather observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climate, day_ahead, dewpoint, rain, temperature, unusual
from skyledger.scratch import new_scratch_path
from skyledger.sources import tables
from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Warehouse

FORECAST_CUTOFF = date(2024, 3, 1)
DEWPOINT_CUTOFF = "20240308"


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Train a six-hour-ahead temperature model on data before the cutoff; return later forecasts and actuals."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return temperature.backtest(
        history_df, cutoff, new_scratch_path(spark, "temperature-model")
    )


def predict_rain_next_hour(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Train a next-hour rain model on data before the cutoff; return later predicted probabilities and actuals."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return rain.backtest(history_df, cutoff, new_scratch_path(spark, "rain-model"))


def impute_dewpoint(
    spark: SparkSession, data_dir: str, train_before: str = DEWPOINT_CUTOFF
) -> DataFrame:
    """Train a dew point model on earlier batches; predict for rows with a missing value and for all later rows."""
    return dewpoint.impute(
        read_dataset(spark, data_dir, "processed_weather"), train_before
    )


def complete_missing_dewpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the dew point for rows quarantined only because it is missing, then write and return those rows."""
    warehouse = Warehouse.scratch(spark)
    imputed_df, unimputed_df = dewpoint.fill_missing_dewpoints(
        read_dataset(spark, data_dir, "processed_weather")
    )
    warehouse.table(tables.UNCOMPLETED).upsert(unimputed_df, ["batch_id"])
    warehouse.table(tables.COMPLETED).upsert(imputed_df, ["batch_id"])
    return warehouse.table(tables.COMPLETED).read()


def forecast_day_ahead_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per city and forecast its next 24 hourly temperatures with 90% prediction intervals."""
    return day_ahead.forecast_with_intervals(
        read_dataset(spark, data_dir, "weather_history")
    )


def day_ahead_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return the error and prediction interval coverage of day-ahead forecasts made at the cutoff, by lead time."""
    return day_ahead.backtest(read_dataset(spark, data_dir, "weather_history"), cutoff)


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each staged row, using a model trained on historical data."""
    model = unusual.train(read_dataset(spark, data_dir, "weather_history"))
    return unusual.score(read_dataset(spark, data_dir, "staged_weather"), model)


def clipped_city_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's normal temperature and spread, sigma clipping until no outliers remain."""
    return climate.sigma_clipped_normals(
        read_dataset(spark, data_dir, "weather_history")
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate types by their observed weather."""
    return climate.cluster_climates(read_dataset(spark, data_dir, "weather_history"))
