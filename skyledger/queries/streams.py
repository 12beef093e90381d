"""Entry points that replay a dataset through a streaming job, with restarts, and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import documents, quality, runs, tables, weather
from skyledger.streaming.runner import replay


def stream_process_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON documents as they land, processing each file exactly once; return the flattened rows."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "raw_files"),
        partial(documents.flatten_files, warehouse),
    )
    return documents.read_flattened_rows(warehouse)


def stream_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality check as a stream; return each batch's violation counts per rule and its pass/fail result."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "processed_weather"),
        partial(quality.check_rows, warehouse),
    )
    return warehouse.table(tables.DQ_RESULTS).read().drop("epoch")


def stream_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API responses as a stream, deduplicating readings; return the stored readings."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "api_responses"),
        partial(documents.load_readings, warehouse),
    )
    return warehouse.table(tables.READINGS).read()


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain six-hour sliding window aggregates per region, including late-arriving rows; return all windows."""
    warehouse = Warehouse.scratch(spark)
    places_df = read_dataset(spark, data_dir, "places")
    replay(
        read_dataset(spark, data_dir, "weather_history"),
        partial(weather.track_regions, warehouse, places=places_df),
    )
    return weather.read_region_periods(warehouse)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return each city's latest conditions. Late-arriving rows never overwrite newer ones."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "weather_history"),
        partial(weather.track_conditions, warehouse),
    )
    return weather.read_current_conditions(warehouse)


def stream_gust_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strong gusts into one alert per city and episode as they arrive; return the alerts."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "weather_history"),
        partial(weather.track_gusts, warehouse),
    )
    return warehouse.table(tables.GUST_ALERTS).read()


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start to its load as audit rows arrive; return whether each was on time, late or unfinished."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, "run_audit"), partial(runs.track_runs, warehouse)
    )
    return runs.read_run_results(warehouse)
