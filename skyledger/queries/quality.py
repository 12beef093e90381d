"""Entry points for data quality reports on raw documents, flattened rows and the final table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.conversion import cast_with_failures
from skyledger.reports import faults, landing, places, quality, staged
from skyledger.sources.datasets import read_dataset


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect JSON fields that are added, removed or change type between consecutive batches."""
    return landing.detect_schema_drift(read_dataset(spark, data_dir, "raw_files"))


def late_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per batch, the files that landed over an hour after it started and require it to be reprocessed."""
    return landing.find_late_documents(read_dataset(spark, data_dir, "raw_files"))


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each quality rule per batch, with and without duplicates."""
    return quality.count_rule_violations(
        read_dataset(spark, data_dir, "processed_weather")
    )


def dq_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag flattened rows with duplicate count, violated rules and destination: staging, quarantine, both or neither."""
    return quality.tag_rows(read_dataset(spark, data_dir, "processed_weather"))


def dq_respelled_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that the duplicate rule misses because they format the same numbers differently."""
    return quality.find_numeric_duplicates(
        read_dataset(spark, data_dir, "processed_weather")
    )


def cast_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast flattened rows to numeric and timestamp types, listing the fields that failed to cast in each row."""
    return cast_with_failures(read_dataset(spark, data_dir, "processed_weather"))


def dq_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in every batch to show which fields cause nulls and cast failures."""
    return quality.profile_fields(read_dataset(spark, data_dir, "processed_weather"))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparseable values, to help prioritise repairs."""
    return quality.find_frequent_invalid_values(
        read_dataset(spark, data_dir, "processed_weather")
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five quarantined rows per batch and rule for manual review."""
    return quality.sample_quarantined_rows(
        read_dataset(spark, data_dir, "processed_weather")
    )


def staged_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting whether each staged batch is new, identical or changed, and by how many rows."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return staged.preview_load(
        read_dataset(spark, data_dir, "staged_weather"), history_df
    )


def staged_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged temperature with the historical baseline for its city and hour of day."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return staged.compute_temperature_anomalies(
        read_dataset(spark, data_dir, "staged_weather"), history_df
    )


def staged_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each measure in each staged batch relative to historical data."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return staged.compute_distribution_drift(
        read_dataset(spark, data_dir, "staged_weather"), history_df
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ only in case, whitespace or accents, with a canonical spelling for each place."""
    return faults.find_spelling_variants(
        read_dataset(spark, data_dir, "weather_history")
    )


def stale_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the staleness of the provider's readings at fetch time, per city and day."""
    return faults.summarise_feed_staleness(
        read_dataset(spark, data_dir, "weather_history")
    )


def cross_batch_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings duplicated across batches, which the duplicate rule cannot detect."""
    return faults.repeats_across_batches(
        read_dataset(spark, data_dir, "weather_history")
    )


def plausibility_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded rows with valid types but physically impossible values."""
    return faults.find_impossible_rows(read_dataset(spark, data_dir, "weather_history"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-hour temperature spikes of more than six degrees relative to both adjacent hours."""
    return faults.find_temperature_spikes(
        read_dataset(spark, data_dir, "weather_history")
    )


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six hours or more in which a city reports the same temperature, a sign of a stuck sensor."""
    return faults.find_stuck_temperatures(
        read_dataset(spark, data_dir, "weather_history")
    )


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in each city's time series, as candidates for backfill."""
    return faults.find_series_gaps(read_dataset(spark, data_dir, "weather_history"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly temperatures more than eight degrees from the median of the five nearest places within 50 km."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return places.find_neighbour_outliers(
        history_df, read_dataset(spark, data_dir, "places")
    )
