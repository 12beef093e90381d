"""Reports on data quality issues in the final table that the per-batch rules cannot detect."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MICROS_PER_MINUTE,
    from_epoch_hour,
    hours_interval,
    micros_between,
    timestamp_literal,
)
from skyledger.functions.logic import any_of
from skyledger.functions.readable import read_time
from skyledger.operators.groups import (
    aggregate_high_cardinality,
    most_frequent,
    explode_labels,
    with_group_aggregates,
    deduplicate_rows,
)
from skyledger.operators.ordered import MEDIAN_POSITIONS, compute_order_statistics
from skyledger.operators.readings import (
    COMPARISON_DECIMALS,
    READING_KEY,
    aggregate_by_city_hour,
    city_hour_window,
    distinct_readings,
    aggregate_hourly_temperatures,
    value_at_hour_offset,
    build_plausibility_checks,
    filter_timestamped_rows,
    aggregate_consecutive_hours,
)
from skyledger.operators.rules import deduplicate_with_counts
from skyledger.schema import EARLIEST_TIME
from skyledger.scratch import materialize


def find_spelling_variants(history: DataFrame) -> DataFrame:
    """Return city names that differ only in case, whitespace or accents, with each group's most frequent spelling."""
    spellings = history.groupBy("city").agg(F.count("*").alias("row_count"))
    spellings = with_group_aggregates(
        materialize(spellings.withColumn("folded", _normalize_name(F.col("city")))),
        ["folded"],
        F.count("*").alias("spellings"),
        most_frequent(F.col("city"), F.col("row_count")).alias("preferred_city"),
    )
    return spellings.where(F.col("spellings") > 1).select(
        "city", "folded", "row_count", "preferred_city"
    )


def _normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and extra whitespace. Uses a UDF because Spark lacks Unicode decomposition."""

    def normalize(text: str) -> str:
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char)[0] != "M"
        )
        return re.sub(r"\s+", " ", "".join(base_chars).lower(), flags=re.ASCII).strip(
            " "
        )

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return normalize_udf(name)


def summarise_feed_staleness(
    history: DataFrame, stale_after_minutes: int = 60
) -> DataFrame:
    """Summarise the age of the provider's readings per city and fetch date, including the exact median."""
    group_keys = ["city", "fetch_date"]
    fetched_at = F.col("fetched_at")
    age = F.col("value")
    frequency = F.col("frequency")
    histogram = (
        filter_timestamped_rows(deduplicate_rows(history))
        .withColumn("fetched_at", read_time(F.col("local_time")))
        .where(fetched_at >= timestamp_literal(EARLIEST_TIME))
        .withColumn(
            "value",
            micros_between(F.col("observed_at"), fetched_at) / MICROS_PER_MINUTE,
        )
        .groupBy("city", fetched_at.cast("date").alias("fetch_date"), "value")
        .agg(F.count("*").alias("frequency"))
    )
    agg_exprs = (
        F.sum(frequency).alias("fetches"),
        F.sum(F.when(age > stale_after_minutes, frequency).otherwise(0)).alias("stale"),
        F.sum(F.when(age < 0, frequency).otherwise(0)).alias("ahead"),
        F.max(age).alias("max_age_minutes"),
    )
    age_stats = compute_order_statistics(
        histogram, group_keys, MEDIAN_POSITIONS, *agg_exprs
    )
    median = ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
        "median_age_minutes"
    )
    return age_stats.select(
        *group_keys, "fetches", "stale", "ahead", median, "max_age_minutes"
    )


def repeats_across_batches(history: DataFrame) -> DataFrame:
    """Return readings that are duplicated across batches."""
    return aggregate_high_cardinality(
        history,
        READING_KEY,
        # Wrap in a struct so that a null batch ID also counts as a distinct batch.
        F.count_distinct(F.struct("batch_id")).alias("batches"),
        F.count("*").alias("row_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    ).where(F.col("batches") > 1)


def find_impossible_rows(history: DataFrame) -> DataFrame:
    """Return one row per distinct input row and failed plausibility check. Only failing rows are shuffled."""
    checks = build_plausibility_checks()
    failing_rows = deduplicate_with_counts(history.where(any_of(checks.values())))
    return explode_labels(failing_rows, checks, "check_name").select(
        *history.columns, "check_name", "copies"
    )


def find_temperature_spikes(history: DataFrame, min_jump_c: float = 6) -> DataFrame:
    """Return hours whose temperature is more than `min_jump_c` above both adjacent hours, or below both."""
    hourly = aggregate_hourly_temperatures(distinct_readings(history)).withColumns(
        {
            "previous_c": value_at_hour_offset("temp_c", -1),
            "next_c": value_at_hour_offset("temp_c", 1),
        }
    )
    prev_diff, next_diff = (
        F.round(F.col("temp_c") - F.col(name), COMPARISON_DECIMALS)
        for name in ("previous_c", "next_c")
    )
    is_spike = ((prev_diff > min_jump_c) & (next_diff > min_jump_c)) | (
        (prev_diff < -min_jump_c) & (next_diff < -min_jump_c)
    )
    obs_hour = from_epoch_hour(F.col("hour")).alias("obs_hour")
    return hourly.where(is_spike).select(
        "city", obs_hour, "temp_c", "previous_c", "next_c"
    )


def find_stuck_temperatures(history: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return periods of at least `min_hours` consecutive hours in which a city reported a constant temperature."""
    hourly = aggregate_by_city_hour(
        filter_timestamped_rows(history),
        F.min("temperature_c").alias("temperature_c"),
        F.max("temperature_c").alias("highest_c"),
    )
    constant_hours = hourly.where(F.col("temperature_c") == F.col("highest_c"))
    periods = aggregate_consecutive_hours(
        constant_hours, ["city", "temperature_c"]
    ).where(F.col("hours") >= min_hours)
    return periods.select("city", "first_hour", "last_hour", "hours", "temperature_c")


def find_series_gaps(history: DataFrame, threshold_hours: int = 3) -> DataFrame:
    """Return gaps longer than `threshold_hours` between consecutive observations in each city's time series."""
    if threshold_hours < 1:
        raise ValueError(
            "Gaps are found between clock hours, so the limit must be at least one hour"
        )
    hourly = aggregate_by_city_hour(
        filter_timestamped_rows(history),
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
    )
    intervals = hourly.select(
        "city",
        F.col("last").alias("gap_start"),
        F.lead("first").over(city_hour_window()).alias("gap_end"),
        (F.lead("hour").over(city_hour_window()) - F.col("hour") - 1).alias(
            "missing_hours"
        ),
    )
    return intervals.where(
        F.col("gap_end") - F.col("gap_start") > hours_interval(threshold_hours)
    )
