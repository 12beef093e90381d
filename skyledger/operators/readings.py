"""Operators for readings: deduplicated rows of the final table that have a valid timestamp.

Any number of locations may report under the same city name, so the row count per city is unbounded. Operations that
need a city's ordered time series first aggregate it by hour, which limits a window to 8,784 rows per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import to_epoch_hour, from_epoch_hour, timestamp_literal
from skyledger.functions.readable import read_time
from skyledger.operators.groups import deduplicate_rows
from skyledger.schema import EARLIEST_TIME, WEATHER_FIELDS

# Deduplication key: rows that match on these columns are the same reading, regardless of fetch time or batch.
READING_KEY = ("city", "last_updated", *WEATHER_FIELDS)

# Physically plausible value ranges (inclusive).
TEMPERATURE_RANGE_C = (-90, 60)
HUMIDITY_RANGE = (0, 100)
PRESSURE_RANGE_MB = (850, 1100)

# Round differences to this many decimals before threshold checks, so summation order cannot change the result.
COMPARISON_DECIMALS = 6

UNKNOWN_REGION = "(unknown)"


def has_valid_time() -> Column:
    """Return whether the observation timestamp is parseable and not a pre-1900 placeholder. Never null."""
    return (
        read_time(F.col("last_updated")) >= timestamp_literal(EARLIEST_TIME)
    ).eqNullSafe(True)


def has_plausible_temperature() -> Column:
    return F.col("temperature_c").between(*TEMPERATURE_RANGE_C)


def build_plausibility_checks() -> dict[str, Column]:
    """Return named predicates that are true when a typed row has physically impossible values."""
    return {
        "temperature": ~has_plausible_temperature(),
        "humidity": ~F.col("humidity").between(*HUMIDITY_RANGE),
        "pressure": ~F.col("pressure_mb").between(*PRESSURE_RANGE_MB),
        "negative_amount": F.least("wind_kph", "gust_kph", "precip_mm") < 0,
        "gust_below_wind": F.col("gust_kph") < F.col("wind_kph"),
        "dewpoint_above_temperature": F.col("dewpoint_c") > F.col("temperature_c"),
    }


def normalized_condition() -> Column:
    """Trim and lowercase the weather condition, since case and padding vary between feeds."""
    return F.lower(F.trim("condition_desc")).alias("condition")


def observation_date() -> Column:
    return F.col("observed_at").cast("date").alias("obs_date")


def observation_hour() -> Column:
    """Return the epoch hour of the observation."""
    return to_epoch_hour(F.col("observed_at")).alias("hour")


def filter_timestamped_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a valid observation timestamp and add it as `observed_at`. Does not deduplicate."""
    return rows.filter(has_valid_time()).withColumn(
        "observed_at", F.col("last_updated").try_cast("timestamp_ntz")
    )


def distinct_readings(
    rows: DataFrame, keep: Sequence[str] = (), *, dealt: bool = False
) -> DataFrame:
    """Return deduplicated readings with `city`, `observed_at`, the weather fields and the `keep` columns.

    The `keep` columns must be functionally dependent on the others. Set `dealt` to skip the shuffle if
    `repartition_by_keys` has already partitioned the rows by a subset of these columns.
    """
    deduplicated_df = deduplicate_rows(rows.select(*READING_KEY, *keep), dealt=dealt)
    return filter_timestamped_rows(deduplicated_df).select(
        "city", "observed_at", *WEATHER_FIELDS, *keep
    )


def aggregate_by_city_hour(
    rows: DataFrame, *agg_exprs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate timestamped rows by `city` and epoch `hour`, which must determine any `keep` columns."""
    return rows.groupBy("city", observation_hour(), *keep).agg(*agg_exprs)


def aggregate_hourly_temperatures(
    readings_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean temperature (`temp_c`) and number of `readings` per city and hour."""
    return aggregate_by_city_hour(
        readings_df,
        F.avg("temperature_c").alias("temp_c"),
        F.count("*").alias("readings"),
        keep=keep,
    )


def city_hour_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by hour. Requires one row per city and hour."""
    return Window.partitionBy("city").orderBy("hour")


def value_at_hour_offset(value_col: str, offset: int) -> Column:
    """Return the city's value exactly `offset` hours later (earlier if negative), or null if that hour is missing."""
    return F.first(value_col).over(city_hour_window().rangeBetween(offset, offset))


def aggregate_consecutive_hours(
    hourly_df: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each run of consecutive hours per key into `first_hour`, `last_hour`, `hours` and `agg_exprs`."""
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    island_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("hour")
    )
    return (
        hourly_df.withColumn("stretch", island_id)
        .groupBy(*keys, "stretch")
        .agg(
            from_epoch_hour(F.min("hour")).alias("first_hour"),
            from_epoch_hour(F.max("hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            *agg_exprs,
        )
        .drop("stretch")
    )


def with_region(city_stats_df: DataFrame, places: DataFrame) -> DataFrame:
    """Add `country` and `region`. Intended for rows already aggregated by city, so the join key is not skewed."""
    joined_df = city_stats_df.join(
        places.select("city", "country", "region"), "city", "left"
    )
    return joined_df.fillna(UNKNOWN_REGION, ["country", "region"])
