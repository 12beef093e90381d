"""Weather summaries, time series and rankings computed from the final table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOURS_PER_DAY, from_epoch_hour
from skyledger.operators.groups import (
    top_n_per_key,
    most_frequent,
    with_group_aggregates,
)
from skyledger.operators.readings import (
    aggregate_by_city_hour,
    city_hour_window,
    normalized_condition,
    distinct_readings,
    has_plausible_temperature,
    aggregate_hourly_temperatures,
    value_at_hour_offset,
    observation_date,
    observation_hour,
    filter_timestamped_rows,
    aggregate_consecutive_hours,
    with_region,
)
from skyledger.scratch import materialize

COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
WIND_BANDS_KPH = (0, 10, 20, 30, 50)
SUBTOTAL_LABEL = "(all)"


def daily_summary(history: DataFrame) -> DataFrame:
    """Summarise weather per city and day. Rainfall sums hourly means to avoid double counting across locations."""
    day_keys = ["city", "obs_date"]
    readings = distinct_readings(history).select(
        "*", observation_date(), observation_hour(), normalized_condition()
    )
    # Grouping sets aggregate each day by hour and, separately, by condition in a single pass.
    partial_aggs = readings.groupingSets(
        [[*day_keys, "hour"], [*day_keys, "condition"]], *day_keys, "hour", "condition"
    ).agg(
        F.count("*").alias("readings"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.sum("temperature_c").alias("temp_sum"),
        F.sum(F.col("humidity").cast("double")).alias("humidity_sum"),
        F.max("gust_kph").alias("max_gust_kph"),
        F.avg("precip_mm").alias("precip_mm"),
    )

    def sum_hourly(name: str) -> Column:
        return F.sum(F.when(F.col("hour").isNotNull(), F.col(name)))

    return partial_aggs.groupBy(*day_keys).agg(
        sum_hourly("readings").alias("readings"),
        F.count("hour").alias("hours"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        (sum_hourly("temp_sum") / sum_hourly("readings")).alias("mean_temp_c"),
        (sum_hourly("humidity_sum") / sum_hourly("readings")).alias("mean_humidity"),
        F.max("max_gust_kph").alias("max_gust_kph"),
        sum_hourly("precip_mm").alias("precip_mm"),
        most_frequent(F.col("condition"), F.col("readings")).alias("main_condition"),
    )


def interpolate_hourly_series(history: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly temperatures per city, linearly interpolating gaps of at most `max_gap_hours`."""
    hourly = aggregate_hourly_temperatures(distinct_readings(history))
    hours_to_next = F.lead("hour").over(city_hour_window()) - F.col("hour")
    step = F.col("step")
    span = F.col("span")
    temp = F.col("temp_c")
    is_interpolated = step > 0
    return (
        hourly.withColumns(
            {"span": hours_to_next, "next_c": F.lead("temp_c").over(city_hour_window())}
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(span - 1 <= max_gap_hours, span - 1).otherwise(0)
                )
            ),
        )
        .select(
            "city",
            from_epoch_hour(F.col("hour") + step).alias("obs_hour"),
            F.when(is_interpolated, temp + (F.col("next_c") - temp) * step / span)
            .otherwise(temp)
            .alias("temp_c"),
            F.when(is_interpolated, 0).otherwise(F.col("readings")).alias("readings"),
            is_interpolated.alias("filled"),
        )
    )


def compute_rolling_24h_stats(history: DataFrame) -> DataFrame:
    """Compute rolling 24-hour temperature statistics and the three-hour pressure change per city and hour."""
    hourly = aggregate_by_city_hour(
        distinct_readings(history),
        F.count("*").alias("readings"),
        F.sum("temperature_c").alias("temp_sum"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.avg("pressure_mb").alias("pressure_mb"),
    )
    window_24h = city_hour_window().rangeBetween(1 - HOURS_PER_DAY, 0)
    return hourly.select(
        "city",
        from_epoch_hour(F.col("hour")).alias("obs_hour"),
        F.sum("readings").over(window_24h).alias("readings_24h"),
        (F.sum("temp_sum").over(window_24h) / F.sum("readings").over(window_24h)).alias(
            "mean_temp_c"
        ),
        F.min("min_temp_c").over(window_24h).alias("min_temp_c"),
        F.max("max_temp_c").over(window_24h).alias("max_temp_c"),
        (F.col("pressure_mb") - value_at_hour_offset("pressure_mb", -3)).alias(
            "pressure_change_3h"
        ),
    )


def rollup_daily_by_region(history: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up daily weather to region, country and overall levels, pre-aggregating by city before joining `places`."""
    daily_by_city = (
        distinct_readings(history)
        .groupBy("city", observation_date())
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature_c").alias("temp_sum"),
            F.max("gust_kph").alias("max_gust_kph"),
        )
    )
    levels = ["obs_date", "country", "region"]
    scope = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    return (
        with_region(daily_by_city, places)
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            scope.alias("scope"),
            F.count("*").alias("cities"),
            F.sum("readings").alias("readings"),
            (F.sum("temp_sum") / F.sum("readings")).alias("mean_temp_c"),
            F.max("max_gust_kph").alias("max_gust_kph"),
        )
        .fillna(SUBTOTAL_LABEL, ["country", "region"])
        .select(
            "obs_date",
            "scope",
            "country",
            "region",
            "cities",
            "readings",
            "mean_temp_c",
            "max_gust_kph",
        )
    )


def rank_daily_extremes(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's `top_n` hottest, coldest, windiest and wettest cities, excluding implausible temperatures."""
    scores = {
        "hottest": F.max("temperature_c"),
        "coldest": F.min("temperature_c"),
        "windiest": F.max("gust_kph"),
        "wettest": F.max("precip_mm"),
    }
    city_scores = (
        filter_timestamped_rows(history.filter(has_plausible_temperature()))
        .groupBy("city", observation_date())
        .agg(*(score.alias(category) for category, score in scores.items()))
        .unpivot(["city", "obs_date"], list(scores), "category", "score")
    )
    sort_key = F.when(F.col("category") == "coldest", F.col("score")).otherwise(
        -F.col("score")
    )
    ranked = top_n_per_key(
        city_scores, ["obs_date", "category"], [sort_key, F.col("city")], top_n
    )
    return ranked.select("obs_date", "category", "ranking", "city", "score")


def compute_wind_roses(history: DataFrame) -> DataFrame:
    """Compute each city's wind frequency distribution by direction and speed band."""
    direction = F.when(
        F.col("wind_dir").isin(*COMPASS_POINTS), F.col("wind_dir")
    ).otherwise("other")
    band = F.greatest(
        *(F.when(F.col("wind_kph") >= bound, bound) for bound in WIND_BANDS_KPH)
    )
    wind_bins = (
        distinct_readings(history.filter(F.col("wind_kph") >= 0))
        .groupBy("city", direction.alias("direction"), band.alias("band_kph"))
        .agg(F.count("*").alias("readings"), F.max("gust_kph").alias("max_gust_kph"))
    )
    # Each city has at most 85 bins, so the window partitions stay small.
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("city"))
    return wind_bins.select(
        "city",
        "direction",
        "band_kph",
        "readings",
        share.alias("share"),
        "max_gust_kph",
    )


def find_wet_spells(history: DataFrame) -> DataFrame:
    """Find runs of consecutive rainy hours per city, with their total and peak rainfall."""
    mean_rainfall = F.avg(
        F.when(F.col("precip_mm") < 0, 0.0).otherwise(F.col("precip_mm"))
    ).alias("rain_mm")
    wet_hours = aggregate_by_city_hour(
        distinct_readings(history), mean_rainfall
    ).filter(F.col("rain_mm") > 0)
    return aggregate_consecutive_hours(
        wet_hours,
        ["city"],
        F.sum("rain_mm").alias("total_mm"),
        F.max("rain_mm").alias("peak_mm"),
    )


def count_sky_transitions(history: DataFrame) -> DataFrame:
    """Compute hour-to-hour transition counts and probabilities between sky conditions across all cities."""
    hourly = (
        distinct_readings(history)
        .groupBy("city", observation_hour(), normalized_condition())
        .count()
        .groupBy("city", "hour")
        .agg(most_frequent(F.col("condition"), F.col("count")).alias("from_condition"))
    )
    transitions = materialize(
        hourly.withColumn("to_condition", value_at_hour_offset("from_condition", 1))
        .dropna()
        .groupBy("from_condition", "to_condition")
        .agg(F.count("*").alias("transitions"))
    )
    with_totals = with_group_aggregates(
        transitions, ["from_condition"], F.sum("transitions").alias("departures")
    )
    return with_totals.withColumn(
        "probability", F.col("transitions") / F.col("departures")
    ).drop("departures")
