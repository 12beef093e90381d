"""Geospatial reports based on place coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import from_epoch_hour
from skyledger.functions.logic import prevent_inlining
from skyledger.operators.groups import (
    repartition_by_keys,
    compute_num_partitions,
    with_group_aggregates,
)
from skyledger.operators.readings import (
    COMPARISON_DECIMALS,
    READING_KEY,
    distinct_readings,
    aggregate_hourly_temperatures,
)
from skyledger.operators.spatial import (
    assign_areas,
    cluster_by_distance,
    find_nearest_places,
)
from skyledger.scratch import materialize

# Target number of series per task. A series is one day of hourly temperatures for a city or one of its neighbours.
SERIES_PER_PARTITION = 50_000


def find_neighbour_outliers(
    history: DataFrame,
    places: DataFrame,
    neighbours: int = 5,
    radius_m: int = 50_000,
    max_difference_c: float = 8,
) -> DataFrame:
    """Return hourly city temperatures that are outliers against the same-hour median of at least two nearby places.

    Temperatures are shuffled as one row per city and day instead of 24 hourly rows, and are replicated once per
    area that needs them rather than once per place.
    """
    city_days = materialize(_aggregate_city_days(history))
    observed_places = materialize(
        places.join(city_days.select("city").distinct(), "city", "left_semi")
    )
    neighbour_pairs = find_nearest_places(observed_places, neighbours, radius_m).select(
        "city", "neighbour"
    )
    pairs_with_area = materialize(
        neighbour_pairs.join(assign_areas(observed_places, radius_m), "city")
    )
    neighbour_temps = [
        F.get("around", index)[F.col("hour")] for index in range(neighbours)
    ]
    difference = F.round(
        F.abs(F.col("temp_c") - F.col("neighbour_c")), COMPARISON_DECIMALS
    )
    return (
        _with_neighbour_temperatures(city_days, pairs_with_area, neighbours)
        .select("city", "around", F.explode("temps").alias("hour", "temp_c"))
        .withColumn(
            "values",
            prevent_inlining(F.sort_array(F.array(*neighbour_temps), asc=False)),
        )
        .withColumn(
            "neighbours",
            sum(
                F.get("values", index).isNotNull().cast("int")
                for index in range(neighbours)
            ),
        )
        .withColumn(
            "neighbour_c", _median_of_first_n(F.col("values"), F.col("neighbours"))
        )
        .filter((F.col("neighbours") >= 2) & (difference > max_difference_c))
        .withColumns(
            {
                "obs_hour": from_epoch_hour(F.col("hour")),
                "neighbours": F.col("neighbours").cast("bigint"),
            }
        )
        .select("city", "obs_hour", "temp_c", "neighbour_c", "neighbours")
    )


def _aggregate_city_days(history: DataFrame) -> DataFrame:
    """Collect hourly temperatures into a `temps` map per `city` and `day`. All three aggregations share one shuffle."""

    def build_daily_series(readings: DataFrame) -> DataFrame:
        temps = F.map_from_entries(F.collect_list(F.struct("hour", "temp_c"))).alias(
            "temps"
        )
        return (
            aggregate_hourly_temperatures(readings, ["day"])
            .groupBy("city", "day")
            .agg(temps)
        )

    day = F.col("last_updated").try_cast("timestamp_ntz").cast("date").alias("day")
    partitioned_rows, skewed_rows = repartition_by_keys(
        history.select(*READING_KEY, day), ["city", "day"]
    )
    city_days = build_daily_series(
        distinct_readings(partitioned_rows, ["day"], dealt=True)
    )
    if skewed_rows is None:
        return city_days
    # Deduplication takes several passes, so materialize the skewed rows to avoid rescanning the full history.
    return city_days.unionByName(
        build_daily_series(distinct_readings(materialize(skewed_rows), ["day"]))
    )


def _with_neighbour_temperatures(
    city_days: DataFrame, pairs_with_area: DataFrame, neighbours: int
) -> DataFrame:
    """Return the city's own `temps` (null if missing) and its neighbours' in `around`, per `city` and `day`."""
    self_pairs = pairs_with_area.withColumn("neighbour", F.col("city")).distinct()
    target_cities = (
        pairs_with_area.unionByName(self_pairs)
        .groupBy("neighbour", "area")
        .agg(F.collect_list("city").alias("cities"))
    )
    num_partitions = compute_num_partitions(
        city_days.sparkSession,
        city_days.count() * (neighbours + 1),
        SERIES_PER_PARTITION,
    )
    is_self_pair = F.col("city") == F.col("neighbour")
    return (
        city_days.withColumnRenamed("city", "neighbour")
        .join(target_cities, "neighbour")
        .repartition(num_partitions, "area", "day")
        .select("area", "day", "neighbour", "temps", F.explode("cities").alias("city"))
        .groupBy("city", "day", "area")
        .agg(
            F.first(F.when(is_self_pair, F.col("temps")), ignorenulls=True).alias(
                "temps"
            ),
            F.collect_list(F.when(~is_self_pair, F.col("temps"))).alias("around"),
        )
    )


def _median_of_first_n(sorted_values: Column, count: Column) -> Column:
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def find_colocated_groups(places: DataFrame, link_distance_m: int = 5_000) -> DataFrame:
    """Group places by single-linkage distance clustering. Places in a group probably share a weather station."""
    missing_coords = places.filter(F.isnull("lat") | F.isnull("lon")).select(
        "city", F.col("city").alias("group_city")
    )
    members = cluster_by_distance(places, link_distance_m).unionByName(missing_coords)
    members_with_size = with_group_aggregates(
        members, ["group_city"], F.count("*").alias("group_size")
    )
    return members_with_size.select("city", "group_city", "group_size")
