"""Reports on configured locations: settings file contents, change history and run coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.attempts import RUN_KEY
from skyledger.operators.documents import is_usable_response
from skyledger.operators.ordered import running_sum
from skyledger.operators.settings import (
    VERSION_ORDER,
    explode_cities,
    join_locations_as_of,
    get_latest_settings_files,
    parse_settings,
    get_usable_settings,
    with_city_list,
    with_coordinates,
)
from skyledger.reports.audit import find_missed_hours
from skyledger.scratch import materialize


def list_locations(files: DataFrame) -> DataFrame:
    """Return one row per settings file and location, with numeric coordinates where they can be parsed."""
    locations = with_coordinates(explode_cities(with_city_list(parse_settings(files))))
    return locations.select(
        "settings_id", "city_key", "collector_id", "coords", "lat", "lon"
    )


def validate_settings(files: DataFrame) -> DataFrame:
    """Return each settings file's validity for ingestion, location count, and whether it is its collector's latest."""
    latest_settings = get_latest_settings_files(files).select(
        "settings_id", F.lit(True).alias("is_current")
    )
    return (
        parse_settings(files)
        .withColumn(
            "locations",
            F.zeroifnull(F.array_size(F.array_distinct("cities.key"))).cast("bigint"),
        )
        .join(latest_settings, "settings_id", "left")
        .fillna(False, "is_current")
        .select("settings_id", "collector_id", "status", "locations", "is_current")
    )


def build_change_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's coordinates, with the reason each validity period ended.

    Each usable version is compared with its predecessor through an aggregation, so only actual changes are sorted.
    """
    location_keys = ["collector_id", "city_key"]
    usable_settings = get_usable_settings(files).withColumn("one", F.lit(1))
    versions = materialize(
        running_sum(
            usable_settings, ["collector_id"], VERSION_ORDER, "one", "version"
        ).drop("one")
    )

    # Wrap in a struct to distinguish a location with null coordinates from one that is not listed.
    coords_struct = F.struct("coords")
    changes = (
        explode_cities(with_city_list(versions))
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*location_keys, (F.col("version") + F.col("age")).alias("version"))
        .agg(
            F.max(F.when(F.col("age") == 0, coords_struct)).alias("now"),
            F.max(F.when(F.col("age") == 1, coords_struct)).alias("before"),
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .join(versions.drop("cities"), ["collector_id", "version"])
    )
    window = Window.partitionBy(*location_keys).orderBy("version")
    change_type = F.when(F.col("now").isNull(), "removed").otherwise("changed")
    return (
        changes.withColumns(
            {
                "valid_to": F.lead("saved_at").over(window),
                "ended_by": F.lead(change_type).over(window),
            }
        )
        .filter(F.col("now").isNotNull())
        .withColumnsRenamed(
            {"settings_id": "first_settings_id", "saved_at": "valid_from"}
        )
        .select(
            *location_keys,
            "first_settings_id",
            "now.coords",
            "valid_from",
            "valid_to",
            "ended_by"
        )
    )


def find_coverage_gaps(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Return the locations with no usable response in each run, based on the settings as of the run's start."""
    expected = join_locations_as_of(
        responses.groupBy(*RUN_KEY).agg(F.min("requested_at").alias("at")), files
    )
    fetched = responses.groupBy(*RUN_KEY, "city_key").agg(
        F.count_distinct("request_id").alias("requests"),
        F.bool_or(is_usable_response()).alias("covered"),
    )
    reason = F.when(F.col("requests") == 0, "not_requested").otherwise("failed")
    return (
        expected.join(fetched, [*RUN_KEY, "city_key"], "left")
        .fillna({"requests": 0, "covered": False})
        .filter(~F.col("covered"))
        .select(*RUN_KEY, "city_key", "settings_id", "requests", reason.alias("reason"))
    )


def build_backfill_requests(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Return one request for the provider's historical data per missed hour and location configured as of that hour."""
    missed_hours = find_missed_hours(audit).withColumn("at", F.col("missed_hour"))
    return join_locations_as_of(missed_hours, files).select(
        "collector_id",
        "missed_hour",
        "backfill_batch_id",
        "settings_id",
        "city_key",
        "coords",
    )
