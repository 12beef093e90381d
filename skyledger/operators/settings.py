"""Parse collector settings files: JSON with an `api_key` and `cities`, a map of city key to "lat,lon"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_exact
from skyledger.functions.json_text import (
    is_json_object,
    is_unusual,
    parse,
    string_value,
)
from skyledger.functions.logic import prevent_inlining, bind_value
from skyledger.functions.readable import read_number
from skyledger.operators.groups import max_row_per_key
from skyledger.operators.ordered import running_max
from skyledger.scratch import materialize

STATUS_OK = "ok"
# Sort key that orders a collector's settings files from oldest to newest.
VERSION_ORDER = ("saved_at", "settings_id")
# Cities are joined to events in slices of this size, which spreads a large collector over many tasks to avoid skew.
CITIES_PER_SLICE = 1_000

_SETTINGS_SCHEMA = "api_key variant, cities map<string, string>"
# Matches a number, an array or a third object: possible non-string coordinates, which the parser would reformat.
_NON_STRING_VALUE_PATTERN = r'"\s*+:\s*+[-\d\[]|\A(?:[^{]*+\{){3}'


def parse_settings(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `status` and the entries of `cities`. The API key is dropped."""
    return _parse_with_api_key(files_df).drop("api_key")


def _parse_with_api_key(files_df: DataFrame) -> DataFrame:
    content = F.col("content")
    settings = F.col("settings")
    parsed = F.when(is_json_object(content), _extract_api_key_and_cities(content))
    api_key = settings["api_key"]
    cities = settings["cities"]
    status = (
        F.when(content.isNull(), "missing_file")
        .when(settings.isNull(), "invalid_json")
        .when((api_key != "") & (F.size(cities) > 0), STATUS_OK)
        .otherwise("missing_values")
    )
    return (
        files_df.withColumn("settings", prevent_inlining(parsed))
        .withColumns({"status": status, "api_key": api_key, "cities": cities})
        .drop("content", "settings")
    )


def _extract_api_key_and_cities(content: Column) -> Column:
    """Return a struct of `api_key` (null unless a string) and the raw `cities` entries, including duplicate keys."""

    def build_from_parsed(parsed: Column) -> Column:
        return F.struct(
            string_value(parsed.api_key).alias("api_key"),
            F.map_entries(parsed.cities).alias("cities"),
        )

    def build_from_raw_json(values: Column) -> Column:
        api_key = F.when(values[0].startswith('"'), json_exact.as_text(values[0]))
        cities = F.transform(
            json_exact.extract_members(values[1]),
            lambda city: F.struct(
                city.key.alias("key"), json_exact.as_text(city.value).alias("value")
            ),
        )
        return F.struct(api_key.alias("api_key"), cities.alias("cities"))

    use_exact_parser = is_unusual(content, ["cities"], ["api_key"]) | content.rlike(
        _NON_STRING_VALUE_PATTERN
    )
    exact_result = bind_value(
        json_exact.extract_paths(content, ["api_key", "cities"]), build_from_raw_json
    )
    return F.when(use_exact_parser, exact_result).otherwise(
        bind_value(parse(content, _SETTINGS_SCHEMA), build_from_parsed)
    )


def get_usable_settings(files_df: DataFrame) -> DataFrame:
    """Return the parsed settings files that have an API key and at least one city."""
    return parse_settings(files_df).filter(F.col("status") == STATUS_OK).drop("status")


def get_latest_settings_files(files_df: DataFrame) -> DataFrame:
    """Return each collector's latest settings file, whether or not it is usable."""
    return max_row_per_key(files_df, ["collector_id"], VERSION_ORDER)


def get_current_locations(files_df: DataFrame) -> DataFrame:
    """Return the currently configured locations to request, each with its collector's `api_key`."""
    return explode_cities(
        with_city_list(
            _parse_with_api_key(get_latest_settings_files(files_df)).filter(
                F.col("status") == STATUS_OK
            )
        )
    )


def with_city_list(parsed_df: DataFrame) -> DataFrame:
    """Convert `cities` to an array of (`city_key`, `coords`) structs, keeping the last value of a duplicate key."""
    indexed_entries = F.transform(
        "cities",
        lambda entry, position: F.struct(
            entry.key.alias("city_key"), position, entry.value.alias("coords")
        ),
    )
    last_per_key = F.zip_with(
        "cities",
        F.slice("cities", 2, F.size("cities")),
        lambda entry, next_entry: F.when(
            ~entry.city_key.eqNullSafe(next_entry.city_key), entry
        ),
    )
    sorted_cities_df = parsed_df.withColumn(
        "cities", prevent_inlining(F.sort_array(indexed_entries))
    )
    return sorted_cities_df.withColumn("cities", F.array_compact(last_per_key))


def explode_cities(df: DataFrame) -> DataFrame:
    """Explode `cities` into one row per entry, with its `city_key` and `coords`."""
    other_columns = [name for name in df.columns if name != "cities"]
    return df.select(*other_columns, F.explode("cities").alias("entry")).select(
        *other_columns, "entry.city_key", "entry.coords"
    )


def join_locations_as_of(
    events_df: DataFrame, files_df: DataFrame, cities_per_slice: int = CITIES_PER_SLICE
) -> DataFrame:
    """Join each event (a `collector_id` and a timestamp `at`) to every location configured as of that time.

    Adds `settings_id`, `city_key` and `coords` from the collector's latest usable file saved at or before `at`.
    Events that precede the collector's first usable file are dropped.
    """
    settings_df = materialize(with_city_list(get_usable_settings(files_df)))
    settings_df = settings_df.withColumn(
        "slices", F.ceil(F.size("cities") / cities_per_slice).cast("int")
    )
    slice_index = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    city_slices_df = settings_df.withColumn("slice", slice_index).select(
        "settings_id",
        "slice",
        F.slice(
            "cities", F.col("slice") * cities_per_slice + 1, cities_per_slice
        ).alias("cities"),
    )
    event_slices_df = _join_settings_as_of(events_df, settings_df).withColumn(
        "slice", slice_index
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions before the rows are exploded.
    num_partitions = events_df.sparkSession.sparkContext.defaultParallelism
    joined_df = event_slices_df.repartition(
        num_partitions, "settings_id", "slice"
    ).join(city_slices_df, ["settings_id", "slice"])
    return explode_cities(joined_df.select(*events_df.columns, "settings_id", "cities"))


def _join_settings_as_of(events_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Perform an as-of join by unioning events with settings versions and forward-filling the latest version."""
    versions_df = settings_df.groupBy(
        "collector_id", F.col("saved_at").alias("at")
    ).agg(F.max(F.struct(*VERSION_ORDER, "slices")).alias("file"))
    timeline_df = events_df.unionByName(versions_df, allowMissingColumns=True)
    filled_df = running_max(timeline_df, ["collector_id"], ["at"], "file", "in_force")
    return filled_df.filter(F.isnull("file") & F.isnotnull("in_force")).select(
        *events_df.columns, "in_force.*"
    )


def with_coordinates(locations_df: DataFrame) -> DataFrame:
    """Add `lat` and `lon`, both null unless `coords` is a valid latitude/longitude pair."""
    parts = F.split("coords", ",")
    lat = read_number(F.get(parts, 0))
    lon = read_number(F.get(parts, 1))
    is_valid = (F.size(parts) == 2) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return locations_df.withColumns(
        {"lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
    )
