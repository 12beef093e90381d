"""Idempotent corrections to stored data. Each rewrites only the data it needs to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of, prevent_inlining
from skyledger.functions.readable import read_number
from skyledger.operators.batches import collect_batch_ids
from skyledger.operators.conversion import cast_fields
from skyledger.operators.documents import is_usable_response, extract_location_fields
from skyledger.operators.groups import explode_range
from skyledger.operators.rules import DUPLICATE_FIELDS, deduplicate_with_counts
from skyledger.reports.faults import find_spelling_variants
from skyledger.schema import FINAL_SCHEMA, MEASURE_FIELDS
from skyledger.scratch import materialize, temporary_table
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse


def canonicalize_city_names(warehouse: Warehouse) -> None:
    """Replace each city name in the final table with its most common spelling, rewriting only affected batches."""
    final_table = warehouse.table(tables.FINAL)
    variants_df = find_spelling_variants(final_table.read()).filter(
        F.col("city") != F.col("preferred_city")
    )
    with temporary_table(variants_df.select("city", "preferred_city")) as renames_df:
        batch_ids = collect_batch_ids(
            final_table.read().join(renames_df, "city", "left_semi")
        )
        affected_df = final_table.read(batch_ids).join(renames_df, "city", "left")
        final_table.overwrite(
            affected_df.withColumn("city", F.coalesce("preferred_city", "city"))
        )


def purge_quarantined(warehouse: Warehouse, quarantine_df: DataFrame) -> None:
    """Delete rows matching `quarantine_df` from the final table, keeping one copy of those flagged only as duplicates.

    Rows match on batch id and all fields, with measures compared numerically and empty cells as empty strings. They
    are upserted into the purged table, keyed on all columns, before deletion, so an interrupted run is safe to retry.
    """
    final_table = warehouse.table(tables.FINAL)
    key_columns = list(FINAL_SCHEMA)
    copies_to_keep = (
        F.bool_and(F.col("dq_type") == DUPLICATE_FIELDS).cast("int").alias("kept")
    )
    purge_keys_df = materialize(
        cast_fields(quarantine_df, MEASURE_FIELDS)
        .fillna("")
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(copies_to_keep)
    )
    matched_df = deduplicate_with_counts(
        final_table.read(collect_batch_ids(purge_keys_df)).join(
            purge_keys_df, key_columns
        )
    )
    with temporary_table(
        matched_df.filter(F.col("copies") > F.col("kept"))
    ) as to_purge_df:
        warehouse.table(tables.PURGED).upsert(
            explode_range(to_purge_df, F.col("kept") + 1, F.col("copies"), "copy"),
            key_columns,
        )
        batch_ids = collect_batch_ids(to_purge_df)
        unaffected_df = final_table.read(batch_ids).join(
            to_purge_df, key_columns, "left_anti"
        )
        final_table.replace(
            unaffected_df.unionByName(
                to_purge_df.filter("kept = 1").select(*key_columns)
            ),
            batch_ids,
        )


def refresh_places(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Insert new cities into the places table and fill missing attributes from the latest provider responses.

    Existing values are preserved, and `lat` and `lon` are set as a pair. `change` is inserted, completed or kept.
    """
    places_table = warehouse.table(tables.PLACES)
    attributes = ("region", "country", "point")
    is_missing = {name: F.isnull(name) for name in ("region", "country")} | {
        "point": F.isnull("lat") | F.isnull("lon")
    }
    should_fill = {
        name: is_missing[name] & F.isnotnull(f"offered_{name}") for name in attributes
    }
    change = (
        F.when(F.isnull("change"), "inserted")
        .when(any_of(should_fill.values()), "completed")
        .otherwise("kept")
    )
    filled_columns = {
        name: F.when(should_fill[name], F.col(f"offered_{name}")).otherwise(F.col(name))
        for name in attributes
    }
    existing_df = places_table.read().withColumn("point", F.struct("lat", "lon"))
    merged_df = existing_df.join(
        _get_latest_place_attributes(responses_df), "city", "full"
    ).withColumns(filled_columns | {"change": change})
    with temporary_table(
        merged_df.select("city", "region", "country", "point.*", "change")
    ) as refreshed_df:
        places_table.overwrite(refreshed_df)


def _get_latest_place_attributes(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid region, country and point per city. Each may come from a different response."""
    location = extract_location_fields(
        F.col("body"), ["name", "region", "country"], ["lat", "lon"]
    )
    city, region, country, lat, lon = (F.col("location")[index] for index in range(5))
    lat, lon = read_number(lat), read_number(lon)
    point = F.when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )

    def get_latest_non_null(name: str, value: Column) -> Column:
        candidate = F.when(
            value.isNotNull(),
            F.struct("requested_at", "request_id", value.alias("value")),
        )
        return F.max(candidate)["value"].alias(f"offered_{name}")

    attributes = {
        "region": F.when(region != "", region),
        "country": F.when(country != "", country),
        "point": point,
    }
    usable_df = responses_df.filter(is_usable_response()).withColumn(
        "location", prevent_inlining(location)
    )
    return (
        usable_df.filter(city.isNotNull())
        .groupBy(city.alias("city"))
        .agg(*map(get_latest_non_null, attributes, attributes.values()))
    )
