"""Tests for the neighbour check's shuffles and for consistent results however rows and places are partitioned."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import groups, spatial
from skyledger.queries.quality import neighbour_temperature_check
from skyledger.reports import places
from skyledger.schema import FINAL_SCHEMA, PLACE_SCHEMA
from tests.helpers import (
    get_executed_plan,
    make_dataframe,
    hour,
    make_place,
    reading,
    values,
)

CITIES = "abcdef"
NEARBY_PLACES = [
    make_place(city, lat=48 + i / 100, lon=11.0) for i, city in enumerate(CITIES)
]
# The readings span midnight, and only the first city is a temperature outlier.
HISTORY = [
    reading(offset, city=city, temperature_c=30.0 if city == "a" else 10.0)
    for city in CITIES
    for offset in (-1, 0)
]
EXPECTED_OUTLIERS = [("a", hour(offset), 30.0, 10.0, 5) for offset in (-1, 0)]


def test_aggregates_hourly_means_by_day_in_one_shuffle(ask, monkeypatch):
    materialized_dfs = []
    original_materialize = places.materialize
    monkeypatch.setattr(
        places,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    result_df = ask(
        neighbour_temperature_check, weather_history=HISTORY, places=NEARBY_PLACES
    )
    assert values(result_df, *result_df.columns) == EXPECTED_OUTLIERS
    assert get_executed_plan(materialized_dfs[0]).count("Exchange") == 1
    assert "hashpartitioning(area" in get_executed_plan(result_df)


def test_includes_neighbours_across_area_boundaries(spark, ask, monkeypatch):
    monkeypatch.setattr(spatial, "PLACES_PER_AREA", 1)
    boundary_places = [
        make_place(city, lat=(i - 2.5) / 100, lon=180.0)
        for i, city in enumerate(CITIES)
    ]
    assert (
        len(
            set(
                values(
                    spatial.assign_areas(
                        make_dataframe(spark, boundary_places, PLACE_SCHEMA), 50_000
                    ),
                    "area",
                )
            )
        )
        > 2
    )
    result_df = ask(
        neighbour_temperature_check, weather_history=HISTORY, places=boundary_places
    )
    assert values(result_df, *result_df.columns) == EXPECTED_OUTLIERS


def test_assign_areas_groups_nearby_places_and_splits_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "PLACES_PER_AREA", 50)
    dense_places = [make_place(f"City {i}", lat=-20.0, lon=30.0) for i in range(500)]
    area_by_city = dict(
        values(
            spatial.assign_areas(
                make_dataframe(spark, NEARBY_PLACES + dense_places, PLACE_SCHEMA),
                50_000,
            ),
            "city",
            "area",
        )
    )
    assert len({area_by_city[city] for city in CITIES}) == 1
    assert max(Counter(area_by_city.values()).values()) < 100


def test_hot_key_does_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUPS_PER_TASK", 100)
    rows = [reading(0, city=f"City {i}") for i in range(300)] + [
        reading(0, city=None)
    ] * 200
    repartitioned_df, skewed_df = groups.repartition_by_keys(
        make_dataframe(spark, rows, FINAL_SCHEMA), ["city"]
    )
    partition_sizes = values(
        repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) <= 100 and sum(
        partition_sizes
    ) + skewed_df.count() == len(rows)


@pytest.mark.parametrize(
    "groups_per_task", [groups.GROUPS_PER_TASK, 40], ids=["dealt", "crowded"]
)
def test_handles_duplicate_readings_nulls_and_duplicate_places(
    ask, monkeypatch, groups_per_task
):
    monkeypatch.setattr(groups, "GROUPS_PER_TASK", groups_per_task)
    # Synthetic edge cases: duplicates with a nonstandard date format and signed zeros/NaNs, invalid timestamps, nulls.
    duplicate_row = reading(
        0, city="a", temperature_c=40.0, last_updated=" 2024-3-6T0:30", wind_dir=None
    )
    edge_cases = [
        duplicate_row | {"precip_mm": zero, "gust_kph": nan}
        for zero in (0.0, -0.0)
        for nan in (math.nan, -math.nan)
    ] * 3
    edge_cases += [
        reading(0, city="a", last_updated=text)
        for text in (None, "", "1899-12-30", "2024-03-06 00:10Z")
    ]
    edge_cases += [reading(0, city=city, temperature_c=None) for city in ("a", None)]
    edge_cases += [
        reading(1, city=city, temperature_c=temp_c)
        for city, temp_c in (("a", 30.0), ("b", 9.0), ("c", None))
    ]
    edge_cases += [reading(48, city=city) for city in "bc"]
    place_rows = [
        *NEARBY_PLACES,
        NEARBY_PLACES[0],
        NEARBY_PLACES[1],
        make_place(None, lat=48.0, lon=11.0),
        make_place("a"),
        make_place("nowhere"),
    ]
    result_df = ask(
        neighbour_temperature_check,
        weather_history=HISTORY + edge_cases,
        places=place_rows,
    )
    # Places are not deduplicated, so a place listed twice counts as two neighbours.
    mutual_outliers = [("a", hour(1), 30.0, 9.0, 2), ("b", hour(1), 9.0, 30.0, 2)]
    assert values(result_df, *result_df.columns) == [
        EXPECTED_OUTLIERS[0],
        ("a", hour(0), 35.0, 10.0, 5),
        *mutual_outliers,
    ]
