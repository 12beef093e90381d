"""Test the skew-handling operators against brute-force results, using low size thresholds."""

import json
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.clipping import MAX_LOCAL_HISTOGRAM_SIZE, sigma_clip
from skyledger.operators.components import connected_components
from skyledger.operators.groups import explode_range, join_lookup
from skyledger.operators.ordered import (
    compute_order_statistics,
    percentile_position,
    running_sum,
)
from skyledger.operators.settings import (
    explode_cities,
    join_locations_as_of,
    parse_settings,
    with_city_list,
)
from skyledger.operators.spatial import cluster_by_distance, find_nearest_places
from skyledger.sources.datasets import DATASET_SCHEMAS
from tests import plain
from tests.helpers import NOW, assert_same_rows, make_dataframe, settings, values


def test_explode_range_fully_expands_long_ranges(spark):
    df = make_dataframe(
        spark, [{"last": last} for last in (1, 3, 4, 10)], {"last": "bigint"}
    )
    result_df = explode_range(df, F.lit(1), F.col("last"), "step", piece=3)
    assert values(result_df, "last", "step") == [
        (last, step + 1) for last in (1, 3, 4, 10) for step in range(last)
    ]


def test_join_lookup_distinguishes_null_and_empty_keys(spark):
    df = make_dataframe(
        spark, [{"key": key} for key in (None, "", "a")], {"key": "string"}
    )
    lookup_df = make_dataframe(
        spark,
        [{"key": None, "found": 1}, {"key": "", "found": 2}],
        {"key": "string", "found": "int"},
    )
    assert values(join_lookup(df, lookup_df, ["key"]), "key", "found") == [
        (None, 1),
        ("", 2),
        ("a", None),
    ]


@pytest.fixture(scope="module")
def numbers() -> list[dict]:
    rng = Random(0)
    rows = [
        {"key": "spread", "value": round(rng.gauss(0, 3) ** 3, 1)} for _ in range(400)
    ]
    rows += [{"key": "flat", "value": 0.1}] * 30 + [{"key": "single", "value": -4.0}]
    return rows + [
        {"key": "on the limit", "value": value} for value in [0.0] * 9 + [10.0]
    ]


@pytest.fixture
def number_rows(spark, numbers):
    """Yield `numbers` as a DataFrame, with coalescing disabled so the largest group spans several range partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_dataframe(spark, numbers, {"key": "string", "value": "double"})


def test_running_sum_includes_ties_and_preceding_partitions(numbers, number_rows):
    result_df = running_sum(number_rows, ["key"], ["value"], "value", "sum")
    groups = plain.group_rows(numbers, lambda row: row["key"])
    sums = (
        sum(
            other["value"]
            for other in groups[row["key"]]
            if other["value"] <= row["value"]
        )
        for row in numbers
    )
    assert_same_rows(
        result_df, (row | {"sum": total} for row, total in zip(numbers, sums))
    )


def test_order_statistics_are_exact(numbers, number_rows):
    percentiles = (1, 50, 95, 100)
    histogram_df = number_rows.groupBy("key", "value").agg(
        F.count("*").alias("frequency")
    )
    positions = {
        f"p{percentile}": percentile_position(percentile) for percentile in percentiles
    }
    expected = []
    for key, rows in plain.group_rows(numbers, lambda row: row["key"]).items():
        sorted_values = sorted(row["value"] for row in rows)
        expected.append(
            {"key": key}
            | {
                f"p{p}": sorted_values[math.ceil(len(rows) * p / 100) - 1]
                for p in percentiles
            }
        )
    assert_same_rows(
        compute_order_statistics(histogram_df, ["key"], positions), expected
    )


@pytest.mark.parametrize(
    "longest_local", [MAX_LOCAL_HISTOGRAM_SIZE, 1], ids=["in tasks", "across tasks"]
)
def test_sigma_clip_matches_python_reference(numbers, number_rows, longest_local):
    groups = plain.group_rows(numbers, lambda row: row["key"])
    result_df = sigma_clip(number_rows, "key", "value", longest_local=longest_local)
    expected = [
        (key, *plain.compute_sigma_clipped_stats([row["value"] for row in rows]))
        for key, rows in groups.items()
    ]
    assert_same_rows(result_df, (dict(zip(result_df.columns, row)) for row in expected))


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((350, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    edges_df = make_dataframe(
        spark,
        ({"source": a, "target": b} for a, b in edges),
        {"source": "bigint", "target": "bigint"},
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 400)
    ]
    assert values(connected_components(edges_df), "node", "component") == expected


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Return clusters of varying density: co-located, just too far apart to link, across longitude 180 and at a pole."""
    rng = Random(0)

    def make_cluster(
        count: int, lat: float, lon: float, span_degrees: float
    ) -> list[tuple[float, float]]:
        return [
            (
                lat + rng.uniform(0, span_degrees),
                (lon + rng.uniform(0, span_degrees) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = (
        make_cluster(12, 5, 5, 0)
        + make_cluster(40, 5, 5, 0.00003)
        + make_cluster(80, -20, 179.8, 0.4)
        + make_cluster(30, 40, 9, 3)
    )
    for step in range(4):
        points += make_cluster(40, 30 + 0.0435 * step, 60 + 0.0435 * step, 0.01)
    points += [(90 - rng.uniform(0, 0.1), rng.uniform(-180, 180)) for _ in range(20)]
    return {
        f"Place {i}": point for i, point in enumerate(rng.sample(points, len(points)))
    }


@pytest.fixture
def place_rows(spark, places):
    rows = [
        {"city": city, "lat": lat, "lon": lon} for city, (lat, lon) in places.items()
    ]
    return make_dataframe(
        spark, [*rows, {"city": "Nowhere", "lat": 5.0}], DATASET_SCHEMAS["places"]
    )


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_find_nearest_places_matches_brute_force(places, place_rows):
    expected = [
        (city, other, distance)
        for city, point in places.items()
        for distance, other in sorted(
            (haversine_metres(point, places[other]), other)
            for other in places
            if other != city
        )[:5]
        if distance <= 50_000
    ]
    assert values(
        find_nearest_places(place_rows, 5, 50_000), "city", "neighbour", "distance_m"
    ) == sorted(expected)


@pytest.mark.parametrize("direct", [16, 2])
def test_cluster_by_distance_matches_brute_force(places, place_rows, direct):
    cluster_by_city = {}
    for root_city in sorted(places):
        stack = [root_city]
        while stack:
            city = stack.pop()
            if city not in cluster_by_city:
                cluster_by_city[city] = root_city
                stack += [
                    other
                    for other in places
                    if haversine_metres(places[city], places[other]) <= 5_000
                ]
    assert values(
        cluster_by_distance(place_rows, 5_000, direct), "city", "group_city"
    ) == sorted(cluster_by_city.items())


def test_explode_cities_returns_all_cities_of_large_settings_file(spark):
    content = json.dumps({"cities": {f"Place {i}": "1,2" for i in range(50_000)}})
    files_df = make_dataframe(
        spark,
        [{"settings_id": 1, "content": content}],
        DATASET_SCHEMAS["settings_files"],
    )
    assert explode_cities(with_city_list(parse_settings(files_df))).count() == 50_000


def test_join_locations_as_of_uses_latest_usable_settings_file(spark):
    def make_settings_file(settings_id: int, hour: int, cities: str) -> dict:
        # The API key is a dummy value.
        content = f'{{"api_key": "made-up", "cities": {{{cities}}}}}'
        return {
            "settings_id": settings_id,
            "collector_id": 1,
            "saved_at": NOW.replace(hour=hour),
            "content": content,
        }

    files = [
        make_settings_file(1, 2, '"lost": "0"'),
        make_settings_file(2, 2, '"a": "1", "b": "2", "c": null, "a": "3"'),
        make_settings_file(3, 3, ""),
    ]
    as_of_rows = [
        {"collector_id": 1, "at": NOW.replace(hour=hour)} for hour in (1, 2, 4)
    ]
    result_df = join_locations_as_of(
        make_dataframe(
            spark, as_of_rows, {"collector_id": "bigint", "at": "timestamp_ntz"}
        ),
        make_dataframe(spark, files, DATASET_SCHEMAS["settings_files"]),
        cities_per_slice=2,
    )
    expected = [
        (NOW.replace(hour=hour), *city)
        for hour in (2, 4)
        for city in (("a", "3"), ("b", "2"), ("c", None))
    ]
    assert values(result_df, "at", "city_key", "coords") == expected
