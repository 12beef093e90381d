"""Exact spatial searches whose cost stays linear however densely the places are clustered.

A fixed-size grid would compare every pair of places in a dense cell, so both searches use smaller cells (cubes)
in dense regions. Places are rows of `city`, `lat` and `lon`; rows without coordinates are ignored.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import connected_components
from skyledger.operators.groups import top_n_per_key, join_lookup, with_group_aggregates
from skyledger.scratch import materialize

# Two boxes are compared point by point if neither holds more than this many points; otherwise both are subdivided.
MAX_DIRECT_COMPARISON_POINTS = 16

# A cube with more places than this is split across several areas.
PLACES_PER_AREA = 1_000

# Distances are rounded, so two that compare as equal can differ by up to a metre.
_ROUNDING_TOLERANCE_M = 1.001


def find_nearest_places(places: DataFrame, count: int, radius_m: int) -> DataFrame:
    """Find each place's `count` nearest neighbours within `radius_m`, breaking ties by ascending name.

    Returns `city`, `neighbour`, `distance_m` and `ranking`. Any enclosing cube with more than `count` places
    gives an upper bound on the distance to a place's neighbours. The tightest bound selects the grid level
    to search, where at most 27 cubes need to be probed.
    """
    points_df = _to_points(places)
    max_radius = radius_m + _ROUNDING_TOLERANCE_M
    finest_level = int(math.log2(max_radius))
    side = max_radius / F.pow(F.lit(2.0), "level")
    point = F.col("point")

    def explode_grid_levels(rows: DataFrame) -> DataFrame:
        levels_df = rows.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(finest_level)))
        )
        return levels_df.withColumn("cube", geo.grid_cell(point, side))

    # Among places with identical coordinates, only the first `count` + 1 by name can be nearest neighbours.
    candidates_df = explode_grid_levels(
        top_n_per_key(points_df, ["point"], [F.col("city")], count + 1).drop("ranking")
    )
    dense_cubes_df = (
        candidates_df.groupBy("level", "cube")
        .agg(F.count("*").alias("places"), geo.bounding_box(point).alias("box"))
        .filter(F.col("places") > count)
    )
    search_radius = F.least(
        F.min(geo.max_distance_to_box(point, F.col("box"))) + _ROUNDING_TOLERANCE_M,
        F.lit(max_radius),
    )
    queries_df = (
        join_lookup(explode_grid_levels(points_df), dense_cubes_df, ["level", "cube"])
        .groupBy("city", "point")
        .agg(search_radius.alias("reach"))
        .withColumn("level", F.floor(F.log2(max_radius / F.col("reach"))).cast("int"))
    )
    pairs_df = (
        _explode_nearby_cubes(queries_df, point, point, F.col("reach"), side)
        .join(
            candidates_df.withColumnsRenamed({"city": "neighbour", "point": "other"}),
            ["level", "cube"],
        )
        .select(
            "city",
            "neighbour",
            geo.distance_m(point, F.col("other")).alias("distance_m"),
        )
        .filter(
            (F.col("city") != F.col("neighbour")) & (F.col("distance_m") <= radius_m)
        )
    )
    return top_n_per_key(
        pairs_df, ["city"], [F.col("distance_m"), F.col("neighbour")], count
    )


def assign_areas(places: DataFrame, radius_m: int) -> DataFrame:
    """Assign each `city` an `area` id, shared by most places within `radius_m` except in very dense regions."""
    # With cubes ten times as wide as the radius, few nearby pairs straddle a cube boundary.
    gridded_df = _to_points(places).select(
        "city",
        geo.grid_cell(F.col("point"), 10 * (radius_m + _ROUNDING_TOLERANCE_M)).alias(
            "cube"
        ),
    )
    bucket_counts_df = with_group_aggregates(
        gridded_df, ["cube"], F.ceil(F.count("*") / PLACES_PER_AREA).alias("shares")
    )
    return bucket_counts_df.groupBy("city").agg(
        F.min(F.xxhash64("cube", F.pmod(F.xxhash64("city"), "shares"))).alias("area")
    )


def cluster_by_distance(
    places: DataFrame,
    max_link_m: int,
    max_direct_points: int = MAX_DIRECT_COMPARISON_POINTS,
) -> DataFrame:
    """Cluster places by single linkage within `max_link_m`, returning `city` and its cluster's minimum, `group_city`.

    All places in a cube whose diagonal is the maximum link distance are connected, so each cube is collapsed
    into a single node and only the edges between cubes have to be found.
    """
    if max_link_m < 1:
        raise ValueError("Links must be at least one metre long")
    side = (
        2
        * geo.EARTH_RADIUS_M
        * math.sin(max_link_m / (2 * geo.EARTH_RADIUS_M))
        / math.sqrt(3)
    )
    gridded_df = _to_points(places).withColumn(
        "cube", geo.grid_cell(F.col("point"), side)
    )
    points_df = materialize(
        with_group_aggregates(gridded_df, ["cube"], F.min("city").alias("node"))
    )
    components_df = connected_components(
        _find_cross_cube_edges(
            points_df.drop("city").distinct(), side, max_link_m, max_direct_points
        )
    )
    return points_df.join(components_df, "node", "left").select(
        "city", F.coalesce("component", "node").alias("group_city")
    )


def _to_points(places: DataFrame) -> DataFrame:
    return places.dropna(subset=["lat", "lon"]).select(
        "city", geo.to_cartesian(F.col("lat"), F.col("lon")).alias("point")
    )


def _explode_nearby_cubes(
    rows: DataFrame,
    low: Column,
    high: Column,
    radius: Column | float,
    side: Column | float,
) -> DataFrame:
    """Explode each row into one per `cube` within `radius` of the bounding box from `low` to `high`."""
    for axis in geo.AXES:
        indexes = F.sequence(
            F.floor((low[axis] - radius) / side), F.floor((high[axis] + radius) / side)
        )
        rows = rows.withColumn(axis, F.explode(indexes))
    return rows.withColumn("cube", geo.build_vector(F.col)).drop(*geo.AXES)


def _find_cross_cube_edges(
    points_df: DataFrame, side: float, max_link_m: int, max_direct_points: int
) -> DataFrame:
    """Return the node pairs that have at least one pair of points within `max_link_m` of each other.

    A pair of cubes is resolved if their sampled points contain a link, if the samples cover all their points, or if
    their bounding boxes are too far apart. Unresolved pairs are subdivided into octants and compared again.
    """
    a, b = F.col("a"), F.col("b")
    search_radius = max_link_m + _ROUNDING_TOLERANCE_M / 2
    cubes_df = _summarise_cubes(points_df, side, max_direct_points)
    probes_df = _explode_nearby_cubes(
        cubes_df.select("summary").toDF("a"),
        a["box"]["low"],
        a["box"]["high"],
        search_radius,
        2 * side,
    )
    pairs_df = probes_df.join(cubes_df.toDF("cube", "b"), "cube").filter(
        a["node"] < b["node"]
    )

    edge_dfs = []
    while True:
        is_linked = F.exists(
            a["sample"],
            lambda p: F.exists(
                b["sample"], lambda q: geo.distance_m(p, q) <= max_link_m
            ),
        )
        compared_df = materialize(
            pairs_df.filter(
                geo.min_distance_between_boxes(a["box"], b["box"]) <= search_radius
            ).select(
                a["node"].alias("source"),
                b["node"].alias("target"),
                a["cube"].alias("source_cube"),
                b["cube"].alias("target_cube"),
                is_linked.alias("linked"),
                (a["is_whole"] & b["is_whole"]).alias("exhausted"),
            )
        )
        edge_dfs.append(compared_df.filter("linked").select("source", "target"))
        unresolved_df = compared_df.filter("NOT linked AND NOT exhausted").join(
            edge_dfs[-1], ["source", "target"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)

        cubes_to_split_df = unresolved_df.select(
            F.explode(F.array("source_cube", "target_cube")).alias("cube")
        )
        side /= 2
        points_df = points_df.join(cubes_to_split_df, "cube", "left_semi").withColumn(
            "cube", geo.grid_cell(F.col("point"), side)
        )
        points_df = materialize(points_df)
        octants_df = _summarise_cubes(points_df, side, max_direct_points)
        pairs_df = unresolved_df.join(
            octants_df.toDF("source_cube", "a"), "source_cube"
        )
        pairs_df = pairs_df.join(octants_df.toDF("target_cube", "b"), "target_cube")


def _summarise_cubes(points_df: DataFrame, side: float, sample_size: int) -> DataFrame:
    """Return each cube's `parent` (twice the side length) and a `summary` with its bounding box and sampled points."""
    point = F.col("point")
    boxes_df = points_df.groupBy("node", "cube").agg(
        geo.bounding_box(point).alias("box"),
        (F.count("*") <= sample_size).alias("is_whole"),
    )
    sampled_points_df = top_n_per_key(
        points_df.withColumn("lot", F.xxhash64(point)),
        ["cube"],
        [F.col("lot")],
        sample_size,
    )
    samples_df = sampled_points_df.groupBy("cube").agg(
        F.collect_list(point).alias("sample")
    )
    return boxes_df.join(samples_df, "cube").select(
        geo.grid_cell(F.col("box")["low"], 2 * side).alias("parent"),
        F.struct("node", "cube", "box", "is_whole", "sample").alias("summary"),
    )
