"""Geospatial column expressions.

Locations are Earth-centred Cartesian points in metres, so the antimeridian and the poles need no special handling.
Euclidean distance increases with great-circle distance and never exceeds it, so searching the grid cells around
a point cannot miss a match.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def build_vector(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return F.struct(*(component_fn(axis).alias(axis) for axis in AXES))


def to_cartesian(lat: Column, lon: Column) -> Column:
    lat, lon = F.radians(lat), F.radians(lon)
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return build_vector(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    half_chord = _euclidean_norm(a[axis] - b[axis] for axis in AXES) / (
        2 * EARTH_RADIUS_M
    )
    return F.floor(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0))) + 0.5)


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the cell containing a point, in a cubic grid with edge length `cell_size`."""
    return build_vector(lambda axis: F.floor(point[axis] / cell_size))


def bounding_box(point: Column) -> Column:
    """Aggregate points into the `low` and `high` corners of their axis-aligned bounding box."""
    low = build_vector(lambda axis: F.min(point[axis]))
    high = build_vector(lambda axis: F.max(point[axis]))
    return F.struct(low.alias("low"), high.alias("high"))


def max_distance_to_box(point: Column, box: Column) -> Column:
    """Return an upper bound on the Euclidean distance from `point` to any point in the box."""
    return _euclidean_norm(
        F.greatest(point[axis] - box["low"][axis], box["high"][axis] - point[axis])
        for axis in AXES
    )


def min_distance_between_boxes(a: Column, b: Column) -> Column:
    """Return a lower bound on the Euclidean distance between any point in box `a` and any point in box `b`."""
    return _euclidean_norm(
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
