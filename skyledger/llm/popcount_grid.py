"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using a grid-based range join.

Each fingerprint is split into segments whose popcounts form the coordinates of a grid point. Flipping a bit moves the
point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Two points are within a given distance if and only if some cell is within half that distance of both. Each
fingerprint is therefore replicated to all cells within half the distance, and candidate pairs that share a cell are
verified by exact Hamming distance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import repartition_for_parallelism
from skyledger.scratch import materialize

# Maximum number of fingerprints at one point before the surrounding cells are subdivided.
SKEW_THRESHOLD = 64

_ALTERNATING_BIT_MASK = 0x5555_5555_5555_5555
_NO_CELL = -1


@dataclass(frozen=True)
class Grid:
    """A popcount grid that encodes each cell as a single integer, with one digit per coordinate.

    With 32 segments, about 1 in 5e10 random pairs falls within two steps, so even tens of billions of fingerprints
    yield about one false positive each. Fewer segments mean less replication but more candidate pairs.
    """

    segments: int = 32

    def __post_init__(self):
        if self.segments not in (1, 2, 4, 8, 16, 32):
            raise ValueError("A fingerprint is cut into 1, 2, 4, 8, 16 or 32 segments")

    @property
    def _bits(self) -> int:
        return 64 // self.segments

    @property
    def _strides(self) -> list[int]:
        return [(self._bits + 1) ** axis for axis in range(self.segments)]

    def point(self, fingerprint: Column) -> Column:
        """Return the cell whose coordinates are the popcounts of the fingerprint's segments."""

        def add_digit(cell: Column, axis: Column) -> Column:
            shifted = F.call_function("shiftleft", fingerprint, axis * self._bits)
            return cell * (self._bits + 1) + F.bit_count(
                F.shiftrightunsigned(shifted, 64 - self._bits)
            )

        return F.aggregate(
            F.lit(list(range(self.segments))), F.lit(0).cast("bigint"), add_digit
        )

    def reach(self, df: DataFrame, cell_column: str, radius: int) -> DataFrame:
        """Replicate each row to every cell within `radius` of `cell_column`. Rows without a cell are not replicated."""
        cell, offset = F.col(cell_column), F.col("move")
        offsets = F.lit(
            [0, *self._strides, *(-stride for stride in self._strides)]
        ).cast("array<bigint>")
        coordinate = F.call_function(
            "div", cell, F.greatest(F.abs(offset), F.lit(1))
        ) % (self._bits + 1)
        in_bounds = (offset == 0) | (
            coordinate != F.when(offset > 0, self._bits).otherwise(0)
        )
        for step in range(radius):
            exploded = df.withColumn(
                "move",
                F.explode(F.when(cell == _NO_CELL, F.lit([0])).otherwise(offsets)),
            )
            df = (
                exploded.filter(in_bounds)
                .withColumn(cell_column, cell + offset)
                .drop("move")
            )
            df = df.distinct() if step else df
        return df


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    grid: Grid = Grid(),
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return all pairs of distinct `fingerprint` values within Hamming distance `max_distance`, as `source` < `target`.

    When more than `skew_threshold` fingerprints share a point, the surrounding cells are subdivided by a secondary grid
    built with alternating bits flipped. Flipping preserves distances, so no pair is lost. With 32 segments, the two
    points uniquely identify a fingerprint, so the number of rows per join key is bounded for any input.
    """
    if max_distance < 0:
        raise ValueError("A distance cannot be negative")
    fingerprint = F.col("fingerprint")
    target_radius = max_distance // 2
    source_radius = (max_distance + 1) // 2
    deduplicated = fingerprints.select(fingerprint).dropna().distinct()
    points = materialize(deduplicated.withColumn("cell", grid.point(fingerprint)))
    skewed_cells = (
        points.groupBy("cell")
        .count()
        .filter(F.col("count") > skew_threshold)
        .select("cell", F.lit(True).alias("divided"))
    )
    subdivided_cells = materialize(
        grid.reach(skewed_cells, "cell", source_radius).distinct()
    )
    secondary_point = F.when(
        F.col("divided"), grid.point(fingerprint.bitwiseXOR(_ALTERNATING_BIT_MASK))
    ).otherwise(_NO_CELL)

    def replicate(radius: int, output_column: str) -> DataFrame:
        cells = grid.reach(
            repartition_for_parallelism(points, "fingerprint"), "cell", radius
        ).join(subdivided_cells, "cell", "left")
        subcells = grid.reach(
            cells.select("cell", secondary_point.alias("part"), fingerprint),
            "part",
            radius,
        )
        return subcells.repartition("cell", "part").withColumnRenamed(
            "fingerprint", output_column
        )

    source, target = F.col("source"), F.col("target")
    candidates = replicate(source_radius, "source").join(
        replicate(target_radius, "target").hint("merge"), ["cell", "part"]
    )
    verified = candidates.filter(
        (source < target) & (F.bit_count(source.bitwiseXOR(target)) <= max_distance)
    )
    return verified.select(source, target).distinct()
