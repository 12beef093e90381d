"""Approximate daily statistics over the whole final table, computed from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.naming import batch_day
from skyledger.operators.readings import observation_date, filter_timestamped_rows
from skyledger.schema import MEASURE_FIELDS

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 registers: about 8 KB per day, with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def estimate_measure_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of each measure across all cities."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, QUANTILE_ACCURACY
        ).alias(name)
        for name in MEASURE_FIELDS
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        filter_timestamped_rows(history)
        .groupBy(observation_date())
        .agg(F.count("*").alias("row_count"), *estimates)
        .unpivot(
            ["obs_date", "row_count"], list(MEASURE_FIELDS), "measure", "estimates"
        )
        .select(
            "obs_date",
            "measure",
            "row_count",
            F.explode(percentile_map).alias("pct", "estimate"),
        )
        .select("obs_date", "measure", "pct", "row_count", "estimate")
    )


def build_reading_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of (`city`, `last_updated`) pairs for each batch day."""
    sketch = F.hll_sketch_agg(F.xxhash64("city", "last_updated"), DISTINCT_SKETCH_BITS)
    return history.groupBy(batch_day(F.col("batch_id")).alias("batch_day")).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_readings(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts using only the daily sketches."""
    # One row per day, so the window needs no partitioning.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("batch_day"))
    return sketches.select(
        "batch_day",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
    )
