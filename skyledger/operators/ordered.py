"""Running aggregates and exact order statistics for groups that are too large for one task.

An ordered window sorts all rows of a key on one core. These operators first range-partition the rows into ranges
of roughly equal size, regardless of the value distribution. Rows are sorted only within their range, and a second,
small window over per-range totals adds the contribution of preceding ranges. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of
from skyledger.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def _with_range_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add an ascending range partition id. Boundaries are sampled, so the result is materialized to keep ids stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add `_earlier`, the aggregate of the key's preceding ranges, and `_within`, this range's running aggregate."""
    partitioned_df = _with_range_id(df, [*keys, *order])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_agg_df = (
        partitioned_df.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(agg_func(value_col).alias("_earlier"))
        .withColumn("_earlier", agg_func("_earlier").over(preceding_window))
    )
    running_agg = agg_func(value_col).over(
        Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(*order)
    )
    return (
        partitioned_df.join(preceding_agg_df, [*keys, _RANGE_ID_COLUMN])
        .withColumn("_within", running_agg)
        .drop(_RANGE_ID_COLUMN)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value_col` per key, including rows tied with the current row."""
    partials_df = _with_running_aggregates(df, keys, order, F.sum, value_col)
    return partials_df.withColumn(
        output_col, F.zeroifnull("_earlier") + F.col("_within")
    ).drop("_earlier", "_within")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of `value_col` per key, ignoring nulls and including rows tied with the current row."""
    partials_df = _with_running_aggregates(df, keys, order, F.max, value_col)
    return partials_df.withColumn(output_col, F.greatest("_earlier", "_within")).drop(
        "_earlier", "_within"
    )


def percentile_position(percent: int) -> Callable[[Column], Column]:
    """Return a function that computes a percentile's nearest-rank position among n values using integer arithmetic."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


# The two middle positions among n values, which coincide if n is odd.
MEDIAN_POSITIONS = {
    "lower_middle": percentile_position(50),
    "upper_middle": lambda n: F.shiftright(n, 1) + 1,
}


def compute_order_statistics(
    histogram_df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Callable[[Column], Column]],
    *agg_exprs: Column
) -> DataFrame:
    """Compute each key's exact values at `positions` in ascending order, plus any aggregates in `agg_exprs`.

    `histogram_df` has one row per key and `value`, with its `frequency`. Each position is 1-based and is a function
    of the key's value count. Per-range totals identify the ranges containing a position, and only those are sorted.
    """
    partitioned_df = _with_range_id(histogram_df, [*keys, "value"])
    key_window = Window.partitionBy(*keys)
    range_stats_df = partitioned_df.groupBy(*keys, _RANGE_ID_COLUMN).agg(
        F.sum("frequency").alias("_size")
    )
    range_stats_df = range_stats_df.withColumns(
        {
            "_total": F.sum("_size").over(key_window),
            "_earlier": F.sum("_size").over(key_window.orderBy(_RANGE_ID_COLUMN))
            - F.col("_size"),
        }
    )
    offsets = {
        name: position_func(F.col("_total")) - F.col("_earlier")
        for name, position_func in positions.items()
    }
    in_range = {
        name: offset.between(1, F.col("_size")) for name, offset in offsets.items()
    }
    stat_exprs = (
        F.min(
            F.when(in_range[name] & (F.col("_reached") >= offset), F.col("value"))
        ).alias(name)
        for name, offset in offsets.items()
    )
    order_stats_df = (
        partitioned_df.join(
            range_stats_df.filter(any_of(in_range.values())), [*keys, _RANGE_ID_COLUMN]
        )
        .withColumn(
            "_reached",
            F.sum("frequency").over(
                Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy("value")
            ),
        )
        .groupBy(*keys)
        .agg(*stat_exprs)
    )
    return (
        partitioned_df.groupBy(*keys)
        .agg(*agg_exprs)
        .join(order_stats_df, list(keys), "left")
        if agg_exprs
        else order_stats_df
    )
