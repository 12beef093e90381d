"""Per-group sigma clipping: iteratively remove outliers until none remain.

Groups are first aggregated into histograms, which reduces even the largest to a few thousand rows when values have
a fixed resolution. Small histograms are clipped to convergence within a single task. Large ones stay distributed
and take one Spark job per iteration.
"""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import join_lookup, with_group_aggregates
from skyledger.scratch import materialize

MAX_LOCAL_HISTOGRAM_SIZE = 100_000

# Prevents floating-point rounding from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-9
_CLIP_STATS_SCHEMA = {
    "total": "bigint",
    "kept": "bigint",
    "passes": "int",
    "mean": "double",
    "sd": "double",
}


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    num_sigmas: float = 3.0,
    longest_local: int = MAX_LOCAL_HISTOGRAM_SIZE,
) -> DataFrame:
    """Sigma-clip `value_col` and return summary statistics for each key.

    The result has the value counts before (`total`) and after (`kept`) clipping, the number of `passes` that removed
    outliers, and the `mean` and `sd` of the remaining values.
    """
    if num_sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could drop every value"
        )
    histogram_df = materialize(
        df.groupBy(key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("frequency")
        )
    )
    sizes_df = histogram_df.groupBy(key).agg(
        F.count("*").alias("length"), F.sum("frequency").alias("total")
    )
    large_groups_df = sizes_df.where(F.col("length") > longest_local).drop("length")
    if large_groups_df.isEmpty():
        return _clip_local(histogram_df, key, num_sigmas)
    local_stats_df = _clip_local(
        join_lookup(histogram_df, large_groups_df, [key], "left_anti"), key, num_sigmas
    )
    return local_stats_df.unionByName(
        _clip_distributed(
            join_lookup(histogram_df, large_groups_df, [key], "inner"), key, num_sigmas
        )
    )


def _clip_histogram(
    values: np.ndarray, frequencies: np.ndarray, num_sigmas: float
) -> tuple:
    total = frequencies.sum()
    for iteration in count():
        mean = np.average(values, weights=frequencies)
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=frequencies))
        is_outlier = np.abs(values - mean) > num_sigmas * stddev + _TOLERANCE
        if not is_outlier.any():
            return total, frequencies.sum(), iteration, mean, stddev
        values = values[~is_outlier]
        frequencies = frequencies[~is_outlier]


def _clip_local(histogram_df: DataFrame, key: str, num_sigmas: float) -> DataFrame:
    @F.pandas_udf(
        ", ".join(f"{name} {sql_type}" for name, sql_type in _CLIP_STATS_SCHEMA.items())
    )
    def clip(values: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_histogram(*group, num_sigmas) for group in zip(values, frequencies)],
            columns=list(_CLIP_STATS_SCHEMA),
        )

    bins_df = histogram_df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("value", "frequency"))).alias("bars")
    )
    return bins_df.select(
        key, clip("bars.value", "bars.frequency").alias("clipped")
    ).select(key, "clipped.*")


def _clip_distributed(
    histogram_df: DataFrame, key: str, num_sigmas: float
) -> DataFrame:
    value = F.col("value")
    frequency = F.col("frequency")
    deviation = F.abs(value - F.col("mean"))
    threshold = num_sigmas * F.col("sd") + _TOLERANCE
    converged_dfs = []
    for iteration in count():
        with_mean_df = with_group_aggregates(
            histogram_df,
            [key],
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        )
        stats_df = materialize(
            with_mean_df.groupBy(key, "total", "mean").agg(
                F.sum(frequency).alias("kept"),
                F.sqrt(
                    F.sum(deviation * deviation * frequency) / F.sum(frequency)
                ).alias("sd"),
                F.max(deviation).alias("farthest"),
            )
        )
        has_outliers = F.col("farthest") > threshold
        converged_dfs.append(
            stats_df.where(~has_outliers)
            .withColumn("passes", F.lit(iteration))
            .select(key, *_CLIP_STATS_SCHEMA)
        )
        unconverged_df = stats_df.where(has_outliers).select(key, "mean", "sd")
        if unconverged_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        histogram_df = materialize(
            histogram_df.join(unconverged_df, key)
            .where(deviation <= threshold)
            .drop("mean", "sd")
        )
