"""Pre-load reports that compare staged rows with historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.batches import (
    collect_batch_ids,
    filter_by_batch_ids,
    sum_by_batch,
)
from skyledger.operators.groups import join_lookup
from skyledger.operators.ordered import running_sum
from skyledger.operators.readings import distinct_readings
from skyledger.schema import MEASURE_FIELDS
from skyledger.scratch import materialize


def preview_load(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Count the final table rows that overwriting each staged batch would leave unchanged, add and remove.

    Duplicate rows are matched one-to-one. Only history rows belonging to the staged batches are read.
    """
    stored = filter_by_batch_ids(history, collect_batch_ids(staged))
    combined = staged.withColumn("is_staged", F.lit(True)).unionByName(
        stored.withColumn("is_staged", F.lit(False))
    )
    row_counts = combined.groupBy(*staged.columns).agg(
        F.count_if("is_staged").alias("staged_rows"),
        F.count_if(~F.col("is_staged")).alias("stored_rows"),
    )
    staged_rows = F.col("staged_rows")
    stored_rows = F.col("stored_rows")
    unchanged_rows = F.col("unchanged_rows")
    matched_count = F.least(staged_rows, stored_rows).alias("unchanged_rows")
    change_type = (
        F.when(stored_rows == 0, "new")
        .when(unchanged_rows == F.greatest(staged_rows, stored_rows), "identical")
        .otherwise("changed")
    )
    return sum_by_batch(
        [row_counts.select("batch_id", staged_rows, stored_rows, matched_count)]
    ).withColumns(
        {
            "added_rows": staged_rows - unchanged_rows,
            "removed_rows": stored_rows - unchanged_rows,
            "verdict": change_type,
        }
    )


def compute_temperature_anomalies(
    staged: DataFrame, history: DataFrame, min_readings: int = 5
) -> DataFrame:
    """Score each staged temperature against the historical baseline for its city and hour of day, if one exists."""
    hour_of_day = F.hour("observed_at").alias("hour_of_day")
    has_baseline = (F.count("temperature_c") >= min_readings) & (
        F.min("temperature_c") < F.max("temperature_c")
    )
    baselines = (
        distinct_readings(history)
        .groupBy("city", hour_of_day)
        .agg(
            F.avg("temperature_c").alias("normal_c"),
            F.stddev_samp("temperature_c").alias("spread_c"),
            has_baseline.alias("has_norm"),
        )
        .filter("has_norm")
    )
    anomaly = F.col("temperature_c") - F.col("normal_c")
    return (
        join_lookup(
            distinct_readings(staged).select("*", hour_of_day),
            baselines,
            ["city", "hour_of_day"],
        )
        .withColumns(
            {"anomaly_c": anomaly, "z_score": F.try_divide(anomaly, F.col("spread_c"))}
        )
        .select(
            "city", "observed_at", "temperature_c", "normal_c", "anomaly_c", "z_score"
        )
    )


def compute_distribution_drift(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and mean shift from the history per staged batch and measure.

    Between consecutive batch values, the batch CDF is constant and the history CDF is non-decreasing, so the maximum
    difference occurs at or just below a batch value. The history CDF is therefore computed once and looked up
    at those points, rather than merged with every batch.
    """
    batch_keys = ["batch_id", "measure"]
    batch_counts = _build_histogram(staged, ["batch_id"], "in_batch")
    history_counts = _build_histogram(history, [], "in_history")

    points = history_counts.join(
        batch_counts.select("measure", "value").distinct(), ["measure", "value"], "full"
    ).fillna(0, "in_history")
    history_cumulative = running_sum(
        points, ["measure"], ["value"], "in_history", "history_so_far"
    )
    batch_cumulative = running_sum(
        batch_counts, batch_keys, ["value"], "in_batch", "batch_so_far"
    )
    history_totals = _totals(history_counts, ["measure"], "in_history", "history")

    def cdf_distance(batch_count: Column, history_count: Column) -> Column:
        return F.abs(
            batch_count / F.col("batch_rows") - history_count / F.col("history_rows")
        )

    distance_at = cdf_distance(F.col("batch_so_far"), F.col("history_so_far"))
    distance_below = cdf_distance(
        F.col("batch_so_far") - F.col("in_batch"),
        F.col("history_so_far") - F.col("in_history"),
    )
    return (
        batch_cumulative.join(history_cumulative, ["measure", "value"])
        .join(_totals(batch_counts, batch_keys, "in_batch", "batch"), batch_keys)
        .join(history_totals, "measure", "left")
        .groupBy(*batch_keys, "batch_rows")
        .agg(
            F.max(F.greatest(distance_at, distance_below)).alias("distance"),
            F.max(F.col("batch_mean") - F.col("history_mean")).alias("mean_shift"),
        )
    )


def _build_histogram(df: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    measures = df.select(
        *keys, *(F.col(name).cast("double") for name in MEASURE_FIELDS)
    )
    values = measures.unpivot(keys, list(MEASURE_FIELDS), "measure", "value").filter(
        F.col("value").isNotNull()
    )
    return materialize(
        values.groupBy(*keys, "measure", "value").agg(F.count("*").alias(count_column))
    )


def _totals(
    histogram: DataFrame, keys: list[str], count_column: str, prefix: str
) -> DataFrame:
    row_count = F.sum(count_column)
    mean = F.sum(F.col("value") * F.col(count_column)) / row_count
    return histogram.groupBy(*keys).agg(
        row_count.alias(f"{prefix}_rows"), mean.alias(f"{prefix}_mean")
    )
