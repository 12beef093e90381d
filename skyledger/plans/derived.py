"""Tables derived from the final table, updated incrementally by rewriting only the dates affected by new batches."""

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import meanwhile
from skyledger.operators.batches import collect_batch_ids, filter_by_batch_ids
from skyledger.operators.groups import aggregate_by_day, collect_distinct_values
from skyledger.operators.readings import (
    distinct_readings,
    has_valid_time,
    observation_date,
    filter_timestamped_rows,
)
from skyledger.schema import FINAL_SCHEMA, WEATHER_FIELDS
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse


def build_readings(warehouse: Warehouse, final_df: DataFrame) -> None:
    """Build the keyed readings table from the final table's rows, with one reading per city and observation time."""
    with _upsert_untimed_in_background(warehouse, final_df):
        candidates_df = _to_merge_candidates(
            filter_timestamped_rows(final_df).withColumn("change", F.lit("kept")),
            arriving=False,
        )
        warehouse.table(tables.KEYED_READINGS).overwrite(
            _select_latest_readings(candidates_df), clustered=True
        )


def merge_readings(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Upsert staged rows into the keyed readings table, inserting new keys and updating superseded readings.

    The highest batch id takes precedence, so replaying an old batch never overwrites a newer one. Within a batch,
    staged rows override stored rows so that corrections apply; remaining ties go to the greatest field values.
    """
    readings_table = warehouse.table(tables.KEYED_READINGS)
    with _upsert_untimed_in_background(warehouse, staged_df):
        incoming_df = filter_timestamped_rows(staged_df).withColumn(
            "change", F.lit(None).cast("string")
        )
        existing_df = readings_table.read(readings_table.partitions_of(incoming_df))
        candidates_df = _to_merge_candidates(existing_df, arriving=False).unionByName(
            _to_merge_candidates(incoming_df, arriving=True)
        )
        readings_table.overwrite(_select_latest_readings(candidates_df), clustered=True)


def _upsert_untimed_in_background(
    warehouse: Warehouse, df: DataFrame
) -> AbstractContextManager[None]:
    missing_timestamp_table = warehouse.table(tables.MISSING_TIMESTAMP)
    return meanwhile(
        warehouse.spark,
        missing_timestamp_table.upsert,
        df.filter(~has_valid_time()),
        list(FINAL_SCHEMA),
    )


def _to_merge_candidates(df: DataFrame, arriving: bool) -> DataFrame:
    """Pack each row into a struct whose sort order defines merge precedence."""
    candidate = F.struct(
        "batch_id", F.lit(arriving).alias("arriving"), *WEATHER_FIELDS, "change"
    )
    return df.select("city", "observed_at", candidate.alias("candidate"))


def _select_latest_readings(candidates_df: DataFrame) -> DataFrame:
    """Return the highest-precedence row per city and observation time, clustered by date."""
    aggregates = (
        F.max("candidate").alias("winner"),
        F.bool_and("candidate.arriving").alias("is_new"),
    )
    latest_df = aggregate_by_day(
        candidates_df, observation_date(), ["city", "observed_at"], *aggregates
    )
    change = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("arriving"), "updated")
        .otherwise(F.col("change"))
    )
    return latest_df.select("city", "observed_at", "winner.*", "is_new").withColumn(
        "change", change
    )


def build_summary(warehouse: Warehouse, final_df: DataFrame) -> None:
    """Build the daily summary and the index that maps each batch to its observation dates."""
    warehouse.table(tables.BATCH_DATES).overwrite(_get_batch_dates(final_df))
    warehouse.table(tables.DAILY_SUMMARY).overwrite(summarise_days(final_df))


def refresh_summary(
    warehouse: Warehouse, final_df: DataFrame, batch_ids: Collection[str]
) -> None:
    """Incrementally refresh the daily summary after the given batches were loaded or replaced in `final_df`.

    The index retains every date on which a batch has ever had readings. It identifies the dates to rewrite, including
    those affected only by replaced rows, and the few batches needed to recompute them. Every batch loaded since
    `build_summary` must therefore be passed to this function.
    """
    index_table = warehouse.table(tables.BATCH_DATES)
    incoming_dates_df = _get_batch_dates(filter_by_batch_ids(final_df, batch_ids))
    index_table.append(
        incoming_dates_df.join(
            index_table.read(), incoming_dates_df.columns, "left_anti"
        )
    )

    index_df = index_table.read()
    affected_dates = collect_distinct_values(
        filter_by_batch_ids(index_df, batch_ids), F.col("obs_date")
    )
    is_affected_date = F.col("obs_date").isin(*affected_dates)
    source_df = filter_by_batch_ids(
        final_df, collect_batch_ids(index_df.filter(is_affected_date))
    )
    warehouse.table(tables.DAILY_SUMMARY).replace(
        summarise_days(source_df).filter(is_affected_date), affected_dates
    )


def _get_batch_dates(df: DataFrame) -> DataFrame:
    return filter_timestamped_rows(df).select("batch_id", observation_date()).distinct()


def summarise_days(df: DataFrame) -> DataFrame:
    """Compute the reading count and the minimum, maximum and mean temperature per city and date."""
    return (
        distinct_readings(df)
        .groupBy("city", observation_date())
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
            F.avg("temperature_c").alias("mean_temp_c"),
        )
    )
