"""Streaming weather tables: current conditions, sliding-window regional aggregates and gust alerts."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import hours_interval
from skyledger.functions.logic import is_one_of
from skyledger.operators.readings import (
    aggregate_by_city_hour,
    city_hour_window,
    filter_timestamped_rows,
    with_region,
)
from skyledger.schema import WEATHER_FIELDS
from skyledger.scratch import temporary_table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import tables
from skyledger.streaming.runner import create_checkpointed_writer

PERIOD_LENGTH, PERIOD_STEP = "6 hours", "3 hours"
STRONG_GUST_KPH = 50
EPISODE_GAP_HOURS = 2

_REGION_PERIOD_KEYS = ["country", "region", "period_start"]


def track_conditions(warehouse: Warehouse, rows: DataFrame) -> DataStreamWriter:
    """Maintain the latest reading for each city. Late or stale rows never replace a newer reading.

    The state is one row per city and does not grow over time, so it is kept in Spark's state store.
    """
    writer = create_checkpointed_writer(
        warehouse,
        _get_latest_per_city(filter_timestamped_rows(rows)),
        "track_conditions",
    ).outputMode("update")
    return writer.foreachBatch(partial(absorb_conditions, warehouse))


def absorb_conditions(warehouse: Warehouse, changed: DataFrame, epoch: int) -> None:
    """Process one micro-batch of `track_conditions`, writing only its cities to the next partition of a ring buffer.

    Before the buffer wraps around, its contents are merged into the current conditions table.
    """
    changes_table = warehouse.table(tables.CONDITION_CHANGES)
    changes_table.overwrite(changed.withColumn("epoch", F.lit(epoch)))
    if (epoch + 1) % tables.CHANGE_SLOTS == 0:
        warehouse.table(tables.CURRENT_CONDITIONS).overwrite(
            read_current_conditions(warehouse)
        )


def read_current_conditions(warehouse: Warehouse) -> DataFrame:
    """Read the current conditions maintained by `track_conditions`, one row per city."""
    snapshot_df, changes_df = (
        warehouse.table(spec).read()
        for spec in (tables.CURRENT_CONDITIONS, tables.CONDITION_CHANGES)
    )
    return _get_latest_per_city(snapshot_df.unionByName(changes_df))


def _get_latest_per_city(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("observed_at", "batch_id", *WEATHER_FIELDS)).alias("latest")
    return rows.groupBy("city").agg(latest).select("city", "latest.*")


def track_regions(
    warehouse: Warehouse, rows: DataFrame, places: DataFrame
) -> DataStreamWriter:
    """Maintain sliding-window aggregates per region. Late rows update their windows regardless of age."""
    return create_checkpointed_writer(warehouse, rows, "track_regions").foreachBatch(
        partial(absorb_into_periods, warehouse, places)
    )


def absorb_into_periods(
    warehouse: Warehouse, places: DataFrame, rows: DataFrame, epoch: int
) -> None:
    """Process one micro-batch of `track_regions`, skipping windows that this epoch has already updated."""
    table = warehouse.table(tables.REGION_PERIODS)
    windowed_df = filter_timestamped_rows(rows).select(
        "city",
        F.window("observed_at", PERIOD_LENGTH, PERIOD_STEP)["start"].alias(
            "period_start"
        ),
        F.lit(1).alias("row_count"),
        F.col("temperature_c").alias("temp_sum"),
        F.col("gust_kph").alias("max_gust_kph"),
        (F.col("precip_mm") > 0).cast("int").alias("wet_rows"),
        F.lit(epoch).alias("epoch"),
    )
    city_agg_df = windowed_df.groupBy("city", "period_start").agg(
        *_build_period_aggregations()
    )
    with temporary_table(
        with_region(city_agg_df, places)
        .groupBy(*_REGION_PERIOD_KEYS)
        .agg(*_build_period_aggregations())
    ) as incoming_df:
        existing_df = table.read(table.partitions_of(incoming_df))
        unapplied_df = incoming_df.join(
            existing_df.filter(F.col("epoch") >= epoch),
            _REGION_PERIOD_KEYS,
            "left_anti",
        )
        table.overwrite(
            existing_df.unionByName(unapplied_df)
            .groupBy(*_REGION_PERIOD_KEYS)
            .agg(*_build_period_aggregations())
        )


def _build_period_aggregations() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("row_count", "temp_sum", "wet_rows"))
    return [
        *sums,
        F.max("max_gust_kph").alias("max_gust_kph"),
        F.max("epoch").alias("epoch"),
    ]


def read_region_periods(warehouse: Warehouse) -> DataFrame:
    """Read the regional aggregates maintained by `track_regions`."""
    mean_temp = (F.col("temp_sum") / F.col("row_count")).alias("mean_temp_c")
    periods_df = warehouse.table(tables.REGION_PERIODS).read()
    return periods_df.select(
        *_REGION_PERIOD_KEYS, "row_count", mean_temp, "max_gust_kph", "wet_rows"
    )


def track_gusts(warehouse: Warehouse, rows: DataFrame) -> DataStreamWriter:
    """Maintain one alert per city and episode of strong gusts, extending and merging alerts as rows arrive."""
    gusts = filter_timestamped_rows(
        rows.filter(F.col("gust_kph") >= STRONG_GUST_KPH)
    ).select(*tables.GUSTS.columns)
    return create_checkpointed_writer(warehouse, gusts, "track_gusts").foreachBatch(
        partial(absorb_gusts, warehouse)
    )


def absorb_gusts(warehouse: Warehouse, gusts: DataFrame, epoch: int) -> None:
    """Process one micro-batch of `track_gusts`: append to the gusts table, then rebuild the affected alerts from it.

    These are the alerts for the same cities whose dates overlap or are adjacent to those of the new gusts. Duplicate
    gusts do not change any alert, and spans are written before their alerts and never deleted, so the micro-batch can
    be retried after a failure at any point.
    """
    gusts_table, alerts_table, spans_table = map(
        warehouse.table, (tables.GUSTS, tables.GUST_ALERTS, tables.ALERT_SPANS)
    )
    new_spans = [
        (date.fromisoformat(day),) * 2 for day in gusts_table.partitions_of(gusts)
    ]
    if not new_spans:
        return
    gusts_table.append(
        gusts.groupBy("city", "observed_at").agg(F.max("gust_kph").alias("gust_kph"))
    )

    span_days_df = spans_table.read().withColumn(
        "day", F.explode(F.sequence("start_date", "end_date"))
    )
    adjacent_spans = span_days_df.filter(
        is_one_of("day", _get_padded_span_dates(new_spans))
    ).groupBy("end_date")
    affected_spans = new_spans + [
        (start, end) for end, start in adjacent_spans.agg(F.min("start_date")).collect()
    ]
    end_dates = {str(end) for _, end in affected_spans}
    cities_df = gusts.select("city").distinct()

    episodes_df = sessionize_gusts(
        gusts_table.read(_get_padded_span_dates(affected_spans)).join(
            cities_df, "city", "left_semi"
        )
    )
    date_cols = {
        "start_date": F.col("started_at").cast("date"),
        "end_date": F.col("ended_at").cast("date"),
    }
    with temporary_table(
        episodes_df.withColumns(date_cols).filter(is_one_of("end_date", end_dates))
    ) as rebuilt_df:
        spans_table.overwrite(
            spans_table.read().union(rebuilt_df.select(*date_cols)).distinct()
        )
        unchanged_df = alerts_table.read(end_dates).join(cities_df, "city", "left_anti")
        alerts_table.replace(
            unchanged_df.unionByName(rebuilt_df.drop(*date_cols)), end_dates
        )


def _get_padded_span_dates(spans: list[tuple[date, date]]) -> set[str]:
    """Return the dates in these spans plus one day on each side, since an episode can cross midnight."""
    ordinals = {
        ordinal
        for start, end in spans
        for ordinal in range(start.toordinal() - 1, end.toordinal() + 2)
    }
    return {
        str(date.fromordinal(ordinal))
        for ordinal in ordinals
        if ordinal <= date.max.toordinal()
    }


def sessionize_gusts(gusts: DataFrame) -> DataFrame:
    """Group each city's gusts into episodes separated by gaps of more than EPISODE_GAP_HOURS.

    Such a gap cannot occur within a clock hour, so gusts are pre-aggregated by hour before they are sorted.
    """
    hourly_df = aggregate_by_city_hour(
        gusts,
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("ended_at"),
        F.count_distinct("observed_at").alias("gust_times"),
        F.max("gust_kph").alias("peak_gust_kph"),
    )
    gap = F.col("started_at") - F.lag("ended_at").over(city_hour_window())
    return (
        hourly_df.withColumn("follows_pause", gap > hours_interval(EPISODE_GAP_HOURS))
        .withColumn("episode", F.count_if("follows_pause").over(city_hour_window()))
        .groupBy("city", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("gust_times").alias("gust_times"),
            F.max("peak_gust_kph").alias("peak_gust_kph"),
        )
        .drop("episode")
    )
