"""Tests for the shuffles and file layout of keyed readings, run with reduced per-task limits."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import groups
from skyledger.plans import derived
from skyledger.queries import upkeep
from skyledger.schema import FINAL_SCHEMA
from skyledger.sources import tables
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    list_data_files,
    get_executed_plan,
    make_final_row,
    make_dataframe,
    values,
)

MAX_ROWS_PER_TASK = 100
LARGE_DAY_ROWS = [make_final_row(city=f"City {i}") for i in range(300)]
SMALL_DAY_ROWS = [
    make_final_row(city=f"City {i}", last_updated="1969-12-31 23:59") for i in range(20)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "GROUPS_PER_TASK", MAX_ROWS_PER_TASK)


def test_each_write_shuffles_once_and_scales_file_count_with_partition_size(
    spark, warehouse, monkeypatch
):
    readings_table = warehouse.table(tables.KEYED_READINGS)
    plans = []
    original_arranged = readings_table._arranged

    def spy_arranged(*args):
        plans.append(get_executed_plan(original_arranged(*args)))
        return original_arranged(*args)

    monkeypatch.setattr(readings_table, "_arranged", spy_arranged)
    derived.build_readings(
        warehouse, make_dataframe(spark, LARGE_DAY_ROWS + SMALL_DAY_ROWS, FINAL_SCHEMA)
    )
    derived.merge_readings(
        warehouse,
        make_dataframe(spark, [LARGE_DAY_ROWS[0], SMALL_DAY_ROWS[0]], FINAL_SCHEMA),
    )
    assert readings_table.read().count() == len(LARGE_DAY_ROWS + SMALL_DAY_ROWS)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert (
        len(list_data_files(f"{readings_table.location}/obs_date=2024-03-05"))
        >= len(LARGE_DAY_ROWS) / MAX_ROWS_PER_TASK
    )
    assert len(list_data_files(f"{readings_table.location}/obs_date=1969-12-31")) == 1


def test_hot_merge_key_does_not_skew_partitions(spark, warehouse, monkeypatch):
    conflicting_rows = [
        make_final_row(temperature_c=float(temp_c)) for temp_c in range(500)
    ]
    skewed_df = make_dataframe(spark, LARGE_DAY_ROWS + conflicting_rows, FINAL_SCHEMA)
    partition_sizes = []
    original_repartition = type(skewed_df).repartitionById

    def spy_repartition(*args):
        repartitioned_df = original_repartition(*args)
        partition_sizes.extend(
            values(repartitioned_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return repartitioned_df

    monkeypatch.setattr(type(skewed_df), "repartitionById", spy_repartition)
    derived.build_readings(warehouse, skewed_df)
    derived.merge_readings(
        warehouse, make_dataframe(spark, conflicting_rows[:400], FINAL_SCHEMA)
    )
    stored_df = warehouse.table(tables.KEYED_READINGS).read()
    assert stored_df.count() == len(LARGE_DAY_ROWS) + 1
    assert values(stored_df.filter("change != 'kept'"), "city", "temperature_c") == [
        ("Alderby", 399.0)
    ]
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK


def test_per_day_rounding_stays_within_unbuffered_shuffle_limit(spark):
    num_partitions, _ = groups._assign_day_partitions(
        dict.fromkeys(range(30), 1_000_000), F.lit(0), F.lit(0)
    )
    assert num_partitions <= groups._MAX_UNBUFFERED_PARTITIONS


def test_upsert_accepts_null_and_empty_city_keys_and_ranks_nulls_last(ask):
    history = [make_final_row(city=city) for city in (None, None, "", "unbatched")]
    history += [
        make_final_row(city="no value", temperature_c=value) for value in (None, -5.0)
    ]
    staged = [
        make_final_row(city=None, temperature_c=None),
        make_final_row(city="unbatched", batch_id=None),
    ]
    staged += [make_final_row(city="twice", batch_id=LATER_BATCH_ID)] * 2 + [
        make_final_row(last_updated=None)
    ]
    result_df = ask(
        upkeep.merge_readings_upsert, weather_history=history, staged_weather=staged
    )
    assert values(result_df, "city", "temperature_c", "batch_id", "change") == [
        (None, None, BATCH_ID, "updated"),
        ("", 12.5, BATCH_ID, "kept"),
        ("no value", -5.0, BATCH_ID, "kept"),
        ("twice", 12.5, LATER_BATCH_ID, "inserted"),
        ("unbatched", 12.5, BATCH_ID, "kept"),
    ]


@pytest.mark.parametrize(
    ("dataset", "change"), [("weather_history", "kept"), ("staged_weather", "inserted")]
)
def test_upsert_handles_empty_source_or_target(ask, dataset, change):
    assert values(
        ask(upkeep.merge_readings_upsert, **{dataset: [make_final_row()]}), "change"
    ) == [change]
