"""Tests for high-cardinality grouping, run with reduced per-task limits."""

import math

import pytest
from pyspark.sql import functions as F

from skyledger.operators import groups
from skyledger.operators.readings import distinct_readings
from skyledger.plans import upkeep
from skyledger.reports import faults
from skyledger.schema import FINAL_SCHEMA
from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Table
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NEXT_DAY_BATCH_ID,
    get_executed_plan,
    make_final_row,
    make_dataframe,
    values,
    write_datasets,
)

CITIES, COPIES, MOST_PER_TASK = 600, 300, 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "GROUPS_PER_TASK", MOST_PER_TASK // 2)
    monkeypatch.setattr(groups, "MOST_GROUPS_PER_TASK", MOST_PER_TASK)


@pytest.fixture
def history(spark, tmp_path):
    """Return a single-file dataset with one row per city plus ten duplicates."""
    rows = [make_final_row(city=f"City {i}") for i in range(CITIES)]
    return read_dataset(
        spark,
        str(write_datasets(tmp_path, weather_history=rows + rows[:10])),
        "weather_history",
    )


def has_map_side_aggregation(df) -> bool:
    """Return whether the plan has an aggregate between the scan and the first shuffle."""
    return "Aggregate" in get_executed_plan(df).rpartition("Exchange")[2]


def test_compaction_respects_per_task_limit(warehouse, history, monkeypatch):
    written_dfs, original_replace = [], Table.replace

    def spy_replace(table, rows, days):
        written_dfs.append(rows)
        original_replace(table, rows, days)

    monkeypatch.setattr(Table, "replace", spy_replace)
    assert values(upkeep.compact(warehouse, history), "rows_after", "rows_removed") == [
        (CITIES, 10)
    ]
    assert (
        max(values(written_dfs[0].groupBy(F.spark_partition_id()).count(), "count"))
        <= MOST_PER_TASK
    )
    assert not has_map_side_aggregation(written_dfs[0])
    compacted_df = upkeep.read_compacted(warehouse)
    assert len(compacted_df.inputFiles()) == 1
    assert not has_map_side_aggregation(
        upkeep.reconcile_compaction(history, compacted_df)
    )


@pytest.mark.parametrize("step", [distinct_readings, faults.repeats_across_batches])
def test_readings_are_aggregated_after_single_shuffle(history, step):
    plan = get_executed_plan(step(history))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not has_map_side_aggregation(step(history))


def test_heavily_duplicated_row_does_not_skew_partitions(spark, history, monkeypatch):
    repartitioned_dfs = []
    original_repartition = type(history).repartition

    def spy_repartition(df, *args):
        repartitioned_dfs.append(original_repartition(df, *args))
        return repartitioned_dfs[-1]

    skewed_df = history.unionByName(
        make_dataframe(spark, [make_final_row()] * COPIES, FINAL_SCHEMA)
    )
    monkeypatch.setattr(type(history), "repartition", spy_repartition)
    assert groups.deduplicate_rows(skewed_df).count() == CITIES + 1
    assert (
        max(
            values(
                repartitioned_dfs[0].groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        <= MOST_PER_TASK
    )


def test_large_compaction_removes_only_exact_duplicates(spark, warehouse, history):
    edge_cases = [
        {"temperature_c": value}
        for value in (0.0, -0.0, math.nan, -math.nan, None, None)
    ]
    # These two distinct rows have a hash collision because hashing skips nulls.
    edge_cases += [{"wind_kph": None, "wind_dir": None, "pressure_mb": 1.0}]
    edge_cases += [{"wind_kph": 1.0, "wind_dir": None, "pressure_mb": None}]
    next_day_rows = [
        make_final_row(batch_id=NEXT_DAY_BATCH_ID, **overrides)
        for overrides in edge_cases + [{}] * COPIES
    ]
    df = history.unionByName(
        make_dataframe(
            spark,
            [*next_day_rows, make_final_row(city="City 0", batch_id=LATER_BATCH_ID)],
            FINAL_SCHEMA,
        )
    )
    assert values(
        upkeep.compact(warehouse, df),
        "batch_day",
        "batches",
        "rows_before",
        "rows_after",
    ) == [
        (BATCH_ID[:8], 2, CITIES + 11, CITIES + 1),
        (NEXT_DAY_BATCH_ID[:8], 1, COPIES + 8, 6),
    ]


def test_duplicates_are_counted_consistently_in_large_and_small_groups(spark, history):
    duplicate_rows = [
        make_final_row(city="City 0", batch_id=LATER_BATCH_ID)
    ] * COPIES + [make_final_row(city="City 20", batch_id=None)]
    result_df = faults.repeats_across_batches(
        history.unionByName(make_dataframe(spark, duplicate_rows, FINAL_SCHEMA))
    )
    assert values(
        result_df, "city", "batches", "row_count", "first_batch_id", "last_batch_id"
    ) == [
        ("City 0", 2, COPIES + 2, BATCH_ID, LATER_BATCH_ID),
        ("City 20", 2, 2, BATCH_ID, BATCH_ID),
    ]
