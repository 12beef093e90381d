"""Test the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from skyledger.operators.conversion import cast_valid_rows
from skyledger.operators.documents import flatten, get_latest_documents
from skyledger.operators.groups import with_group_aggregates
from skyledger.operators.ordered import running_sum
from skyledger.operators.rules import build_quarantine_rows, valid_rows
from skyledger.reports.faults import find_series_gaps
from skyledger.schema import TYPED_FIELDS
from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Partition, TableSpec
from tests.helpers import list_data_files, get_executed_plan, collect_records, settings

# Low thresholds that make Spark plan a few thousand rows as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def dataset(spark, awkward_dir):
    return lambda name: read_dataset(spark, str(awkward_dir), name)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id)")
    )


def test_all_four_rules_share_one_scan_and_one_shuffle(dataset):
    plan = get_executed_plan(build_quarantine_rows(dataset("processed_weather")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan and "Window" not in plan


def test_staging_filter_uses_predicate_pushdown(dataset):
    plan = get_executed_plan(valid_rows(dataset("processed_weather")))
    assert "PushedFilters: [IsNotNull(city)" in plan and "Exchange" not in plan


def test_strict_cast_uses_one_scan_and_one_regex_per_field(spark, dataset):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_executed_plan(cast_valid_rows(dataset("processed_weather")))
    assert (plan.count("FileScan"), plan.count("RLIKE")) == (1, len(TYPED_FIELDS))


def test_flatten_avoids_shuffles_and_python_udfs(dataset):
    assert not re.search(
        "Exchange|Python",
        get_executed_plan(flatten(dataset("raw_files").select("content"))),
    )


def test_retries_are_partially_deduplicated_before_shuffle(dataset):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(get_latest_documents(dataset("api_responses"))),
    )


def test_report_prunes_unused_columns(dataset):
    assert "ReadSchema: struct<city:string,last_updated:string>" in get_executed_plan(
        find_series_gaps(dataset("weather_history"))
    )


def test_group_aggregates_use_skew_join_for_hot_key(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            with_group_aggregates(skewed, ["key"], F.count("*").alias("rows"))
        )


def test_running_sum_distributes_single_key_across_tasks(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        sums_df = running_sum(skewed.filter("key = 0"), ["key"], ["id"], "id", "sum")
        rows = collect_records(sums_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["sum"] for row in rows) == list(accumulate(range(0, 60_000, 3)))
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


def test_write_splits_only_skewed_partitions_across_tasks(spark, warehouse, skewed):
    table = warehouse.table(
        TableSpec("trial", "skewed", dict(skewed.dtypes), (Partition("key", "bigint"),))
    )
    with settings(spark, LARGE_SCALE_CONF):
        table.append(
            skewed.filter("key = 0 OR id % 1000 = 0").withColumn(
                "key", F.least("key", F.lit(2))
            )
        )
    assert len(list_data_files(f"{table.location}/key=0")) >= 4
    assert len(list_data_files(f"{table.location}/key=2")) == 1
