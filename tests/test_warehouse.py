"""Tests for warehouse tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from skyledger.plans.run import run_batches
from skyledger.schema import RESPONSE_SCHEMA
from skyledger.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    temporary_table,
)
from skyledger.sources.warehouse import Partition, TableSpec, Warehouse
from tests.awkward import BATCH_IDS
from tests.helpers import (
    LATER_BATCH_ID,
    list_data_files,
    make_dataframe,
    make_response,
    values,
)

SCHEMA = {"part": "string", "key": "string", "value": "bigint"}
SPEC = TableSpec("trial", "numbers", SCHEMA, (Partition("part", "string"),))


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(
        spark, (dict(zip(SCHEMA, record)) for record in records), SCHEMA
    )


def test_missing_table_is_created_empty_and_registered_in_catalog(spark, warehouse):
    table = warehouse.table(SPEC)
    assert table.read().dtypes == list(SCHEMA.items())
    assert spark.sql(f"SELECT * FROM {warehouse.prefix}trial.numbers").count() == 0


def test_arbitrary_partition_values_match_only_their_own_partition(warehouse, rows):
    table = warehouse.table(SPEC)
    table.append(rows(*((partition, "k", 1) for partition in BATCH_IDS)))
    assert table.partitions() == set(BATCH_IDS)
    for partition in BATCH_IDS:
        assert table.partitions(among=[partition, "never stored"]) == {partition}
        assert values(table.read([partition]), "part") == [partition]
        assert values(table.read_as("parquet", SCHEMA, [partition]), "part") == [
            partition
        ]
    table.replace(rows(), BATCH_IDS)
    assert table.read().count() == 0


@pytest.mark.parametrize("partitions", [(), (Partition("key", "string"),)])
def test_mismatched_partition_layout_raises(spark, warehouse, rows, partitions):
    warehouse.table(replace(SPEC, partitions=partitions)).append(rows(("a", "k", 1)))
    with pytest.raises(ValueError, match="is partitioned by"):
        Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_").table(SPEC)


def test_new_catalog_recovers_existing_partitions(spark, warehouse, rows):
    warehouse.table(SPEC).append(
        rows(*((partition, "k", 1) for partition in BATCH_IDS))
    )
    reopened_table = Warehouse(
        spark, warehouse.root, f"{warehouse.prefix}again_"
    ).table(SPEC)
    assert values(reopened_table.read(), "part") == sorted(BATCH_IDS)


def test_reusing_prefix_with_different_warehouse_root_raises(
    spark, warehouse, tmp_path
):
    original_root, other_root = (
        str(tmp_path / name) for name in ("it's 100% mine", "other")
    )
    for _ in range(2):
        Warehouse(spark, original_root, warehouse.prefix).table(SPEC)
    with pytest.raises(ValueError, match="prefix of its own"):
        Warehouse(spark, other_root, warehouse.prefix).table(SPEC)


def test_replace_clears_target_partitions_with_no_new_rows(warehouse, rows):
    table = warehouse.table(SPEC)
    table.append(rows(("a", "k", 1), ("b", "k", 2), ("c", "k", 3)))
    files_before = list_data_files(f"{table.location}/part=c")
    table.replace(rows(("a", "k", 10)), ["a", "b"])
    assert values(table.read(), "part", "value") == [("a", 10), ("c", 3)]
    assert list_data_files(f"{table.location}/part=c") == files_before


def test_upsert_replaces_only_matching_keys_including_nulls(warehouse, rows):
    table = warehouse.table(SPEC)
    table.upsert(rows(("a", None, 1), ("a", "k", 2), ("b", None, 3)), ["part", "key"])
    files_before = list_data_files(f"{table.location}/part=b")
    table.upsert(rows(("a", None, 10), ("a", "new", 20)), ["part", "key"])
    assert values(table.read(), "value") == [2, 3, 10, 20]
    assert list_data_files(f"{table.location}/part=b") == files_before


def test_hourly_run_lists_only_its_own_partitions(spark, warehouse, monkeypatch):
    responses_df = make_dataframe(
        spark,
        [make_response(1), make_response(2, batch_id=LATER_BATCH_ID)],
        RESPONSE_SCHEMA,
    )
    run_batches(warehouse, responses_df)
    monkeypatch.setattr(spark, "sql", sql_spy := Mock(wraps=spark.sql))
    run_batches(warehouse, responses_df, [LATER_BATCH_ID])
    partition_queries = [
        call.args[0]
        for call in sql_spy.call_args_list
        if call.args[0].startswith("SHOW PARTITIONS")
    ]
    assert partition_queries and all(
        " PARTITION (" in query for query in partition_queries
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in file_path


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_table(spark.range(3)) as temp_df:
        temp_dir = Path(temp_df.inputFiles()[0].removeprefix("file:")).parent
        assert temp_dir.exists()
    assert not temp_dir.exists()
    assert materialized_df.count() == 3


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
