"""Entry points that run the four stages of the hourly pipeline, individually and end to end."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.operators.batches import collect_batch_ids, count_by_batch, sum_by_batch
from skyledger.operators.documents import filter_batch_files
from skyledger.operators.rules import (
    RULE_NAMES,
    WEATHER_RULES,
    build_quarantine_rows,
    valid_rows,
)
from skyledger.plans import check, process, run
from skyledger.plans.ingest import ingest_files, ingest_responses
from skyledger.plans.load import LoadMode, load_batches, write_batches
from skyledger.schema import MEASURE_FIELDS
from skyledger.scratch import materialize
from skyledger.sources import tables
from skyledger.sources.datasets import read_dataset
from skyledger.sources.landing import LandingFolder
from skyledger.sources.warehouse import Warehouse

FIRST_RUN_CUTOFF = datetime(2024, 3, 9, 18, 20, 5)


def ingest_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest usable response per location and batch as a raw JSON document; return the landed documents."""
    warehouse = Warehouse.scratch(spark)
    responses_df = read_dataset(spark, data_dir, "api_responses")
    ingest_responses(warehouse, responses_df, collect_batch_ids(responses_df))
    return (
        LandingFolder(warehouse)
        .files()
        .select("file_name", "batch_id", "request_id", "content")
    )


def process_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each batch's JSON files into a Parquet partition of string columns; return the flattened rows."""
    warehouse, batch_ids = _create_warehouse_with_landed_files(spark, data_dir)
    process.process_batches(warehouse, batch_ids)
    return warehouse.table(tables.PROCESSED).read()


def read_one_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Write flattened rows partitioned by batch and read one batch (default: the largest) without scanning the rest."""
    warehouse = Warehouse.scratch(spark)
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    processed_table = warehouse.table(tables.PROCESSED)
    processed_table.overwrite(flat_df)
    if batch_id is None:
        batch_id = (
            count_by_batch({"rows": flat_df})
            .agg(F.max(F.struct("rows", "batch_id"))["batch_id"])
            .first()[0]
        )
    return (
        processed_table.read()
        if batch_id is None
        else process.read_batch(warehouse, batch_id)
    )


def dq_check_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full quality stage (staging, quarantine, reports, pass flags and audit); return the quarantine table."""
    warehouse = Warehouse.scratch(spark)
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    check.check_batches(warehouse, flat_df, collect_batch_ids(flat_df))
    return warehouse.table(tables.QUARANTINE).read()


def dq_stage_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rows that pass the quality check; return the staging table as read through the SQL catalog."""
    warehouse = Warehouse.scratch(spark)
    check.stage_valid_rows(
        warehouse, read_dataset(spark, data_dir, "processed_weather")
    )
    return spark.table(warehouse.table(tables.STAGING).name)


def dq_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of each failing batch's quarantined rows; return the records read back from the reports."""
    warehouse = Warehouse.scratch(spark)
    check.export_reports(
        warehouse,
        build_quarantine_rows(read_dataset(spark, data_dir, "processed_weather")),
    )
    return check.read_quality_reports(warehouse)


def dq_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each batch's quality check pass flag; return the results with their supporting counts."""
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    return check.flag_batches(
        Warehouse.scratch(spark), flat_df, collect_batch_ids(flat_df)
    ).drop(*RULE_NAMES)


def dq_verdicts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality stage, comparing measures numerically; return the results with violation counts per rule."""
    warehouse = Warehouse.scratch(spark)
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    check.check_batches(
        warehouse,
        flat_df,
        collect_batch_ids(flat_df),
        replace(WEATHER_RULES, by_value=MEASURE_FIELDS),
    )
    return warehouse.table(tables.DQ_RESULTS).read()


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every staged batch to the history, including batches already loaded; return the final table."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    staged_df = read_dataset(spark, data_dir, "staged_weather")
    load_batches(warehouse, staged_df, collect_batch_ids(staged_df), LoadMode.APPEND)
    return warehouse.table(tables.FINAL).read()


def reload_batches_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches twice in `REPLACE` mode to show that the load is idempotent; return the final table."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    staged_df = read_dataset(spark, data_dir, "staged_weather")
    batch_ids = collect_batch_ids(staged_df)
    load_batches(warehouse, staged_df, batch_ids, LoadMode.REPLACE)
    load_batches(warehouse, staged_df, batch_ids, LoadMode.REPLACE)
    return warehouse.table(tables.FINAL).read()


def load_gated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the batches that pass the quality check, blocking the others entirely; return the final table."""
    warehouse = Warehouse.scratch(spark)
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    batch_ids = collect_batch_ids(flat_df)
    check.flag_batches(warehouse, flat_df, batch_ids)
    load_batches(warehouse, valid_rows(flat_df), batch_ids, LoadMode.APPEND, gated=True)
    return warehouse.table(tables.FINAL).read()


def run_batches_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API responses through ingest, process, quality check and load; return the final table."""
    return _run_full_pipeline(spark, data_dir).table(tables.FINAL).read()


def run_batches_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline; return the audit table with the status, row count and error of every batch and phase."""
    return _run_full_pipeline(spark, data_dir).table(tables.AUDIT).read()


def run_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption with half the batches loaded but not audited, then resume; return per-batch counts."""
    warehouse, batch_ids = _create_warehouse_with_landed_files(spark, data_dir)
    process.process_batches(warehouse, batch_ids)
    check.check_batches(warehouse, warehouse.table(tables.PROCESSED).read(), batch_ids)
    write_batches(
        warehouse,
        warehouse.table(tables.STAGING).read(),
        batch_ids[: len(batch_ids) // 2],
        LoadMode.REPLACE,
    )

    restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    run.resume_batches(restarted_warehouse)
    return run.build_batch_inventory(restarted_warehouse)


def reprocess_changed_batches(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Load files from before the cutoff, land the rest and reprocess only affected batches; return per-batch counts."""
    warehouse = Warehouse.scratch(spark)
    files_df = filter_batch_files(read_dataset(spark, data_dir, "raw_files"))
    is_early = F.col("modified_at") < timestamp_literal(cutoff)
    final_table = warehouse.table(tables.FINAL)
    arrival_flags = (
        is_early.cast("int").alias("early_files"),
        (~is_early).cast("int").alias("added_files"),
    )
    # Batch IDs and file counts for both runs. There is only one row per batch, so a single partition is enough.
    file_counts_df = materialize(
        sum_by_batch(
            [files_df.filter(is_early.isNotNull()).select("batch_id", *arrival_flags)]
        )
    ).coalesce(1)

    def ingest_and_resume(new_files_df: DataFrame, count_col: str) -> None:
        ingest_files(
            warehouse,
            new_files_df,
            collect_batch_ids(file_counts_df.filter(F.col(count_col) > 0)),
        )
        run.resume_batches(warehouse, quarantine_spec=tables.QUARANTINE_BY_BATCH)

    ingest_and_resume(files_df.filter(is_early), "early_files")
    initial_counts_df = materialize(
        count_by_batch({"loaded_before": final_table.read()})
    )
    ingest_and_resume(files_df.filter(~is_early), "added_files")
    dfs_by_metric = {
        "flat_rows": warehouse.table(tables.PROCESSED).read(),
        "quarantine_rows": warehouse.table(tables.QUARANTINE_BY_BATCH).read(),
        "loaded_rows": final_table.read(),
    }
    action = (
        F.when(F.col("early_files") == 0, "new")
        .when(F.col("added_files") == 0, "kept")
        .otherwise("redone")
    )
    counts_df = sum_by_batch(
        [file_counts_df, initial_counts_df, count_by_batch(dfs_by_metric)]
    )
    return counts_df.select(
        "batch_id",
        "early_files",
        "added_files",
        action.alias("action"),
        "loaded_before",
        *dfs_by_metric
    )


def _create_warehouse_with_landed_files(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[str]]:
    warehouse = Warehouse.scratch(spark)
    files_df = read_dataset(spark, data_dir, "raw_files")
    batch_ids = collect_batch_ids(filter_batch_files(files_df))
    ingest_files(warehouse, files_df, batch_ids)
    return warehouse, batch_ids


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.FINAL).append(
        read_dataset(spark, data_dir, "weather_history")
    )
    return warehouse


def _run_full_pipeline(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run.run_batches(
        warehouse, read_dataset(spark, data_dir, "api_responses"), mode=LoadMode.APPEND
    )
    return warehouse
