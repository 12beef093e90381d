"""Data quality (DQ) check: stage valid rows, quarantine rule violations, and mark each batch as passed or failed."""

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import meanwhile
from skyledger.functions.clock import utc_now
from skyledger.functions.logic import any_of
from skyledger.functions.naming import day_folders
from skyledger.operators.batches import filter_by_batch_ids, sum_by_batch
from skyledger.operators.rules import (
    WEATHER_RULES,
    RuleSet,
    broken_rules,
    flag_violations,
    explode_violations,
    build_quarantine_rows,
    valid_rows,
)
from skyledger.plans.audit import audited
from skyledger.schema import FAILED, SUCCESS
from skyledger.scratch import temporary_table
from skyledger.sources import csv_reports, tables
from skyledger.sources.warehouse import TableSpec, Warehouse


def check_batches(
    warehouse: Warehouse,
    flat: DataFrame,
    batch_ids: Collection[str],
    rules: RuleSet = WEATHER_RULES,
    quarantine_spec: TableSpec = tables.QUARANTINE,
) -> None:
    """Run the DQ stage: write the staging and quarantine tables, a report per failing batch, verdicts and audit rows.

    A verdict holds the pass flag and the violation count per rule. A batch with violations fails without an error
    message; an empty batch fails with one. If the quarantine is partitioned by batch, other batches are preserved.
    """
    with audited(warehouse, "dq", batch_ids) as attempt, ExitStack() as stack:
        flat = filter_by_batch_ids(flat, batch_ids)
        staging_table, quarantine_table = map(
            warehouse.table, (tables.STAGING, quarantine_spec)
        )
        with meanwhile(
            warehouse.spark, staging_table.overwrite, valid_rows(flat, rules)
        ):
            flagged_df = flag_violations(flat, rules).filter(
                any_of(broken_rules().values()) | ~rules.is_valid()
            )
            failed_df = stack.enter_context(temporary_table(flagged_df))
        violations_df = explode_violations(failed_df, flat.columns)
        with meanwhile(
            warehouse.spark,
            export_reports,
            warehouse,
            violations_df.select(*quarantine_spec.columns),
        ):
            quarantine_table.replace(
                violations_df, batch_ids if quarantine_spec.partitions else ()
            )
            counts_df = sum_by_batch(
                _compute_verdict_counts(flat, staging_table.read(), failed_df, rules),
                batch_ids,
            )
        verdicts_df = _write_verdicts(warehouse, counts_df, batch_ids)
        attempt.record(
            verdicts_df,
            succeeded=F.col("dq_passed"),
            rows_processed=F.col("rows_processed"),
            dq_passed=F.col("dq_passed"),
            error=F.when(
                F.col("row_count") == 0,
                F.format_string("Batch %s has no flat rows", "batch_id"),
            ),
        )


def stage_valid_rows(
    warehouse: Warehouse, flat: DataFrame, rules: RuleSet = WEATHER_RULES
) -> DataFrame:
    """Overwrite the staging table with the valid rows and return its contents."""
    table = warehouse.table(tables.STAGING)
    table.overwrite(valid_rows(flat, rules))
    return table.read()


def write_quarantine(
    warehouse: Warehouse, flat: DataFrame, rules: RuleSet = WEATHER_RULES
) -> DataFrame:
    """Overwrite the quarantine table with the rows that violate a rule and return its contents."""
    table = warehouse.table(tables.QUARANTINE)
    table.overwrite(build_quarantine_rows(flat, rules))
    return table.read()


def export_reports(warehouse: Warehouse, quarantined: DataFrame) -> None:
    """Write a CSV report for each batch with quarantined rows. Existing reports are preserved."""
    csv_reports.write_reports(quarantined, _report_folder(warehouse), utc_now())


def read_quality_reports(warehouse: Warehouse) -> DataFrame:
    """Read the records of all existing reports, each with its `report_name`."""
    return csv_reports.read_reports(warehouse.spark, _report_folder(warehouse))


def flag_batches(
    warehouse: Warehouse,
    flat: DataFrame,
    batch_ids: Collection[str],
    rules: RuleSet = WEATHER_RULES,
) -> DataFrame:
    """Update only the pass flags of the given batches, in a single scan, and return the verdicts."""
    row_counts_df = flag_violations(filter_by_batch_ids(flat, batch_ids), rules).select(
        "batch_id",
        F.col("copies").alias("row_count"),
        F.when(rules.is_valid(), F.col("copies")).alias("valid_rows"),
        *_build_violation_counts(),
    )
    return _write_verdicts(
        warehouse, sum_by_batch([row_counts_df], batch_ids), batch_ids
    )


def read_latest_verdicts(warehouse: Warehouse, batch_ids: Collection[str]) -> DataFrame:
    """Read each given batch's latest verdict with its audit status and row count. Unchecked batches are omitted."""
    passed = F.col("dq_passed")
    return filter_by_batch_ids(
        warehouse.table(tables.DQ_RESULTS).read(day_folders(batch_ids)), batch_ids
    ).withColumns(
        {
            "status": F.when(passed, SUCCESS).otherwise(FAILED),
            "rows_processed": F.when(passed, F.col("valid_rows")).otherwise(0),
        }
    )


def _compute_verdict_counts(
    flat: DataFrame, staged_df: DataFrame, failed_df: DataFrame, rules: RuleSet
) -> list[DataFrame]:
    """Return per-row counts to sum by batch. The staged rows plus the invalid rows in `failed_df` make up `flat`."""
    row_count = F.lit(1).alias("row_count")
    valid_count = F.lit(1).alias("valid_rows")
    if set(rules.by_value) & set(rules.sorts_after):
        # Validity can depend on numeric formatting here, and `failed_df` does not distinguish between formats.
        violation_counts_df = failed_df.select("batch_id", *_build_violation_counts())
        return [
            flat.select("batch_id", row_count),
            staged_df.select("batch_id", valid_count),
            violation_counts_df,
        ]
    invalid_count = F.when(~rules.is_valid(), F.col("copies")).alias("row_count")
    return [
        staged_df.select("batch_id", row_count, valid_count),
        failed_df.select("batch_id", invalid_count, *_build_violation_counts()),
    ]


def _build_violation_counts() -> list[Column]:
    """Build columns for a flagged distinct row's contribution to its batch's per-rule and quarantine row counts."""
    rule_counts = [
        F.when(violated, F.col("copies")).alias(rule)
        for rule, violated in broken_rules().items()
    ]
    return [
        *rule_counts,
        sum(violated.cast("int") for violated in broken_rules().values()).alias(
            "quarantine_rows"
        ),
    ]


def _write_verdicts(
    warehouse: Warehouse, counts_df: DataFrame, batch_ids: Collection[str]
) -> DataFrame:
    """Upsert and return the verdicts. A batch passes only if it is non-empty and has no quarantined rows."""
    verdicts_df = counts_df.withColumn(
        "dq_passed", (F.col("row_count") > 0) & (F.col("quarantine_rows") == 0)
    )
    warehouse.table(tables.DQ_RESULTS).upsert(
        verdicts_df, ["batch_id"], within=day_folders(batch_ids)
    )
    return read_latest_verdicts(warehouse, batch_ids)


def _report_folder(warehouse: Warehouse) -> str:
    return warehouse.folder("reports", "quality")
