"""Run the hourly pipeline end to end, or resume it after an interruption.

Each stage processes all of its batches in the same Spark jobs, so a one-year backfill needs no more jobs than a
single hourly run.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.attempts import is_phase_complete, is_successful_load
from skyledger.operators.batches import (
    create_batch_ids_df,
    collect_batch_ids,
    count_by_batch,
)
from skyledger.operators.rules import WEATHER_RULES, RuleSet, valid_rows
from skyledger.plans.check import check_batches
from skyledger.plans.ingest import ingest_responses
from skyledger.plans.load import HELD_BACK_MESSAGE, LoadMode, load_batches
from skyledger.plans.process import process_batches
from skyledger.schema import PHASES
from skyledger.sources import tables
from skyledger.sources.landing import LandingFolder
from skyledger.sources.warehouse import TableSpec, Warehouse


def run_batches(
    warehouse: Warehouse,
    responses_df: DataFrame,
    batch_ids: Collection[str] | None = None,
    mode: LoadMode = LoadMode.REPLACE,
    gated: bool = False,
    rules: RuleSet = WEATHER_RULES,
) -> None:
    """Run ingest, process, quality check and load for the given batches (default: all batches with responses).

    A batch with no landed documents fails the process and check stages and is not loaded. Other batches continue.
    """
    if batch_ids is None:
        batch_ids = collect_batch_ids(responses_df)
    ingest_responses(warehouse, responses_df, batch_ids)
    process_batches(warehouse, batch_ids)
    processed_table = warehouse.table(tables.PROCESSED)
    check_batches(warehouse, processed_table.read(batch_ids), batch_ids, rules)
    non_empty_ids = processed_table.partitions(among=batch_ids)
    load_batches(
        warehouse, warehouse.table(tables.STAGING).read(), non_empty_ids, mode, gated
    )


def resume_batches(
    warehouse: Warehouse,
    gated: bool = False,
    rules: RuleSet = WEATHER_RULES,
    release: bool = False,
    quarantine_spec: TableSpec = tables.QUARANTINE,
) -> None:
    """Complete all landed batches and reprocess those with late-arriving documents, using only warehouse state.

    Phases audited as complete are skipped. Every write overwrites its batch, so it is safe to retry one that an
    interrupted run started or finished without auditing. A batch blocked by the quality gate stays blocked until it
    passes its check, unless `release` is set.
    """
    unfinished = find_unfinished_batches(warehouse)
    processed_table = warehouse.table(tables.PROCESSED)
    if pending_ids := unfinished["process"]:
        process_batches(warehouse, pending_ids)
    non_empty_ids = processed_table.partitions()
    if checked_ids := unfinished["dq"] & non_empty_ids:
        check_batches(
            warehouse,
            processed_table.read(checked_ids),
            checked_ids,
            rules,
            quarantine_spec,
        )
    unloaded_ids = unfinished["load"] & non_empty_ids
    gated_ids = (
        unloaded_ids
        if gated
        else set() if release else unloaded_ids & unfinished["held"]
    )
    for pending_ids, is_gated in ((unloaded_ids - gated_ids, False), (gated_ids, True)):
        if pending_ids and pending_ids <= checked_ids:
            staged_df = warehouse.table(tables.STAGING).read()
            load_batches(
                warehouse,
                staged_df,
                pending_ids,
                LoadMode.REPLACE,
                is_gated,
                just_checked=True,
            )
        elif pending_ids:
            # Staging only contains the output of the latest check, so recompute valid rows from the processed table.
            load_batches(
                warehouse,
                valid_rows(processed_table.read(pending_ids), rules),
                pending_ids,
                LoadMode.REPLACE,
                is_gated,
            )


def find_unfinished_batches(warehouse: Warehouse) -> dict[str, set[str]]:
    """Return the stored batch IDs pending `process`, `dq` and `load`, and the subset `held` by the quality gate.

    A completed phase is stale if an upstream phase was rerun after it, for example for late-arriving documents.
    """

    def latest_end_time(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("end_time")))

    phase_end_times = (
        latest_end_time(is_phase_complete() & (F.col("phase") == phase)).alias(phase)
        for phase in PHASES
    )
    held_at = latest_end_time(F.col("error_message") == HELD_BACK_MESSAGE).alias(
        "held_at"
    )
    audit_summary_df = (
        warehouse.table(tables.AUDIT)
        .read()
        .groupBy("batch_id")
        .agg(*phase_end_times, held_at)
    )
    landed_ids = LandingFolder(warehouse).batch_ids()
    stored_ids = landed_ids | warehouse.table(tables.PROCESSED).partitions()
    conditions = {
        phase: F.isnull(phase) | (F.col(phase) < F.greatest(*PHASES[:phase_number]))
        for phase_number, phase in enumerate(PHASES[1:], 2)
    }
    conditions["held"] = F.col("held_at") == F.greatest("held_at", "load")
    batches_df = create_batch_ids_df(warehouse.spark, stored_ids).join(
        audit_summary_df, "batch_id", "left"
    )
    pending = batches_df.select(
        "batch_id", *(condition.alias(state) for state, condition in conditions.items())
    )
    pending = pending.filter("process OR dq OR load").collect()
    unfinished = {
        state: {batch.batch_id for batch in pending if batch[state]}
        for state in conditions
    }
    unfinished["process"] &= landed_ids
    unfinished["dq"] |= unfinished["process"]
    unfinished["load"] |= unfinished["dq"]
    return unfinished


def build_batch_inventory(warehouse: Warehouse) -> DataFrame:
    """Return per-table row counts and the number of audited successful loads for each batch with processed rows."""
    dfs_by_metric = {
        "flat_rows": warehouse.table(tables.PROCESSED).read(),
        "quarantine_rows": warehouse.table(tables.QUARANTINE).read(),
        "loaded_rows": warehouse.table(tables.FINAL).read(),
        "load_audits": warehouse.table(tables.AUDIT)
        .read()
        .filter(is_successful_load()),
    }
    return count_by_batch(dfs_by_metric).filter(F.col("flat_rows") > 0)
