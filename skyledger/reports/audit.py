"""Health reports for the hourly job, based on the collectors' run audit.

A run is identified by collector and batch. Each collector's rows are aggregated by run before sorting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
)
from skyledger.functions.naming import format_batch_id
from skyledger.operators.attempts import (
    RUN_KEY,
    is_phase_complete,
    is_check_with_violations,
    has_error,
    is_successful_load,
)
from skyledger.operators.batches import sum_by_batch
from skyledger.operators.groups import explode_range
from skyledger.operators.ordered import (
    compute_order_statistics,
    percentile_position,
    running_sum,
)
from skyledger.schema import FAILED, PHASES, SUCCESS
from skyledger.sources.csv_reports import parse_reports


def summarise_runs(audit: DataFrame) -> DataFrame:
    """Return one row per run with each phase's latest status, the attempt count, rows loaded and elapsed time."""

    def get_latest_status(phase: str) -> Column:
        start = F.when(F.col("phase") == phase, F.col("start_time"))
        latest_start = F.max(start)
        latest_success = F.max(F.when(F.col("status") == SUCCESS, start))
        return (
            F.when(latest_success == latest_start, SUCCESS)
            .when(latest_start.isNotNull(), FAILED)
            .alias(f"{phase}_status")
        )

    return (
        audit.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            *map(get_latest_status, PHASES),
            F.count("*").alias("attempts"),
            F.zeroifnull(
                F.sum(F.when(is_successful_load(), F.col("rows_processed")))
            ).alias("rows_loaded"),
            F.min("start_time").alias("started_at"),
            (
                micros_between(F.min("start_time"), F.max("end_time"))
                / MICROS_PER_SECOND
            ).alias("elapsed_seconds"),
        )
    )


def build_restart_plan(audit: DataFrame) -> DataFrame:
    """Return runs that were never loaded, with the phase to resume from and the last error."""
    phases = F.lit(list(PHASES))
    runs = audit.groupBy(*RUN_KEY).agg(
        F.max(
            F.when(
                is_phase_complete(), F.array_position(phases, F.col("phase"))
            ).otherwise(0)
        ).alias("finished"),
        F.max("start_time").alias("last_attempt_at"),
        F.max(F.when(has_error(), F.struct("start_time", "error_message")))[
            "error_message"
        ].alias("last_error"),
    )
    resume_phase = F.get(phases, F.col("finished").cast("int")).alias("resume_phase")
    return runs.filter(F.col("finished") < len(PHASES)).select(
        *RUN_KEY, resume_phase, "last_attempt_at", "last_error"
    )


def summarise_phase_durations(audit: DataFrame) -> DataFrame:
    """Return attempt and failure counts and the mean, exact p50, exact p95 and maximum duration per day and phase.

    Attempts that end before they start are counted as `clock_errors` and excluded from the duration statistics.
    """
    group_keys = ["run_date", "phase"]
    duration_seconds = (
        micros_between(F.col("start_time"), F.col("end_time")) / MICROS_PER_SECOND
    )
    histogram = (
        audit.distinct()
        .groupBy(
            F.col("start_time").cast("date").alias("run_date"),
            "phase",
            duration_seconds.alias("value"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == FAILED).alias("failures"),
        )
        .withColumn(
            "frequency", F.when(F.col("value") >= 0, F.col("attempts")).otherwise(0)
        )
    )
    agg_exprs = (
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        (F.sum("attempts") - F.sum("frequency")).alias("clock_errors"),
        F.try_divide(
            F.sum(F.col("value") * F.col("frequency")), F.sum("frequency")
        ).alias("mean_seconds"),
        F.max(F.when(F.col("frequency") > 0, F.col("value"))).alias("max_seconds"),
    )
    positions = {
        "p50_seconds": percentile_position(50),
        "p95_seconds": percentile_position(95),
    }
    return compute_order_statistics(
        histogram, group_keys, positions, *agg_exprs
    ).select(
        *group_keys,
        "attempts",
        "failures",
        "clock_errors",
        "mean_seconds",
        *positions,
        "max_seconds",
    )


def find_missed_hours(audit: DataFrame) -> DataFrame:
    """Return the hours between each collector's first and last run in which no run started, with backfill batch IDs."""
    runs = audit.groupBy(*RUN_KEY).agg(to_epoch_hour(F.min("start_time")).alias("hour"))
    next_hour = F.lead("hour").over(Window.partitionBy("collector_id").orderBy("hour"))
    gaps = (
        runs.select("collector_id", "hour")
        .distinct()
        .withColumn("gap_hours", next_hour - F.col("hour") - 1)
        .filter(F.col("gap_hours") > 0)
    )
    missed_hour = from_epoch_hour(F.col("hour") + F.col("step"))
    return explode_range(gaps, F.lit(1), F.col("gap_hours"), "step").select(
        "collector_id",
        missed_hour.alias("missed_hour"),
        format_batch_id(missed_hour).alias("backfill_batch_id"),
        "gap_hours",
    )


def find_failure_streaks(audit: DataFrame, min_runs: int = 2) -> DataFrame:
    """Return each collector's streaks of at least `min_runs` runs with no successful load, with the recovery batch."""
    runs = audit.groupBy(*RUN_KEY).agg(
        F.bool_or(is_successful_load()).cast("int").alias("loaded")
    )
    failed_batch_id, loaded_batch_id = (
        F.when(F.col("loaded") == loaded, F.col("batch_id")) for loaded in (0, 1)
    )
    # A streak's failed runs and the successful run that ends it share the same count of prior loads.
    return (
        running_sum(runs, ["collector_id"], ["batch_id"], "loaded", "loads")
        .groupBy(
            "collector_id", (F.col("loads") - F.col("loaded")).alias("loads_before")
        )
        .agg(
            F.min(failed_batch_id).alias("first_batch_id"),
            F.max(failed_batch_id).alias("last_batch_id"),
            F.count(failed_batch_id).alias("runs"),
            F.max(loaded_batch_id).alias("recovered_batch_id"),
        )
        .filter(F.col("runs") >= min_runs)
        .drop("loads_before")
    )


def summarise_errors(audit: DataFrame) -> DataFrame:
    """Aggregate failures by phase and error kind (the first line of the message, with numbers masked)."""
    first_line = F.substring_index("error_message", "\n", 1)
    error_kind = F.when(
        has_error(), F.regexp_replace(first_line, "[0-9]+", "#")
    ).otherwise("(none)")
    return (
        audit.filter(F.col("status") == FAILED)
        .distinct()
        .groupBy("phase", error_kind.alias("error_kind"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("collector_id").alias("collectors"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def reconcile_loads(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each batch's audited row count with its row count in the final table."""
    loads = (
        audit.filter(is_successful_load())
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("rows_processed").alias("audited_rows"),
            (F.count("*") > 1).cast("bigint").alias("double_loads"),
        )
    )
    stored_rows = history.select("batch_id", F.lit(1).alias("stored_rows"))
    batch_totals = sum_by_batch(
        [audit.select("batch_id"), loads.drop("collector_id"), stored_rows]
    )
    batch_totals = batch_totals.withColumn(
        "difference", F.col("stored_rows") - F.col("audited_rows")
    )
    verdict = (
        F.when(F.col("difference") != 0, "mismatch")
        .when(F.col("double_loads") > 0, "loaded_twice")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .otherwise("ok")
    )
    return batch_totals.select(
        "batch_id",
        "audited_rows",
        "stored_rows",
        "difference",
        "double_loads",
        verdict.alias("verdict"),
    )


def reconcile_reports(audit: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile failed checks in the audit with the CSV quality reports for each run with rule violations."""
    failed_checks = (
        audit.filter(is_check_with_violations())
        .distinct()
        .select(*RUN_KEY, F.lit(1).alias("failed_checks"))
    )
    report_files = (
        parse_reports(reports)
        .groupBy(*RUN_KEY, "file_name")
        .agg(F.count("*").alias("records"))
    )
    verdict = (
        F.when(F.col("reports") < F.col("failed_checks"), "report_missing")
        .when(F.col("reports") > F.col("failed_checks"), "audit_row_missing")
        .otherwise("ok")
    )
    return (
        failed_checks.unionByName(report_files, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("failed_checks").alias("failed_checks"),
            F.count("file_name").alias("reports"),
            F.zeroifnull(F.sum("records")).alias("records"),
        )
        .withColumn("verdict", verdict)
    )
