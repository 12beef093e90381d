"""Jobs outside the standard load: publishing a strictly typed table and maintaining the quarantine."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import meanwhile
from skyledger.functions.logic import join_condition_labels
from skyledger.operators.batches import filter_by_batch_ids
from skyledger.operators.conversion import cast_valid_rows, is_recoverable, repair_rows
from skyledger.operators.rules import WEATHER_RULES, deduplicate_with_counts, valid_rows
from skyledger.schema import EARLIEST_TIME, FLAT_SCHEMA
from skyledger.scratch import temporary_table
from skyledger.sources import csv_reports, tables
from skyledger.sources.warehouse import Warehouse


def publish_strict(
    warehouse: Warehouse, flat_df: DataFrame, batch_ids: Collection[str]
) -> None:
    """Overwrite the given batches in the strict and rejected tables.

    Valid rows that violate no row-level rule are cast and deduplicated by value, with the number of occurrences in
    `copies`. All other rows are written unchanged to the rejected table with a `reason`.
    """
    flat_df = filter_by_batch_ids(flat_df, batch_ids)
    reason = join_condition_labels(
        WEATHER_RULES.row_faults(flat_df)
        | {"early_local_time": F.col("local_time") <= EARLIEST_TIME}
    )
    strict_table, rejected_table = map(
        warehouse.table, (tables.STRICT, tables.REJECTED)
    )
    with meanwhile(
        warehouse.spark,
        rejected_table.replace,
        flat_df.filter(reason != "").withColumn("reason", reason),
        batch_ids,
    ):
        strict_table.replace(
            deduplicate_with_counts(cast_valid_rows(valid_rows(flat_df))), batch_ids
        )


def recover_quarantined(warehouse: Warehouse) -> None:
    """Repair recoverable quarantined rows and move them to the recovered table.

    Rows are upserted, keyed on their original values, before being removed from the quarantine, so an interrupted
    run is safe to retry. Unrecoverable rows remain in the quarantine unchanged.
    """
    quarantine_table = warehouse.table(tables.QUARANTINE)
    quarantined_df = quarantine_table.read()
    can_recover = is_recoverable()
    recoverable_df = quarantined_df.filter(can_recover).select(*FLAT_SCHEMA).distinct()
    recovered_df = repair_rows(
        recoverable_df.withColumn("original", F.to_json(F.array(*FLAT_SCHEMA)))
    )
    warehouse.table(tables.RECOVERED).upsert(recovered_df, ["original"])
    with temporary_table(quarantined_df.filter(~can_recover)) as remaining_df:
        quarantine_table.overwrite(remaining_df)


def import_reports(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Append records from collectors' CSV reports to the quarantine history, skipping already imported files.

    The history is partitioned by report date, and only the partitions for the given files are read.
    """
    history_table = warehouse.table(tables.QUARANTINE_HISTORY)
    join_keys = ["collector_id", "file_name"]
    imported_df = (
        history_table.read(history_table.partitions_of(files_df))
        .select(*join_keys)
        .distinct()
    )
    history_table.append(
        csv_reports.parse_reports(files_df.join(imported_df, join_keys, "left_anti"))
    )
