"""Load stage: write staged batches to the final table."""

from collections.abc import Collection
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.batches import filter_by_batch_ids, sum_by_batch
from skyledger.operators.conversion import cast_fields
from skyledger.plans.audit import audited
from skyledger.plans.check import read_latest_verdicts
from skyledger.schema import MEASURE_FIELDS
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

HELD_BACK_MESSAGE = "Held back: the batch has not passed the quality check"
NOT_STAGED_MESSAGE = "Staging does not hold the rows that the batch's check found valid; check it again or resume"


class LoadMode(Enum):
    """Write mode for a batch that already exists in the final table: append it again or overwrite it."""

    APPEND = "append"
    REPLACE = "replace"


def load_batches(
    warehouse: Warehouse,
    staged_df: DataFrame,
    batch_ids: Collection[str],
    mode: LoadMode = LoadMode.REPLACE,
    gated: bool = False,
    *,
    just_checked: bool = False,
) -> None:
    """Load the given batches into the final table and record their row counts in the audit table.

    A checked batch is loaded only if its staged row count matches the quality check's valid row count. If both are
    zero, `REPLACE` mode deletes its existing rows. An unchecked batch with no staged rows is a successful no-op. With
    `gated`, batches without a pass flag are blocked entirely. Rejected batches are audited as failed loads.

    With `just_checked`, `staged_df` must be the staging table, unchanged since the quality check of all these batches.
    The row counts from that check are reused instead of being recomputed.
    """
    with audited(warehouse, "load", batch_ids) as attempt:
        verdicts_df = read_latest_verdicts(warehouse, batch_ids).select(
            "batch_id",
            "valid_rows",
            F.lit(1).alias("checked"),
            F.col("dq_passed").cast("int").alias("passed"),
        )
        if just_checked:
            count_dfs = [verdicts_df.withColumn("staged", F.col("valid_rows"))]
        else:
            count_dfs = [
                verdicts_df,
                filter_by_batch_ids(staged_df, batch_ids).select(
                    "batch_id", F.lit(1).alias("staged")
                ),
            ]
        has_count_mismatch = (F.col("checked") > 0) & (
            F.col("staged") != F.col("valid_rows")
        )
        rejection_reason = F.when(
            F.lit(gated) & (F.col("passed") == 0), HELD_BACK_MESSAGE
        ).when(has_count_mismatch, NOT_STAGED_MESSAGE)
        batch_stats = (
            sum_by_batch(count_dfs, batch_ids)
            .withColumn("refusal", rejection_reason)
            .toArrow()
        )
        accepted_batches = [
            batch for batch in batch_stats.to_pylist() if not batch["refusal"]
        ]
        empty_batch_ids = [
            batch["batch_id"]
            for batch in accepted_batches
            if batch["checked"] and not batch["staged"]
        ]
        write_batches(
            warehouse,
            staged_df,
            [batch["batch_id"] for batch in accepted_batches],
            mode,
            empty_batch_ids,
        )
        attempt.record(
            warehouse.spark.createDataFrame(batch_stats),
            succeeded=F.isnull("refusal"),
            rows_processed=F.when(F.isnull("refusal"), F.col("staged")).otherwise(0),
            error=F.col("refusal"),
        )


def write_batches(
    warehouse: Warehouse,
    staged_df: DataFrame,
    batch_ids: Collection[str],
    mode: LoadMode,
    empty_batch_ids: Collection[str] = (),
) -> None:
    """Write the given batches to the final table, leaving other partitions untouched.

    String measures are cast to their final types. A value that cannot be cast becomes null instead of
    failing its batch.
    """
    final_table = warehouse.table(tables.FINAL)
    typed_df = cast_fields(filter_by_batch_ids(staged_df, batch_ids), MEASURE_FIELDS)
    if mode is LoadMode.APPEND:
        final_table.append(typed_df)
    else:
        final_table.replace(typed_df, empty_batch_ids)
