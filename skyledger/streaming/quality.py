"""Streaming data quality (DQ) checks that update staging, quarantine and each batch's results as rows arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.concurrency import meanwhile
from skyledger.functions.logic import all_of
from skyledger.functions.naming import day_folders
from skyledger.operators.batches import collect_batch_ids, is_in_batches
from skyledger.operators.rules import (
    DUPLICATE_FIELDS,
    RULE_NAMES,
    WEATHER_RULES,
    explode_violations,
    valid_rows,
)
from skyledger.schema import FLAT_SCHEMA
from skyledger.scratch import temporary_table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import tables
from skyledger.streaming.increments import add_increment
from skyledger.streaming.runner import create_checkpointed_writer


def check_rows(warehouse: Warehouse, flat: DataFrame) -> DataStreamWriter:
    """Validate a stream of flattened rows. Duplicates are detected however late, and can fail a batch that had passed."""
    return create_checkpointed_writer(warehouse, flat, "check_rows").foreachBatch(
        partial(absorb_flat_rows, warehouse)
    )


def absorb_flat_rows(warehouse: Warehouse, flat: DataFrame, epoch: int) -> None:
    """Process one micro-batch of `check_rows`, comparing only earlier rows whose hash matches an incoming row.

    Its counts are added to the DQ results, except for results with this epoch, which already include them.
    """
    staging_table, quarantine_table = map(
        warehouse.table, (tables.STAGING, tables.QUARANTINE)
    )
    seen_table, results_table = map(
        warehouse.table, (tables.SEEN_ROWS, tables.DQ_RESULTS)
    )
    batch_ids = collect_batch_ids(flat)
    partitions = day_folders(batch_ids)
    row_hash = F.xxhash64(*FLAT_SCHEMA)
    existing_df = seen_table.read(partitions).filter(
        is_in_batches(batch_ids) & (F.col("epoch") < epoch)
    )
    hash_matches_df = existing_df.join(
        flat.select(row_hash.alias("row_hash")), "row_hash", "left_semi"
    )
    flagged_df = _flag_incoming_rows(flat, hash_matches_df).withColumns(
        {"row_hash": row_hash, "epoch": F.lit(epoch)}
    )
    with (
        meanwhile(
            warehouse.spark,
            add_increment,
            staging_table,
            valid_rows(flat),
            epoch,
            partitions,
        ),
        temporary_table(flagged_df) as incoming_df,
        meanwhile(
            warehouse.spark, add_increment, seen_table, incoming_df, epoch, partitions
        ),
        meanwhile(
            warehouse.spark,
            add_increment,
            quarantine_table,
            explode_violations(incoming_df, list(FLAT_SCHEMA)),
            epoch,
            partitions,
        ),
    ):
        results_table.overwrite(
            _merge_dq_counts(
                results_table.read(partitions), _counts(incoming_df), epoch
            )
        )


def _merge_dq_counts(
    existing_df: DataFrame, counts_df: DataFrame, epoch: int
) -> DataFrame:
    unapplied_df = counts_df.join(
        existing_df.filter(F.col("epoch") >= epoch), "batch_id", "left_anti"
    )
    sums = (
        F.sum(name).alias(name) for name in ("row_count", "valid_rows", *RULE_NAMES)
    )
    totals_df = (
        existing_df.drop("dq_passed")
        .unionByName(unapplied_df)
        .groupBy("batch_id")
        .agg(*sums, F.max("epoch").alias("epoch"))
    )
    return totals_df.withColumn(
        "dq_passed", all_of(F.col(rule) == 0 for rule in RULE_NAMES)
    )


def read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Read quarantined rows as the batch check reports them, keeping the latest `dup_count` across micro-batches."""
    quarantine_df = warehouse.table(tables.QUARANTINE).read()
    return quarantine_df.groupBy(*FLAT_SCHEMA, "dq_type").agg(
        F.max("dup_count").alias("dup_count")
    )


def _flag_incoming_rows(flat: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows with DQ flags, micro-batch count (`copies`) and running total (`dup_count`)."""
    incoming_df = flat.withColumns({"copies": F.lit(1), "dup_count": F.lit(1)})
    prior_counts_df = existing_df.select(
        *FLAT_SCHEMA, F.lit(0).alias("copies"), F.col("copies").alias("dup_count")
    )
    flags = {
        "is_valid": WEATHER_RULES.is_valid(),
        DUPLICATE_FIELDS: F.col("dup_count") > 1,
    }
    return (
        incoming_df.unionByName(prior_counts_df)
        .groupBy(*FLAT_SCHEMA)
        .agg(F.sum("copies").alias("copies"), F.sum("dup_count").alias("dup_count"))
        .filter(F.col("copies") > 0)
        .withColumns(WEATHER_RULES.row_faults(flat) | flags)
    )


def _counts(flagged_df: DataFrame) -> DataFrame:
    """Aggregate the counts that a micro-batch adds to each batch's DQ result."""
    copies = F.col("copies")

    def count_flagged_rows(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), copies).otherwise(0))

    violation_counts = {rule: count_flagged_rows(rule) for rule in RULE_NAMES}
    # A row previously seen only once was not flagged, so count it as a duplicate when its next copy arrives.
    violation_counts[DUPLICATE_FIELDS] += F.count_if(F.col("dup_count") - copies == 1)
    return flagged_df.groupBy("batch_id", "epoch").agg(
        F.sum(copies).alias("row_count"),
        count_flagged_rows("is_valid").alias("valid_rows"),
        *(count.alias(rule) for rule, count in violation_counts.items()),
    )
