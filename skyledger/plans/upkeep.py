"""Table maintenance: compaction, archiving and retention. Each job persists the new copy before retiring the old."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import hours_interval
from skyledger.functions.naming import batch_day
from skyledger.operators.attempts import RUN_KEY, is_successful_load
from skyledger.operators.documents import classify_files, with_batch_id
from skyledger.operators.groups import (
    aggregate_high_cardinality,
    fingerprint,
    deduplicate_rows,
)
from skyledger.schema import COLLECTOR_AUDIT_SCHEMA, FINAL_SCHEMA
from skyledger.scratch import materialize
from skyledger.sources import tables
from skyledger.sources.warehouse import Table, Warehouse

AUDIT_RETENTION_HOURS = 7 * 24


class VerificationError(RuntimeError):
    """Raised when data read back after a write does not match the expected data."""


def compact(warehouse: Warehouse, history_df: DataFrame) -> DataFrame:
    """Compact the final table into daily partitions, dropping exact duplicates; return the row count changes per day.

    Writes alternate between two tables, so at most two copies exist. The new table becomes current only after it is
    verified to contain every distinct row. The previous one stays readable until the next run overwrites it.
    """
    generation = _get_latest_generation(warehouse) + 1
    target_table = _get_generation_table(warehouse, generation)
    target_table.replace(deduplicate_rows(history_df), target_table.partitions())
    reconciliation_df = materialize(
        reconcile_compaction(history_df, target_table.read())
    )
    if not reconciliation_df.filter("rows_lost > 0").isEmpty():
        raise VerificationError(
            f"{target_table.name} lacks rows of the table that it was to replace"
        )
    warehouse.table(tables.COMPACTIONS).append(
        warehouse.spark.range(generation, generation + 1, 1, 1).toDF("generation")
    )
    read_compacted(warehouse)
    return reconciliation_df.drop("rows_lost")


def read_compacted(warehouse: Warehouse) -> DataFrame:
    """Read the latest verified compaction from any session, and point the `public.weather_by_day` view at it."""
    view_name = (
        f"{warehouse.namespace(tables.COMPACTED.namespace)}.{tables.COMPACTED.name}"
    )
    current_table = _get_generation_table(warehouse, _get_latest_generation(warehouse))
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {current_table.name}"
    )
    return current_table.read()


def _get_latest_generation(warehouse: Warehouse) -> int:
    return (
        warehouse.table(tables.COMPACTIONS)
        .read()
        .agg(F.zeroifnull(F.max("generation")))
        .first()[0]
    )


def _get_generation_table(warehouse: Warehouse, generation: int) -> Table:
    return warehouse.table(
        replace(tables.COMPACTED, name=f"{tables.COMPACTED.name}_{generation % 2}")
    )


def reconcile_compaction(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts per batch day and count the distinct rows missing from `after_df`.

    Rows are matched by hash, so the comparison shuffles a few bytes per row instead of both full tables.
    """

    def hash_rows(df: DataFrame, is_after: bool) -> DataFrame:
        row_hash = fingerprint(df.select(*FINAL_SCHEMA)).alias("fingerprint")
        return df.select("batch_id", row_hash, F.lit(is_after).alias("is_after"))

    hash_counts_df = aggregate_high_cardinality(
        hash_rows(before_df, False).unionByName(hash_rows(after_df, True)),
        ["batch_id", "fingerprint"],
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
        most_groups=before_df.count(),
    )
    return hash_counts_df.groupBy(batch_day(F.col("batch_id")).alias("batch_day")).agg(
        F.count_distinct("batch_id").alias("batches"),
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        (F.sum("before") - F.sum("after")).alias("rows_removed"),
        F.count_if(F.col("after") == 0).alias("rows_lost"),
    )


def archive_documents(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Upsert landed files into compressed daily archives, verify them, and return the manifest of the days written."""
    archive_table = warehouse.table(tables.DOCUMENT_ARCHIVE)
    archive_table.upsert(files_df, ["file_name", "modified_at"])
    manifest_df = materialize(
        build_manifest(archive_table.read(archive_table.partitions_of(files_df)))
    )
    if (
        not build_manifest(files_df)
        .join(manifest_df, ["file_name", "sha256"], "left_anti")
        .isEmpty()
    ):
        raise VerificationError(
            f"{archive_table.name} does not restore every file as it was"
        )
    return manifest_df


def build_manifest(files_df: DataFrame) -> DataFrame:
    """Return the archive date, batch ID, size and checksum of each file."""
    return with_batch_id(files_df).select(
        "file_name",
        F.col("modified_at").cast("date").alias("archive_date"),
        "batch_id",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def triage_documents(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Quarantine a full copy of each corrupt file and return every file's classification. Each file is parsed once."""
    is_corrupt = F.col("verdict") == "corrupt"
    classified_df = materialize(
        classify_files(files_df).withColumn(
            "content", F.when(is_corrupt, F.col("content"))
        )
    )
    warehouse.table(tables.CORRUPT_DOCUMENTS).upsert(
        classified_df.filter(is_corrupt), ["file_name"]
    )
    return classified_df.select("file_name", "batch_id", "verdict", "missing_fields")


def expire_audit(
    warehouse: Warehouse, retention_hours: int = AUDIT_RETENTION_HOURS
) -> None:
    """Move successfully loaded runs with no rows in the retention window from the audit table to its archive.

    The window ends at the latest audit row, so nothing expires while the system is idle. Only partitions with expired
    runs are rewritten. The archive is upserted first, keyed on all columns, so an interrupted run is safe to retry.
    """
    audit_table = warehouse.table(tables.COLLECTOR_AUDIT)
    archive_table = warehouse.table(tables.AUDIT_ARCHIVE)
    run_keys = list(RUN_KEY)
    audit_df = audit_table.read()
    cutoff = audit_df.agg(F.max("inserted_at")).scalar() - hours_interval(
        retention_hours
    )
    runs_df = audit_df.groupBy(*run_keys).agg(
        F.bool_or(is_successful_load()).alias("loaded"),
        F.max("inserted_at").alias("last"),
    )
    expired_df = materialize(
        runs_df.filter(F.col("loaded") & (F.col("last") < cutoff)).select(*run_keys)
    )
    if affected_partitions := audit_table.partitions_of(expired_df):
        audit_df = audit_table.read(affected_partitions)
        archive_table.upsert(
            audit_df.join(expired_df, run_keys, "left_semi"),
            list(COLLECTOR_AUDIT_SCHEMA),
        )
        audit_table.replace(
            audit_df.join(expired_df, run_keys, "left_anti"), affected_partitions
        )
