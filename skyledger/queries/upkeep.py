"""Entry points for the publishing, upsert, compaction, archival and recovery jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.batches import collect_batch_ids, is_in_batches
from skyledger.plans import corrections, derived, publish, upkeep
from skyledger.plans.check import write_quarantine
from skyledger.sources import tables
from skyledger.sources.csv_reports import parse_reports
from skyledger.sources.datasets import read_dataset
from skyledger.sources.warehouse import Warehouse


def publish_strict_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return complete, fully typed, deduplicated rows, storing rejected rows separately."""
    warehouse = Warehouse.scratch(spark)
    flat_df = read_dataset(spark, data_dir, "processed_weather")
    publish.publish_strict(warehouse, flat_df, collect_batch_ids(flat_df))
    return warehouse.table(tables.STRICT).read()


def replay_repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, cast and return quarantined rows whose only errors are decimal commas or day-first dates."""
    warehouse = Warehouse.scratch(spark)
    write_quarantine(warehouse, read_dataset(spark, data_dir, "processed_weather"))
    publish.recover_quarantined(warehouse)
    return warehouse.table(tables.RECOVERED).read().drop("original")


def import_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the quarantine history table from the collectors' CSV reports."""
    warehouse = Warehouse.scratch(spark)
    publish.import_reports(warehouse, read_dataset(spark, data_dir, "quality_reports"))
    return warehouse.table(tables.QUARANTINE_HISTORY).read()


def purge_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows quarantined in the CSV reports from the history to separate storage and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    final_table = warehouse.table(tables.FINAL)
    final_table.append(read_dataset(spark, data_dir, "weather_history"))
    corrections.purge_quarantined(
        warehouse, parse_reports(read_dataset(spark, data_dir, "quality_reports"))
    )
    return final_table.read()


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return the history with each city's most frequent spelling, so variants do not split a series."""
    warehouse = Warehouse.scratch(spark)
    final_table = warehouse.table(tables.FINAL)
    final_table.append(read_dataset(spark, data_dir, "weather_history"))
    corrections.canonicalize_city_names(warehouse)
    return final_table.read()


def refresh_place_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new places and fill in missing fields from the API responses, then return the places table."""
    warehouse = Warehouse.scratch(spark)
    places_table = warehouse.table(tables.PLACES)
    places_table.append(
        read_dataset(spark, data_dir, "places").withColumn("change", F.lit("kept"))
    )
    corrections.refresh_places(
        warehouse, read_dataset(spark, data_dir, "api_responses")
    )
    return places_table.read()


def merge_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a readings table keyed by city and time from the history, upsert the staged rows, and return it."""
    warehouse = Warehouse.scratch(spark)
    derived.build_readings(warehouse, read_dataset(spark, data_dir, "weather_history"))
    derived.merge_readings(warehouse, read_dataset(spark, data_dir, "staged_weather"))
    return warehouse.table(tables.KEYED_READINGS).read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily city summary, incrementally refresh the days affected by staged batches, and return it."""
    warehouse = Warehouse.scratch(spark)
    history = read_dataset(spark, data_dir, "weather_history")
    staged = read_dataset(spark, data_dir, "staged_weather")
    derived.build_summary(warehouse, history)
    batch_ids = collect_batch_ids(staged)
    derived.refresh_summary(
        warehouse,
        history.filter(~is_in_batches(batch_ids)).unionByName(staged),
        batch_ids,
    )
    return warehouse.table(tables.DAILY_SUMMARY).read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into daily partitions without exact duplicates; return daily row counts before and after."""
    return upkeep.compact(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "weather_history")
    )


def archive_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw files by day and return the size and checksum of each restored file."""
    return upkeep.archive_documents(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "raw_files")
    )


def raw_document_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw file, from complete to corrupt, and copy corrupt files to quarantine."""
    return upkeep.triage_documents(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "raw_files")
    )


def expire_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive loaded runs older than seven days and return the remaining audit rows."""
    warehouse = Warehouse.scratch(spark)
    audit_table = warehouse.table(tables.COLLECTOR_AUDIT)
    audit_table.append(read_dataset(spark, data_dir, "run_audit"))
    upkeep.expire_audit(warehouse)
    return audit_table.read()
