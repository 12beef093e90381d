"""Schemas and partitioning for the tables used by the batch jobs.

Tables that receive most of a batch's rows are partitioned by batch. Low-volume tables are partitioned by day
to avoid small files.
"""

from dataclasses import replace

from pyspark.sql import functions as F

from skyledger import schema
from skyledger.functions.naming import day_folder, report_day
from skyledger.operators.rules import RULE_NAMES
from skyledger.sources.warehouse import Partition, TableSpec


def date_partition(timestamp_column: str, name: str) -> Partition:
    """Define a date partition column derived from a timestamp column."""
    return Partition(name, "date", lambda: F.col(timestamp_column).cast("date"))


BY_BATCH = (Partition("batch_id", "string"),)
BY_BATCH_DAY = (
    Partition("batch_day", "string", lambda: day_folder(F.col("batch_id"))),
)
BY_OBSERVATION_DATE = (date_partition("observed_at", "obs_date"),)
BY_ATTEMPT_DATE = (
    replace(date_partition("start_time", "start_date"), varies_within_write=False),
)

# Hourly pipeline tables.
RESPONSES = TableSpec("landing", "responses", schema.RESPONSE_SCHEMA, BY_BATCH)
# See `skyledger.sources.landing` for the line format.
LANDING = TableSpec(
    "landing",
    "documents",
    {"line": "string"} | schema.BATCH_ID_SCHEMA,
    BY_BATCH,
    format="text",
)
PROCESSED = TableSpec("processed", "flat_weather", schema.FLAT_SCHEMA, BY_BATCH)
STAGING = TableSpec("staging", "valid_weather", schema.FLAT_SCHEMA)
QUARANTINE = TableSpec("quarantine", "invalid_weather", schema.QUARANTINE_SCHEMA)
# Partitioned by batch so that a data quality check overwrites only its own batches.
QUARANTINE_BY_BATCH = TableSpec(
    "quarantine", "invalid_weather_by_batch", schema.QUARANTINE_SCHEMA, BY_BATCH
)
FINAL = TableSpec("public", "weather", schema.FINAL_SCHEMA, BY_BATCH)
AUDIT = TableSpec("metadata", "pipeline_metadata", schema.AUDIT_SCHEMA, BY_ATTEMPT_DATE)
# Stores each batch's `dq_passed` flag along with the counts it was derived from.
DQ_RESULTS = TableSpec(
    "metadata",
    "dq_verdicts",
    schema.BATCH_ID_SCHEMA
    | dict.fromkeys(
        ("row_count", "valid_rows", *RULE_NAMES, "quarantine_rows"), "bigint"
    )
    | {"dq_passed": "boolean"},
    BY_BATCH_DAY,
)

# Tables for strict publishing and recovery of quarantined rows.
STRICT = TableSpec(
    "public", "strict_weather", schema.TYPED_SCHEMA | {"copies": "bigint"}, BY_BATCH
)
REJECTED = TableSpec(
    "quarantine",
    "rejected_weather",
    schema.FLAT_SCHEMA | {"reason": "string"},
    BY_BATCH,
)
RECOVERED = TableSpec(
    "public",
    "recovered_weather",
    schema.TYPED_SCHEMA | {"repaired_fields": "string", "original": "string"},
    BY_BATCH_DAY,
)
COMPLETED = TableSpec("public", "completed_weather", schema.TYPED_SCHEMA, BY_BATCH_DAY)
UNCOMPLETED = TableSpec(
    "quarantine",
    "uncompleted_weather",
    schema.FLAT_SCHEMA | {"reason": "string"},
    BY_BATCH_DAY,
)
PURGED = TableSpec("quarantine", "purged_weather", schema.FINAL_SCHEMA, BY_BATCH_DAY)
QUARANTINE_HISTORY = TableSpec(
    "quarantine",
    "report_history",
    {"collector_id": "bigint", "file_name": "string"} | schema.QUARANTINE_SCHEMA,
    (Partition("report_day", "string", lambda: report_day(F.col("file_name"))),),
)

# Tables derived from the final table and updated incrementally as batches arrive.
KEYED_READINGS = TableSpec(
    "public",
    "readings",
    schema.READING_SCHEMA | schema.BATCH_ID_SCHEMA | {"change": "string"},
    BY_OBSERVATION_DATE,
)
MISSING_TIMESTAMP = TableSpec(
    "quarantine", "untimed_weather", schema.FINAL_SCHEMA, BY_BATCH_DAY
)
DAILY_SUMMARY = TableSpec(
    "public",
    "daily_summary",
    {"city": "string", "obs_date": "date", "readings": "bigint"}
    | dict.fromkeys(("min_temp_c", "max_temp_c", "mean_temp_c"), "double"),
    (Partition("obs_date", "date"),),
)
BATCH_DATES = TableSpec(
    "metadata", "batch_dates", schema.BATCH_ID_SCHEMA | {"obs_date": "date"}
)
READING_SKETCHES = TableSpec(
    "metadata",
    "reading_sketches",
    {"batch_day": "string", "row_count": "bigint", "sketch": "binary"},
    (Partition("batch_day", "string"),),
)

# Maintenance tables.
COMPACTED = TableSpec("public", "weather_by_day", schema.FINAL_SCHEMA, BY_BATCH_DAY)
COMPACTIONS = TableSpec("metadata", "compactions", {"generation": "bigint"})
PLACES = TableSpec("public", "places", schema.PLACE_SCHEMA | {"change": "string"})
DOCUMENT_ARCHIVE = TableSpec(
    "archive",
    "documents",
    schema.RAW_FILE_SCHEMA,
    (date_partition("modified_at", "archive_date"),),
    options={"compression": "zstd"},
)
CORRUPT_DOCUMENTS = TableSpec(
    "quarantine",
    "corrupt_documents",
    schema.RAW_FILE_SCHEMA | schema.BATCH_ID_SCHEMA,
    BY_BATCH_DAY,
)
COLLECTOR_AUDIT = TableSpec(
    "metadata", "run_audit", schema.COLLECTOR_AUDIT_SCHEMA, BY_BATCH_DAY
)
AUDIT_ARCHIVE = TableSpec(
    "archive", "run_audit", schema.COLLECTOR_AUDIT_SCHEMA, BY_BATCH_DAY
)
