"""Flatten documents and load the provider's API responses as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.concurrency import meanwhile
from skyledger.functions.clock import timestamp_literal
from skyledger.functions.logic import any_of
from skyledger.operators.conversion import (
    get_field_columns,
    are_fields_valid,
    cast_fields,
)
from skyledger.operators.documents import filter_batch_files, flatten, flatten_responses
from skyledger.schema import FLAT_SCHEMA, READING_SCHEMA, to_ddl
from skyledger.scratch import temporary_table
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.streaming import tables
from skyledger.streaming.increments import add_increment
from skyledger.streaming.runner import create_checkpointed_writer

_FLAT_FILE_ROW = {"file_name": "string"} | FLAT_SCHEMA
# A micro-batch with more days than this is treated as a backfill, and its partitions are read without time filters.
_MAX_TIME_FILTERS = 31


def flatten_files(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Flatten landed files and append the rows, partitioned by batch. Spark's file sink writes them exactly once."""
    flat_df = flatten(filter_batch_files(files)).select(*_FLAT_FILE_ROW)
    writer = (
        create_checkpointed_writer(warehouse, flat_df, "flatten_files")
        .format("parquet")
        .partitionBy("batch_id")
    )
    return writer.option("path", _get_flat_output_path(warehouse))


def read_flattened_rows(warehouse: Warehouse) -> DataFrame:
    """Read the rows committed by `flatten_files`."""
    return warehouse.spark.read.schema(to_ddl(_FLAT_FILE_ROW)).parquet(
        _get_flat_output_path(warehouse)
    )


def _get_flat_output_path(warehouse: Warehouse) -> str:
    return warehouse.folder("processed", "live_flat_weather")


def load_readings(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Deduplicate and store valid readings, and quarantine usable responses that fail field validation."""
    return create_checkpointed_writer(
        warehouse, responses, "load_readings"
    ).foreachBatch(partial(absorb_responses, warehouse))


def absorb_responses(warehouse: Warehouse, responses: DataFrame, epoch: int) -> None:
    """Process one micro-batch of `load_readings`."""
    readings_table, rejected_table = map(
        warehouse.table, (tables.READINGS, tables.REJECTED_RESPONSES)
    )
    flat_df = flatten_responses(responses).withColumn(
        "is_sound", are_fields_valid(get_field_columns())
    )
    # The response body is only needed for rows that will be quarantined.
    flat_df = flat_df.withColumn("body", F.when(~F.col("is_sound"), F.col("body")))
    with temporary_table(flat_df) as flagged_df:
        invalid_df = flagged_df.filter(~F.col("is_sound"))
        with meanwhile(
            warehouse.spark,
            add_increment,
            rejected_table,
            invalid_df,
            epoch,
            rejected_table.partitions_of(invalid_df),
        ):
            typed_df = cast_fields(flagged_df.filter("is_sound"))
            valid_df = typed_df.withColumnRenamed("last_updated", "observed_at").select(
                *READING_SCHEMA
            )
            existing_df = read_overlapping_readings(readings_table, valid_df).join(
                valid_df, ["city", "observed_at"], "left_semi"
            )
            readings_table.append(
                valid_df.distinct().join(existing_df, list(READING_SCHEMA), "left_anti")
            )


def read_overlapping_readings(
    readings_table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read the stored readings within each day's incoming time range, so files outside those ranges can be skipped."""
    observed_at = F.col("observed_at")
    time_ranges = (
        incoming_df.groupBy(observed_at.cast("date").cast("string"))
        .agg(F.min(observed_at), F.max(observed_at))
        .collect()
    )
    existing_df = readings_table.read([day for day, _, _ in time_ranges])
    if len(time_ranges) > _MAX_TIME_FILTERS:
        return existing_df
    return existing_df.filter(
        any_of(
            observed_at.between(timestamp_literal(start), timestamp_literal(end))
            for _, start, end in time_ranges
        )
    )
