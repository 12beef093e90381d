"""Readers for the input datasets. Explicit schemas avoid triggering a schema inference job."""

import re
from collections.abc import Collection
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.naming import DOCUMENT_SUFFIX
from skyledger.schema import (
    COLLECTOR_AUDIT_SCHEMA,
    FINAL_SCHEMA,
    FLAT_SCHEMA,
    PLACE_SCHEMA,
    RAW_FILE_SCHEMA,
    RESPONSE_SCHEMA,
    SETTINGS_FILE_SCHEMA,
    to_ddl,
)
from skyledger.scratch import resolve_hadoop_path
from skyledger.sources.warehouse import escape_glob

# Approximate micro-batch size when a stream is processing a backlog.
INCREMENT_BYTES = 64 * 2**30

DATASET_SCHEMAS = {
    "settings_files": SETTINGS_FILE_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "raw_files": RAW_FILE_SCHEMA,
    "processed_weather": FLAT_SCHEMA,
    "staged_weather": FINAL_SCHEMA,
    "weather_history": FINAL_SCHEMA,
    "run_audit": COLLECTOR_AUDIT_SCHEMA,
    "quality_reports": {
        "collector_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "places": PLACE_SCHEMA,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(to_ddl(DATASET_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a streaming file source. The path must be a directory."""
    reader = spark.readStream.schema(to_ddl(DATASET_SCHEMAS[name])).option(
        "maxBytesPerTrigger", INCREMENT_BYTES
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_text_files(
    spark: SparkSession, input_dir: str, batch_ids: Collection[str] | None = None
) -> DataFrame:
    """Read a directory of text files, such as documents or CSV reports, as one `raw_files` row per non-empty file.

    If `batch_ids` is given, only files named `*_<batch id>.json` are read.
    """
    escaped_ids = ",".join(
        escape_glob(batch_id).replace(",", "\\,") for batch_id in batch_ids or ()
    )
    glob_pattern = "*" if batch_ids is None else f"*_{{{escaped_ids}}}{DOCUMENT_SUFFIX}"
    visible_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(input_dir)
    )
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
    files = visible_files.select(file_name, "modificationTime", "content")
    if hidden_files := _list_hidden_files(spark, input_dir, batch_ids):
        hidden_df = spark.createDataFrame(
            hidden_files, "file_name string, millis bigint, uri string"
        )
        content = F.arrow_udf(_read_files, "binary")("uri")
        files = files.union(
            hidden_df.select("file_name", F.timestamp_millis("millis"), content)
        )
    return files.select(
        "file_name",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _list_hidden_files(
    spark: SparkSession, input_dir: str, batch_ids: Collection[str] | None
) -> list[tuple[str, int, str]]:
    """List the name, modification time and URI of files that Spark skips because they start with `.` or `_`."""
    file_system, pattern = resolve_hadoop_path(spark, f"{input_dir}/[._]*")
    suffixes = (
        ""
        if batch_ids is None
        else tuple(f"_{batch_id}{DOCUMENT_SUFFIX}" for batch_id in batch_ids)
    )
    return [
        (
            file.getPath().getName(),
            file.getModificationTime(),
            file.getPath().toString(),
        )
        for file in file_system.globStatus(pattern) or ()
        if file.getPath().getName().endswith(suffixes)
        and file.isFile()
        and file.getLen()
    ]


def _read_files(addresses: pa.Array) -> pa.Array:
    def read_bytes(uri: str) -> bytes:
        file_system, path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
        )
        with file_system.open_input_file(path) as file:
            return file.read()

    return pa.array([read_bytes(uri) for uri in addresses.to_pylist()], pa.binary())


def read_settings_file(
    spark: SparkSession, path: str, collector_id: int = 0
) -> DataFrame:
    """Read a single collector's settings file as a `settings_files` row."""
    id_columns = dict.fromkeys(
        ("settings_id", "collector_id"), F.lit(collector_id).cast("bigint")
    )
    files = read_text_files(spark, path).withColumnRenamed("modified_at", "saved_at")
    return files.withColumns(id_columns).select(*SETTINGS_FILE_SCHEMA)
