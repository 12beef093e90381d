"""Write and read CSV reports of quarantined rows, and parse the reports written by collectors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.naming import report_name
from skyledger.functions.readable import read_number
from skyledger.schema import QUARANTINE_SCHEMA, to_ddl

# RFC 4180 quoting, without Spark's default whitespace trimming and line-ending normalization.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MAX_FOLDER_ID_LENGTH = 63
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_CELL_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


def write_reports(
    quarantined: DataFrame, reports_dir: str, written_at: datetime
) -> None:
    """Append a report partition `batch=<id>/report_name=<name>` for each batch that has quarantined rows.

    Each partition holds one CSV file, or several if the batch is too large for one task. A batch ID that is too
    long for a directory name is replaced in the path by its SHA-256 hash.
    """
    batch_id = F.col("batch_id")
    partition_value = F.when(
        F.octet_length(batch_id) > _MAX_FOLDER_ID_LENGTH, F.sha2(batch_id, 256)
    ).otherwise(batch_id)
    report_rows = quarantined.withColumns(
        {"batch": partition_value, "report_name": F.lit(report_name(written_at))}
    )
    writer = (
        report_rows.hint("rebalance", "batch")
        .write.mode("append")
        .partitionBy("batch", "report_name")
    )
    writer.options(**_CSV_OPTIONS).csv(reports_dir)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read all records written by `write_reports`, with their report names. Empty strings are read as null."""
    schema = QUARANTINE_SCHEMA | {"batch": "string", "report_name": "string"}
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS)
        .csv(reports_dir)
        .drop("batch")
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse the CSV text in the `content` column into quarantine rows, preserving the other input columns.

    The columns and their order vary between collectors, so cells are mapped to the schema using each file's
    header. Empty cells and missing columns become null.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    split_files = files.select(
        *metadata_columns,
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0).alias("records")
    )
    split_files = split_files.withColumn(
        "header", F.transform(_split_cells(F.get("records", 0)), _unquote_cell)
    )
    positions = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in QUARANTINE_SCHEMA
        )
    )
    records = (
        split_files.withColumn("positions", positions)
        # With a non-outer explode, the optimizer infers a non-empty filter that splits each file two more times.
        .select(
            *metadata_columns,
            "positions",
            F.posexplode_outer("records").alias("line", "record")
        )
        .filter(F.col("line") > 0)
        .withColumn("cells", _split_cells(F.col("record")))
    )
    ordered_cells = F.transform(
        "positions", lambda position: _unquote_cell(F.get("cells", position))
    )
    parsed = records.select(*metadata_columns, ordered_cells.alias("cells")).select(
        *metadata_columns,
        *(
            F.col("cells")[index].alias(name)
            for index, name in enumerate(QUARANTINE_SCHEMA)
        )
    )
    return parsed.withColumn(
        "dup_count", read_number(F.col("dup_count")).try_cast("bigint")
    )


def _split_cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
