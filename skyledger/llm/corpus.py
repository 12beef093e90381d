"""Helpers for reading corpus tables and joining results computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Maximum number of entries to broadcast. At a few numbers per entry, this is about 30 MB per executor.
MAX_BROADCAST_ENTRIES = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def training_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` label (0 or 1) per `doc_id`. Nulls and other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return valid_labels.groupBy(document_id()).agg(
        F.max("quality").cast("int").alias("quality")
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to `spark.sql.shuffle.partitions` so AQE does not coalesce small but expensive partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_if_small(
    df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise leave it to be shuffled.

    Size is the row count, or the sum of `entries_per_row` if given.
    """
    size = (
        df.count()
        if entries_per_row is None
        else df.agg(F.zeroifnull(F.sum(entries_per_row))).first()[0]
    )
    return F.broadcast(df) if size <= MAX_BROADCAST_ENTRIES else df


def document_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Return the condition for joining documents to materialized results on `doc_id` (null-safe) and `text_hash`."""
    return documents["doc_id"].eqNullSafe(results["doc_id"]) & (
        text_hash() == results["text_hash"]
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against `exclusions` on `doc_id` and `text_hash`.

    Small exclusion sets are broadcast to avoid shuffling the document text.
    """
    exclusions = broadcast_if_small(
        materialize(exclusions.select("doc_id", "text_hash").distinct())
    )
    return documents.join(
        exclusions, document_join_condition(documents, exclusions), "left_anti"
    )
