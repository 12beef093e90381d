"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. `data_dir` contains the
`labels` and `benchmark` tables. Every stage except the last returns only the five columns of `documents`.

All stages treat null text as empty, pass through nulls in other columns, evaluate rows with a shared or null id by
their own text, and return an empty result for empty input. Duplicate rows are kept or dropped together until the second
stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import packing, queries
from skyledger.llm.corpus import DOCUMENT_COLUMNS, read_table
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.quality_classifier import filter_high_quality
from skyledger.llm.secrets import redact
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents scoring below 0.5. Keep all if none are labelled."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_high_quality(docs, queries.train_quality_model(docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with its verdict's placeholder and update `n_chars` if the length changed. Keep all rows.

    Copied example keys are also redacted, because leaked keys spread in the same way.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted = redact(
        docs.withColumn("old_length", F.length("text")), queries.scan_for_secrets(docs)
    )
    length = F.when(
        F.length("text") != F.col("old_length"), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk with its sequence position and token `ids`, for `packing.assemble_sequences`."""
    packed = packing.pack_pieces(
        queries.pieces_with_checksums(docs), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
