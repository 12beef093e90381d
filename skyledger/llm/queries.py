"""Operators configured with production settings, each exposed as a `(spark, data_dir)` query over full tables.

`data_dir` holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text) and `conversations` (conv_id, turn, role, text) as Parquet. Each query requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import packing, quality_classifier, quality_rules, secrets
from skyledger.llm.additive_model import AdditiveModel
from skyledger.llm.chat import build_perspective_examples
from skyledger.llm.corpus import read_table
from skyledger.llm.decontamination import measure_contamination
from skyledger.llm.language_model import score_documents
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.tokenizer import Tokenizer

SEQUENCE_TOKENS = 1024
END_ID = 2


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `n_folds`, equals `fold`. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~_in_fold(2, 7)
    )
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )


def scan_for_secrets(documents: DataFrame) -> DataFrame:
    """Run `find_secrets` with `source` as the owner and `lang` as the repository within that owner."""
    return secrets.find_secrets(
        documents, owner=F.col("source"), repository=F.col("lang")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and verdict and a digest of the base spans.

    Spans from base detectors cover the full match, so an assignment's span starts at its keyword.
    """

    def format_spans(matches: Column) -> Column:
        return F.array_join(
            F.transform(
                matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    start = F.when(
        F.col("kind").isin(*secrets.BASE_KINDS), F.col("match_start")
    ).otherwise(F.col("start"))
    spans = scan_for_secrets(read_table(spark, data_dir, "documents")).withColumn(
        "start", start
    )
    base_secrets = F.filter(
        "secrets", lambda secret: secret.kind.isin(*secrets.BASE_KINDS)
    )
    return secrets.secrets_by_document(spans).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in secrets.BASE_KINDS),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in secrets.REDACTION_MARKERS),
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality_classifier.fit_classifier(documents, labels.filter(~_in_fold(1, 3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the quality classifier."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality_classifier.classify(
        documents, train_quality_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Run `split_into_pieces` for 1,024-token sequences with the default vocabulary and checksum each piece's ids."""
    pieces = packing.split_into_pieces(documents, Tokenizer(), SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence, aiming to minimize the number of sequences."""
    return packing.pack_pieces(
        pieces_with_checksums(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize every conversation once for each participant, with that participant's loss mask."""
    return build_perspective_examples(
        read_table(spark, data_dir, "conversations"), Tokenizer(specials_as_text=True)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id", "group_size")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    overlap = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


# Brute-force DuckDB equivalent of `benchmark_contamination`. Expects the tables as views, with unique ids.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL SELECT 'item', item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM split WHERE side = 'item' AND len(words) > 0
), document_words AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE side = 'document'
), document_windows AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM document_words
), hits AS (
    SELECT id, item_id, unnest(range(place, place + item_windows.width)) AS place
    FROM document_windows, (SELECT DISTINCT width FROM item_windows) AS widths, item_windows
    WHERE array_to_string(ahead[1:widths.width], ' ') = run
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'document'
"""


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the fixed quality rules and the cutoffs calibrated for its language."""
    metrics = quality_rules.compute_quality_metrics(
        read_table(spark, data_dir, "documents"), stratum=F.col("lang")
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality_rules.apply_cutoffs(metrics, cutoffs)
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )
