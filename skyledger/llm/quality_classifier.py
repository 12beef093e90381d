"""Train and apply a quality classifier that uses only surface features of a text: length, characters and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from skyledger.llm.corpus import document_id, training_labels, sanitized_text
from skyledger.llm.text_signals import COUNTS, SIGNALS, compute_text_counts, text_counts

# Maximum number of labelled documents used to fit a model.
MAX_TRAINING_ROWS = 50_000
# The terms of a fitted model reference these features by index.
FEATURES = ("n_words", *SIGNALS)
THRESHOLD = 0.5


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to the `quality` labels of the `max_rows` labelled documents with the smallest ID hashes.

    Only the sampled IDs are broadcast and only their counts are collected, so no text is shuffled. Labels with a missing
    document, ID or value are ignored. A label applies to every row with its ID. With no labels, every score is 0.5.
    """
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    matched_labels = training_labels(labels).join(
        documents.select(document_id()), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(*hash_order).limit(max_rows)
    sample = (
        documents.select(document_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_counts(sanitized_text()).alias("counts"))
        .orderBy(*hash_order, "counts")
        .limit(max_rows)
        .select("quality", "counts.*")
        .toArrow()
    )
    counts = {name: sample[name].to_numpy() for name in COUNTS}
    return fit_additive_model(
        _build_feature_matrix(counts), sample["quality"].to_numpy(), boosting
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    signals = (
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in SIGNALS.values()
    )
    return np.column_stack((counts["n_words"], *signals))


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that a row's `text` is labelled 1. Null or empty text is scored with all features at 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(_build_feature_matrix(compute_text_counts(texts)))
        )

    return score(sanitized_text())


def classify(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for each row, without a shuffle."""
    scored = documents.select(document_id(), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_high_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `classify` predicts to be high quality, with their columns unchanged."""
    return documents.filter(quality_score(model) >= threshold)
