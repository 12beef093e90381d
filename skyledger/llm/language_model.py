"""Score documents with an n-gram language model trained on a subset of them.

The model is unpruned and too large for a single machine, so it is never built in full. Instead, each bundle of texts
uses corpus-wide counts to build only the part of the automaton reachable from its tokens, then traverses it once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.automaton import BackoffAutomaton, SmoothingParams
from skyledger.llm.corpus import document_id, sanitized_text
from skyledger.llm.ngram_counts import Bundle, build_bundles_with_counts, iter_rows

# Bytes of text per bundle. A task needs about 20 times this much memory.
BUNDLE_BYTES = 9_000_000

_SCORE_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: SmoothingParams = SmoothingParams(),
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Score all documents with an n-gram model of the given `order`, trained on the rows where `training` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each output row has `doc_id`,
    `training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens), the text's log10
    probability under an add-one unigram baseline (`base_score`) and under the model (`score`), and its `perplexity`.

    Null or empty text yields only the end token. Duplicate rows are each trained on and scored, regardless of ID.
    With no training data the unknown word is the only outcome, so all scores are 0. Scores are independent of
    `bundle_bytes` and of partitioning; a text larger than `bundle_bytes` gets its own bundle.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1")

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score_bundle(row, order, smoothing) for row in iter_rows(batches))

    texts = documents.select(
        document_id(),
        F.coalesce(training, F.lit(False)).alias("training"),
        sanitized_text(),
    )
    scores = build_bundles_with_counts(texts, order, bundle_bytes).mapInArrow(
        score_batches, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _score_bundle(
    row: pa.StructScalar, order: int, smoothing: SmoothingParams
) -> pa.RecordBatch:
    bundle = Bundle(row)
    root_total = row["train_tokens"].as_py() + row["train_words"].as_py() + 1
    end_token = bundle.tokens[-1]
    counts = bundle.word_totals
    automaton = BackoffAutomaton(
        counts, list(bundle.corpus_ngrams(order)), end_token, root_total, smoothing
    )

    def sum_by_document(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, bundle.starts)

    return pa.record_batch(
        {
            name: bundle.documents.field(name)
            for name in ("doc_id", "training", "n_tokens")
        }
        | {
            "n_known": sum_by_document(np.sign(counts)[bundle.tokens]),
            "train_tokens": pa.repeat(row["train_tokens"], len(bundle.starts)),
            "base_score": sum_by_document(
                np.log10((counts + 1) / root_total)[bundle.tokens]
            ),
            "score": sum_by_document(automaton.traverse(bundle.tokens)),
        }
    )
