"""Compute exact corpus-wide n-gram counts and join them back to the texts that contain the n-grams.

Texts are stored in bundles of about a million tokens. Each bundle hash-partitions its distinct n-grams into shards,
along with their counts in the bundle's training texts. Each shard sums the counts and returns the totals to the
requesting bundles. As a result, one shuffle handles both aggregation and lookup, no task holds more than one bundle or
shard, and even the most frequent n-gram adds only one entry per bundle to its shard.

Words are counted first and assigned IDs, with smaller IDs for frequent words. Longer n-grams are encoded with these IDs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import blocks
from skyledger.llm.automaton import Ngrams
from skyledger.llm.batches import sizes_to_offsets, rebatch_by_bytes
from skyledger.llm.ranking import factorize_rows, extend_hashes, rank
from skyledger.scratch import materialize

_BUNDLE_SCHEMA = (
    "documents array<struct<doc_id: bigint, training: boolean, n_tokens: bigint>>, tokens binary,"
    " words binary, counts binary, train_tokens bigint"
)
_WORD_REQUEST_SCHEMA = (
    "bundle bigint, shard bigint, words binary, places binary, counts binary"
)
_WORD_RESPONSE_SCHEMA = (
    "bundle bigint, places binary, numbers binary, totals binary, train_words bigint"
)
_NGRAM_REQUEST_SCHEMA = "bundle bigint, length bigint, shard bigint, heads binary, tails binary, counts binary"
_NGRAM_RESPONSE_SCHEMA = "bundle bigint, length bigint, shard bigint, totals binary"


def build_bundles_with_counts(
    texts: DataFrame, order: int, bundle_bytes: int
) -> DataFrame:
    """Convert rows of `doc_id`, `training` and `text` into `Bundle` rows with counts for n-grams up to `order` words.

    Each row also includes the total training token count (`train_tokens`) and vocabulary size (`train_words`).
    """
    bundled_texts = texts.mapInArrow(
        partial(_iter_bundles, bundle_bytes=bundle_bytes), _BUNDLE_SCHEMA
    )
    bundles = materialize(
        bundled_texts.withColumn("bundle", F.monotonically_increasing_id())
    )
    # Use one shard per bundle so that shards and bundles are about the same size.
    shards, train_tokens = bundles.agg(F.count("*"), F.sum("train_tokens")).first()

    word_responses = (
        bundles.select("bundle", "words", "counts")
        .mapInArrow(partial(_build_word_requests, shards=shards), _WORD_REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda questions: _build_word_responses(questions, shards),
            _WORD_RESPONSE_SCHEMA,
        )
    )
    response = F.struct("places", "numbers", "totals")
    responses_by_bundle = word_responses.groupBy("bundle").agg(
        F.collect_list(response).alias("word_answers")
    )
    with_word_ids = bundles.select("bundle", "documents", "tokens").join(
        responses_by_bundle, "bundle"
    )
    ngram_responses = (
        with_word_ids.mapInArrow(
            partial(_build_ngram_requests, order=order, shards=shards),
            _NGRAM_REQUEST_SCHEMA,
        )
        .groupBy("length", "shard")
        .applyInArrow(_build_ngram_responses, _NGRAM_RESPONSE_SCHEMA)
        .groupBy("bundle")
        .agg(
            F.collect_list(F.struct("length", "shard", "totals")).alias("ngram_answers")
        )
    )
    return with_word_ids.join(ngram_responses, "bundle", "left").withColumns(
        {
            "shards": F.lit(shards),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
            "train_words": word_responses.agg(F.sum("train_words")).scalar(),
        }
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


class Bundle:
    """A decoded bundle of `documents`. Its `tokens` are indices into `word_totals`, and each text has an end token."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        responses = row["word_answers"].values
        word_ids, _ = blocks.decode_varints(responses.field("numbers"))
        self.word_numbers, sort_order, ranks = rank(word_ids)
        index_map = np.empty(len(word_ids), np.int32)
        index_map[blocks.decode_deltas(responses.field("places"))] = ranks
        self.documents = row["documents"].values
        self.tokens = index_map[blocks.decode_varints(pa.array([row["tokens"]]))[0]]
        self.starts = sizes_to_offsets(self.documents.field("n_tokens").to_numpy())[:-1]
        self.word_totals = blocks.decode_varints(responses.field("totals"))[0][
            sort_order
        ]

    def own_ngrams(
        self, order: int, shards: int
    ) -> Iterator[tuple[Ngrams, np.ndarray]]:
        """For each length from 2 to `order`, yield the n-grams (sorted by word ID, with local counts) and their shards.

        The preceding end token acts as a text's start marker, and no n-gram extends back past it.
        """
        training = self.documents.field("training").to_numpy(zero_copy_only=False)
        training_mask = np.repeat(training, self.documents.field("n_tokens").to_numpy())
        ngram_indices = self.tokens
        hashes = extend_hashes(0, self.word_numbers)
        for length in range(2, order + 1):
            ngrams, ngram_indices = self._one_word_longer(
                ngram_indices, length, training_mask
            )
            hashes = extend_hashes(
                hashes[ngrams.history], self.word_numbers[ngrams.word]
            )
            yield ngrams, _assign_shards(hashes, shards)

    def _one_word_longer(
        self, lower_order_indices: np.ndarray, length: int, training_mask: np.ndarray
    ) -> tuple[Ngrams, np.ndarray]:
        """Extend the n-grams by one word. Input and output indices identify the n-gram ending at each token, or are -1."""
        prefix_indices = np.roll(lower_order_indices, 1)
        word_bits = len(self.word_numbers).bit_length()
        if length > 2:
            prefix_indices[self.starts] = -1
        has_prefix = prefix_indices >= 0
        keys, first_indices, inverse = rank(
            prefix_indices[has_prefix].astype(np.int64) << word_bits
            | self.tokens[has_prefix]
        )
        history = (keys >> word_bits).astype(np.int32)
        word = (keys & ((1 << word_bits) - 1)).astype(np.int32)
        ngram_indices = np.full(len(self.tokens), -1, np.int32)
        ngram_indices[has_prefix] = inverse
        counts = np.bincount(inverse[training_mask[has_prefix]], minlength=len(keys))
        return (
            Ngrams(
                history, word, lower_order_indices[has_prefix][first_indices], counts
            ),
            ngram_indices,
        )

    def corpus_ngrams(self, order: int) -> Iterator[Ngrams]:
        """Yield the bundle's n-grams with corpus-wide counts. Relies on shard responses preserving request order."""
        for length, (ngrams, shard_ids) in enumerate(
            self.own_ngrams(order, self._row["shards"].as_py()), 2
        ):
            responses = self._row["ngram_answers"].values
            responses = responses.filter(
                pc.equal(responses.field("length"), length)
            ).sort(by="shard")
            totals = np.empty_like(ngrams.count)
            totals[np.argsort(shard_ids, kind="stable")], _ = blocks.decode_varints(
                responses.field("totals")
            )
            yield replace(ngrams, count=totals)


def _iter_bundles(
    batches: Iterable[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    yield from map(_build_bundle, rebatch_by_bytes(batches, bundle_bytes))
    # Later tasks on this worker use NumPy, which cannot reuse memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _build_bundle(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch into a bundle row. Appending a space to each text yields an empty word, used as the end token."""
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(batch["text"].cast(pa.string())), " ", ""
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))
    lengths = token_lists.value_lengths().cast(pa.int64())
    encoded = token_lists.flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    words = encoded.dictionary
    training_mask = np.repeat(
        batch["training"].to_numpy(zero_copy_only=False), lengths.to_numpy()
    )
    counts = np.bincount(tokens[training_mask], minlength=len(words))
    frequency_order = np.argsort(-np.bincount(tokens))
    documents = (
        batch.select(["doc_id", "training"])
        .append_column("n_tokens", lengths)
        .to_struct_array()
    )
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(batch)], documents),
            "tokens": blocks.encode_varints(
                np.argsort(frequency_order)[tokens], [len(tokens)]
            ),
            "words": blocks.encode_words(words.take(frequency_order), [len(words)]),
            "counts": blocks.encode_varints(counts[frequency_order], [len(words)]),
            "train_tokens": [counts.sum()],
        }
    )


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def _partition_by_shard(
    shard_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort entries by shard, the non-empty shard IDs, and the entry count of each."""
    sizes = np.bincount(shard_ids)
    return np.argsort(shard_ids, kind="stable"), np.flatnonzero(sizes), sizes[sizes > 0]


def _build_word_requests(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        words = blocks.decode_words(pa.array([row["words"]]))
        counts, _ = blocks.decode_varints(pa.array([row["counts"]]))
        hashes = pd.util.hash_array(
            words.to_numpy(zero_copy_only=False), categorize=False
        )
        sort_order, target_shards, sizes = _partition_by_shard(
            _assign_shards(hashes, shards)
        )
        yield pa.record_batch(
            {
                "bundle": pa.repeat(row["bundle"], len(sizes)),
                "shard": target_shards,
                "words": blocks.encode_words(words.take(sort_order), sizes),
                "places": blocks.encode_deltas(sort_order, sizes),
                "counts": blocks.encode_varints(counts[sort_order], sizes),
            }
        )


def _build_word_responses(questions: pa.Table, shards: int) -> pa.Table:
    """Sum word counts and assign word IDs. IDs depend only on the shard's contents, so task retries are deterministic."""
    questions = pa.concat_batches(questions.to_batches())
    counts, sizes = blocks.decode_varints(questions["counts"])
    encoded = blocks.decode_words(questions["words"]).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    totals = np.bincount(word_indices, counts).astype(np.int64)
    sort_keys = [("total", "descending"), ("word", "ascending")]
    ranks = np.argsort(
        pc.sort_indices(
            pa.table({"total": totals, "word": encoded.dictionary}), sort_keys
        ).to_numpy()
    )
    word_ids = ranks * shards + questions["shard"][0].as_py()
    return pa.table(
        {
            "bundle": questions["bundle"],
            "places": questions["places"],
            "numbers": blocks.encode_varints(word_ids[word_indices], sizes),
            "totals": blocks.encode_varints(totals[word_indices], sizes),
            "train_words": np.pad([np.count_nonzero(totals)], (0, len(sizes) - 1)),
        }
    )


def _build_ngram_requests(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        bundle = Bundle(row)
        word_ids = bundle.word_numbers.astype(
            np.min_scalar_type(bundle.word_numbers[-1])
        )
        id_columns = [word_ids]
        for length, (ngrams, shard_ids) in enumerate(
            bundle.own_ngrams(order, shards), 2
        ):
            if not len(shard_ids):
                break
            id_columns = [
                *(column[ngrams.history] for column in id_columns),
                word_ids[ngrams.word],
            ]
            sort_order, target_shards, sizes = _partition_by_shard(shard_ids)
            heads, *tails = (column[sort_order] for column in id_columns)
            yield pa.record_batch(
                {
                    "bundle": pa.repeat(row["bundle"], len(sizes)),
                    "length": np.full(len(sizes), length),
                    "shard": target_shards,
                    "heads": blocks.encode_deltas(heads, sizes),
                    "tails": blocks.encode_varints(
                        np.column_stack(tails).ravel(), sizes * (length - 1)
                    ),
                    "counts": blocks.encode_varints(ngrams.count[sort_order], sizes),
                }
            )


def _build_ngram_responses(questions: pa.Table) -> pa.Table:
    questions = pa.concat_batches(questions.to_batches())
    counts, sizes = blocks.decode_varints(questions["counts"])
    tails = blocks.decode_varints(questions["tails"])[0].reshape(len(counts), -1).T
    ngram_indices = factorize_rows([blocks.decode_deltas(questions["heads"]), *tails])
    totals = blocks.encode_varints(
        np.bincount(ngram_indices, counts).astype(np.int64)[ngram_indices], sizes
    )
    return pa.table(
        questions.select(["bundle", "length", "shard"]).append_column("totals", totals)
    )
