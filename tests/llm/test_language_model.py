import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import automaton, blocks
from skyledger.llm.automaton import BackoffAutomaton, Ngrams, SmoothingParams
from skyledger.llm.batches import rebatch_by_bytes
from skyledger.llm.language_model import score_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    generate_prose,
    split_words,
)

SMOOTHING = SmoothingParams()


class ReferenceModel:
    """Reference n-gram model that applies the smoothing formula directly to each token, without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], word] += 1
                    self.histories[history[start:]] += 1
        self.words = {word for _, word in self.counts}

    def events(self, text):
        tokens = [" start", *split_words(ascii_lower(text)), " end"]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        if not history:
            return (self.counts[(), word] + 1) / (
                self.histories[()] + len(self.words) + 1
            )
        backoff_prob = self.probability(history[1:], word)
        prior_count = SMOOTHING.prior_count
        backoff_weight = SMOOTHING.shorter_share
        smoothed_prob = (self.counts[history, word] + prior_count * backoff_prob) / (
            self.histories[history] + prior_count
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def figures(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(word in self.words for _, word in events),
            self.histories[()],
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


@pytest.mark.parametrize("order, bundle_bytes", [(3, 4000), (1, 10**6), (5, 30_000)])
def test_scores_match_reference_model(spark, order, bundle_bytes):
    rng = Random(order)
    rows = [
        (n, generate_prose(rng, rng.randint(1, 150), 12).title()) for n in range(60)
    ]
    rows += [(61, generate_prose(rng, 15_000, 400)), *EDGE_CASE_ROWS]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    scored_df = score_documents(
        make_corpus(spark, rows),
        F.col("doc_id") % 3 > 0,
        order,
        bundle_bytes=bundle_bytes,
    )
    actual = scored_df.select(
        F.coalesce("doc_id", F.lit(-1)), *scored_df.columns[2:7]
    ).collect()
    expected = [
        (-1 if doc_id is None else doc_id, *model.figures(text))
        for doc_id, text in rows
    ]
    np.testing.assert_allclose(sorted(map(tuple, actual)), sorted(expected), rtol=1e-9)


@pytest.mark.parametrize("at_once", [1, 7, 10**6])
def test_automaton_is_independent_of_build_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(automaton, "_NGRAMS_AT_ONCE", at_once)
    rng, vocab = Random(0), [" end", *"abcde"]
    model = ReferenceModel(
        [" ".join(rng.choices("abcd", k=length)) for length in range(9)], 3
    )

    def build_all_ngrams(length):
        keys = np.arange(6**length)
        ngrams = [
            [vocab[int(digit)] for digit in np.base_repr(key, 6).zfill(length)]
            for key in keys
        ]
        counts = [
            model.counts[
                tuple(word.replace(" end", " start") for word in ngram[:-1]), ngram[-1]
            ]
            for ngram in ngrams
        ]
        return Ngrams(keys // 6, keys % 6, keys % 6 ** (length - 1), np.array(counts))

    root_total = model.histories[()] + len(model.words) + 1
    tokens = rng.choices("abcde", k=400)
    backoff_automaton = BackoffAutomaton(
        build_all_ngrams(1).count,
        [build_all_ngrams(2), build_all_ngrams(3)],
        0,
        root_total,
        SMOOTHING,
    )
    expected = [
        math.log10(model.probability(*event))
        for event in model.events(" ".join(tokens))
    ]
    np.testing.assert_allclose(
        backoff_automaton.traverse(np.array([*map(vocab.index, tokens), 0])), expected
    )


def test_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel(["a b a c", "b a b", ""], 3)
    for history in [(), (" start",), ("a", "b"), ("c", "c"), ("unknown", "a")]:
        assert sum(
            model.probability(history, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained_scores = score_documents(
        make_corpus(spark, [(1, ""), (2, None)]), F.lit(False)
    ).collect()
    assert {
        (row.n_tokens, row.train_tokens, row.base_score, row.score)
        for row in untrained_scores
    } == {(1, 0, 0, 0)}
    assert score_documents(make_corpus(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("sizes", [[1], [1, 1, 3], [5000, 1, 700]])
def test_block_encodings_round_trip(sizes):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**62, sum(sizes)) >> rng.integers(0, 63, sum(sizes))
    decoded, decoded_sizes = blocks.decode_varints(
        blocks.encode_varints(values, np.array(sizes))
    )
    assert (decoded.tolist(), decoded_sizes.tolist()) == (values.tolist(), sizes)
    sorted_blocks = np.concatenate(
        [np.sort(rng.integers(0, 10**9, size)) for size in sizes]
    )
    assert (
        blocks.decode_deltas(
            blocks.encode_deltas(sorted_blocks, np.array(sizes))
        ).tolist()
        == sorted_blocks.tolist()
    )
    words = pa.array(["ÿ" * (n % 4) for n in range(sum(sizes))])
    assert blocks.decode_words(blocks.encode_words(words, np.array(sizes))) == words


def test_batches_are_split_and_merged_without_losing_rows():
    batches = [
        pa.record_batch({"text": ["x" * size for size in sizes]})
        for sizes in ([0, 0], [5000, 1], [600] * 3)
    ]
    assert [len(batch) for batch in rebatch_by_bytes(batches, 1000)] == [3, 3, 1]
