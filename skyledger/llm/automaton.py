"""A smoothed n-gram model as a weighted automaton with failure arcs.

Based on Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models" (2003). Each
history seen in training is a state, and each n-gram is an arc from its history. If a state has no arc for a word,
its failure arc applies the backoff weight and leads to the history without its first word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROOT = 0
_LANE_TOKENS = 128
_NGRAMS_AT_ONCE = 32_768


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which needs only the n-gram counts.

    Each history gets `prior_count` pseudo-counts, distributed according to the next lower-order model. The result
    is then interpolated with that lower-order model, which has weight `shorter_share`.
    """

    prior_count: float = 5.0
    shorter_share: float = 0.5

    def __post_init__(self):
        if self.prior_count <= 0 or not 0 <= self.shorter_share < 1:
            raise ValueError(
                "prior_count must be positive, and shorter_share at least 0 and under 1"
            )

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the total pseudo-count that both stages add to each history for the lower-order model."""
        return (self.prior_count + self.shorter_share * history_counts) / (
            1 - self.shorter_share
        )


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams of a single order (n >= 2), sorted by history and word. A `count` may be zero.

    An n-gram is its `history` followed by its `word`; its `suffix` is the n-gram without its first word. History and
    suffix are indices into the (n-1)-grams.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    count: np.ndarray


class _NgramLevel(NamedTuple):
    """The count, last-word probability and target state of each n-gram of a single order."""

    count: np.ndarray
    probability: np.ndarray
    reached: np.ndarray


class BackoffAutomaton:
    """An n-gram backoff automaton over zero-based word ids, with log10 weights.

    The root has an arc for every word, with probability (count + 1) / `root_total`. The `end` token terminates a text
    and leads to the start state for the next one.
    """

    def __init__(
        self,
        word_counts: np.ndarray,
        higher_orders: Sequence[Ngrams],
        end: int,
        root_total: int,
        smoothing: SmoothingParams,
    ):
        self._words = len(word_counts)
        self._end = end
        self._memory = len(higher_orders)
        self._smoothing = smoothing
        max_arcs = self._words + sum(
            np.count_nonzero(ngrams.count) for ngrams in higher_orders
        )
        max_states = (
            1
            + self._words
            + sum(np.count_nonzero(ngrams.count) for ngrams in higher_orders[:-1])
        )
        # Arc labels encode (state, word), so they are sorted. A trailing sentinel keeps every search in bounds.
        self._labels = np.full(max_arcs + 1, np.iinfo(np.int64).max)
        self._target = np.zeros(max_arcs + 1, np.int32)
        self._weight = np.zeros(max_arcs + 1)
        self._failure = np.zeros(max_states, np.int32)
        self._failure_weight = np.zeros(max_states)
        self._first_arc = np.full(max_states, max_arcs, np.int32)
        self._n_arcs, self._n_states = 0, 1

        words = np.arange(self._words)
        root_states = np.full(self._words, ROOT, np.int32)
        probability = (word_counts + 1) / root_total
        targets = (
            self._add_states(word_counts > 0, word_counts, root_states)
            if higher_orders
            else root_states
        )
        self._add_arcs(root_states, words, targets, probability)
        level = _NgramLevel(word_counts, probability, targets)
        for ngrams in higher_orders:
            level = self._add_level(
                ngrams, level, are_histories=ngrams is not higher_orders[-1]
            )

    def _add_level(
        self, ngrams: Ngrams, lower_order: _NgramLevel, are_histories: bool
    ) -> _NgramLevel:
        """Add the n-grams of one order, in chunks to keep intermediate arrays small."""
        level = _NgramLevel(
            ngrams.count,
            np.empty(len(ngrams.count)),
            np.empty(len(ngrams.count), np.int32),
        )
        for start in range(0, len(ngrams.count), _NGRAMS_AT_ONCE):
            chunk = slice(start, start + _NGRAMS_AT_ONCE)
            history = ngrams.history[chunk]
            word = ngrams.word[chunk]
            suffix = ngrams.suffix[chunk]
            count = ngrams.count[chunk]
            history_count = lower_order.count.take(history)
            pseudo_count = self._smoothing.reserve(history_count)
            seen = count > 0
            probability = (
                count + pseudo_count * lower_order.probability.take(suffix)
            ) / (history_count + pseudo_count)
            targets = lower_order.reached.take(suffix)
            if are_histories:
                targets = self._add_states(seen & (word != self._end), count, targets)
            self._add_arcs(
                lower_order.reached.take(history[seen]),
                word[seen],
                targets[seen],
                probability[seen],
            )
            level.probability[chunk], level.reached[chunk] = probability, targets
        return level

    def _add_states(
        self, mask: np.ndarray, counts: np.ndarray, fallback: np.ndarray
    ) -> np.ndarray:
        """Add a state for each n-gram selected by `mask`, with a failure arc to its `fallback`.

        Returns the new state for selected n-grams and the fallback state for the rest.
        """
        counts, targets = counts[mask], fallback.copy()
        ids = self._n_states + np.arange(len(counts))
        pseudo_count = self._smoothing.reserve(counts)
        self._failure[ids], self._failure_weight[ids] = fallback[mask], np.log10(
            pseudo_count / (counts + pseudo_count)
        )
        targets[mask] = ids
        self._n_states += len(ids)
        return targets

    def _add_arcs(
        self,
        source: np.ndarray,
        word: np.ndarray,
        target: np.ndarray,
        probability: np.ndarray,
    ) -> None:
        new_arcs = slice(self._n_arcs, self._n_arcs + len(source))
        self._labels[new_arcs] = self._label(source, word)
        self._target[new_arcs], self._weight[new_arcs] = target, np.log10(probability)
        np.minimum.at(
            self._first_arc,
            source,
            np.arange(new_arcs.start, new_arcs.stop, dtype=np.int32),
        )
        self._n_arcs = new_arcs.stop

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._words + words

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word in each state, following failure arcs as needed. Return the next states and the weights."""
        arcs = self._find_arcs(states, words)
        targets = self._target[arcs]
        weights = self._weight[arcs]
        if len(missing := np.flatnonzero(arcs < 0)):
            targets[missing], weights[missing] = self.step(
                self._failure[states[missing]], words[missing]
            )
            weights[missing] += self._failure_weight[states[missing]]
        return targets, weights

    def _find_arcs(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, word) pair, or -1 if there is no arc.

        The root has an arc for every word and most states have only one, so few lookups need a binary search.
        """
        labels = self._label(states, words)
        arcs = np.where(states == ROOT, words, self._first_arc[states])
        to_search = np.flatnonzero(self._labels[arcs] < labels)
        to_search = to_search[np.argsort(labels[to_search])]
        arcs[to_search] = np.searchsorted(self._labels, labels[to_search])
        return np.where(self._labels[arcs] == labels, arcs, -1)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a sequence of concatenated texts, scored left to right.

        Tokens are split into lanes that advance in lockstep. A state depends only on the last few tokens, so warming
        up a lane on the preceding tokens puts it in exactly the final state of the previous lane.
        """
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self._memory, n_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=self._end,
        )
        states = np.full(n_lanes, ROOT)
        weights = np.empty((self._memory + _LANE_TOKENS, n_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[position::_LANE_TOKENS][:n_lanes]
            )
        return weights[self._memory :].T.ravel()[: len(tokens)]
