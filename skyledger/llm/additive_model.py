"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013). Features are
binned. Shallow trees are fitted round-robin to each feature or feature pair and accumulated into one lookup table per
term. A row's log-odds are the intercept plus one entry from each table.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Column indices of the features that index one lookup table.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `ridge` is the L2 penalty, which shrinks the values of leaves with few rows."""

    bins: int = 48
    depth: int = 2
    rounds: int = 100
    pairs: int = 6
    pair_rounds: int = 30
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass
class AdditiveModel:
    """A fitted model: the bin `edges` of each feature and the log-odds contribution of each bin or pair of bins."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins_of(self, features: np.ndarray) -> np.ndarray:
        """Convert an (n_samples, n_features) matrix to bin indices of shape (n_features, n_samples)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(self.bins_of(features)))

    def shape_of(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self.edges[feature]) + 1 for feature in term)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is missing the model is intercept-only; empty input gives intercept 0."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values, params.bins) for values in features.T], intercept
    )
    if 0 < num_positives < len(labels):
        bins = model.bins_of(features)
        non_constant_features = [
            feature for feature, edges in enumerate(model.edges) if len(edges)
        ]
        _boost(
            model,
            bins,
            labels,
            [(feature,) for feature in non_constant_features],
            params.rounds,
            params,
        )
        pairs = _select_top_interactions(
            model, bins, labels, combinations(non_constant_features, 2), params
        )
        _boost(model, bins, labels, pairs, params.pair_rounds, params)
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, placing each at the midpoint between two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    model: AdditiveModel,
    bins: np.ndarray,
    labels: np.ndarray,
    terms: list[Term],
    rounds: int,
    params: BoostingParams,
) -> None:
    log_odds = model.log_odds(bins)
    cells = {
        term: np.ravel_multi_index(bins[list(term)], model.shape_of(term))
        for term in terms
    }
    for term in terms * rounds:
        histogram = _build_gradient_histogram(
            cells[term], model.shape_of(term), labels, log_odds
        )
        if len(term) == 1:
            tree = _fit_tree(histogram, params.depth, params.ridge)
        else:
            tree, _ = _fit_interaction_tree(histogram, params.ridge)
        step = params.learning_rate * tree
        model.tables[term] = model.tables.get(term, 0) + step
        log_odds += step.ravel()[cells[term]]


def _select_top_interactions(
    model: AdditiveModel,
    bins: np.ndarray,
    labels: np.ndarray,
    pairs: Iterable[Term],
    params: BoostingParams,
) -> list[Term]:
    """Select the feature pairs with the highest gain on the current residuals, using one split per feature."""
    log_odds = model.log_odds(bins)

    def compute_gain(pair: Term) -> float:
        cells = np.ravel_multi_index(bins[list(pair)], model.shape_of(pair))
        return _fit_interaction_tree(
            _build_gradient_histogram(cells, model.shape_of(pair), labels, log_odds),
            params.ridge,
        )[1]

    return sorted(pairs, key=compute_gain, reverse=True)[: params.pairs]


def _build_gradient_histogram(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss per cell, and stack them along the first axis."""
    predicted = _logistic(log_odds)
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return np.array(
        [
            np.bincount(cells, derivative, np.prod(shape)).reshape(shape)
            for derivative in derivatives
        ]
    )


def _leaf_value(histogram: np.ndarray, ridge: float) -> np.ndarray:
    negative_gradient, hessian = histogram
    return negative_gradient / (hessian + ridge)


def _gain(histogram: np.ndarray, ridge: float) -> np.ndarray:
    return histogram[0] * _leaf_value(histogram, ridge)


def _fit_tree(histogram: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Greedily fit a tree to one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    if depth == 0 or histogram.shape[1] == 1:
        return np.repeat(_leaf_value(total, ridge), histogram.shape[1])
    left = histogram.cumsum(axis=1)[:, :-1]
    split_index = np.argmax(_gain(left, ridge) + _gain(total - left, ridge)) + 1
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, ridge)
            for child in np.split(histogram, [split_index], axis=1)
        ]
    )


def _fit_interaction_tree(
    histogram: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each feature of a pair. Return its per-cell leaf values and its gain."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(_gain(quadrant, ridge) for quadrant in quadrants)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column], ridge) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return leaf_values[2 * (rows > row) + (columns > column)], gains[row, column]
