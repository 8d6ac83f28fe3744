"""A generalised additive model with pairwise interactions, stored as lookup tables over bins.

The log odds are an intercept plus one table entry per feature and per selected feature pair.
Cyclic boosting adds one shallow tree to each table per round (Lou, Caruana, Gehrke and
Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Indices of the one or two features that a lookup table is keyed by.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for fitting an additive model."""

    bins: int = 64
    rounds: int = 150
    pairs: int = 8
    pair_rounds: int = 60
    learning_rate: float = 0.05
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges per feature and log-odds contributions per bin or bin pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    if not len(labels):
        return AdditiveModel([], 0.0, {})
    edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    booster = _Booster(_bin_features(features, edges), labels, intercept, settings)
    tables = booster.boost(
        [(feature,) for feature in range(len(edges))], settings.rounds
    )
    tables |= booster.boost(booster.strongest_pairs(), settings.pair_rounds)
    return AdditiveModel(edges, intercept, tables)


class _Booster:
    """Boosting state: the binned training data and its current log odds."""

    def __init__(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        settings: BoostingSettings,
    ):
        self.bins = bins
        self.labels = labels
        self.settings = settings
        self.log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], num_rounds: int) -> dict[Term, np.ndarray]:
        """Fit a lookup table for each term, adding one tree per term in each round."""
        cell_indices = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for term in terms * num_rounds:
            _, tree = self._best_tree(self._histogram(term, cell_indices[term]))
            tables[term] += self.settings.learning_rate * tree
            self.log_odds += (
                self.settings.learning_rate * tree.ravel()[cell_indices[term]]
            )
        return tables

    def strongest_pairs(self) -> list[Term]:
        """Return the feature pairs with the highest single-tree gain."""
        gains = {
            pair: self._best_tree(self._histogram(pair, self._cells(pair)))[0]
            for pair in combinations(range(len(self.bins)), 2)
        }
        return sorted(gains, key=gains.get, reverse=True)[: self.settings.pairs]

    def _shape(self, term: Term) -> tuple[int, ...]:
        return (self.settings.bins,) * len(term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(tuple(self.bins[list(term)]), self._shape(term))

    def _histogram(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and Hessians of the log loss in each table cell."""
        predicted = logistic(self.log_odds)
        weights = self.labels - predicted, predicted * (1 - predicted)
        shape = self._shape(term)
        return np.array(
            [
                np.bincount(cell_indices, w, np.prod(shape)).reshape(shape)
                for w in weights
            ]
        )

    def _best_tree(self, histogram: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gain and lookup table of the best tree with one split per feature."""
        leaf_stats = histogram[np.newaxis]
        for axis in range(2, leaf_stats.ndim):
            left_sums = leaf_stats.cumsum(axis)
            leaf_stats = np.concatenate(
                [left_sums, left_sums.take([-1], axis) - left_sums]
            )
        values = leaf_stats[:, 0] / (leaf_stats[:, 1] + self.settings.leaf_penalty)
        gains = (values * leaf_stats[:, 0]).sum(axis=0)
        best_splits = np.unravel_index(gains.argmax(), gains.shape)
        axis_splits = zip(np.indices(gains.shape), best_splits)
        leaf_ids = sum(
            (bins > split) << level for level, (bins, split) in enumerate(axis_splits)
        )
        return gains.max(), values[(leaf_ids, *best_splits)]


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between observed values: half quantile-based, half equal-width.

    The equal-width edges cover every wide gap in the data, where classes tend to separate.
    """
    uniques = np.unique(values)
    steps = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    candidates = np.concatenate(
        [np.quantile(values, steps), uniques[0] + steps * (uniques[-1] - uniques[0])]
    )
    upper_indices = np.unique(np.searchsorted(uniques, candidates, "right"))
    upper_indices = upper_indices[upper_indices < len(uniques)]
    return (uniques[upper_indices - 1] + uniques[upper_indices]) / 2


def _bin_features(features: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
