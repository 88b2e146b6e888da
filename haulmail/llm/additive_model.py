"""A generalised additive model with pairwise interactions for binary (0/1) classification.

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables
are fitted by cyclic boosting of shallow trees, first for the main effects and then for the feature
pairs that best explain the residuals (Lou et al., "Accurate intelligible models with pairwise
interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Attributes:
        cycles: Number of boosting rounds. Each round fits one tree per term.
        learning_rate: Shrinkage applied to each tree's Newton step.
        ridge: L2 penalty added to each leaf's Hessian, which shrinks the values of small leaves.
        bins: Maximum number of bins for a main effect.
        pair_bins: Maximum number of bins per axis for an interaction term.
        pairs: Number of interaction terms to fit.
    """

    cycles: int = 60
    learning_rate: float = 0.1
    ridge: float = 1.0
    bins: int = 256
    pair_bins: int = 32
    pairs: int = 4


DEFAULT_BOOSTING_CONFIG = BoostingConfig()


class Term(NamedTuple):
    """A log-odds lookup table with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model: its intercept, terms and number of training examples."""

    intercept: float
    terms: list[Term]
    examples: int

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _logistic(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> AdditiveModel:
    """Fit a model to a matrix of finite features. With no samples, it always predicts 0.5."""
    if not len(samples):
        return AdditiveModel(0.0, [], 0)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(samples), intercept)

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _logistic(log_odds)
        histograms = [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return _fit_best_tree(np.stack(histograms), config.ridge)

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for _ in range(config.cycles):
            for term, cells in term_cells:
                step = config.learning_rate * fit_tree(term, cells)[1]
                term.table[...] += step
                log_odds[:] += step.take(cells)
        return terms

    main_edges = [_compute_bin_edges(values, config.bins) for values in samples.T]
    main_effects = boost(
        [_init_term((feature,), main_edges) for feature in range(len(main_edges))]
    )
    pair_edges = [_compute_bin_edges(values, config.pair_bins) for values in samples.T]
    interactions = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    interactions.sort(key=lambda term: -fit_tree(term, term.cells(samples))[0])
    return AdditiveModel(
        intercept, main_effects + boost(interactions[: config.pairs]), len(samples)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at even quantiles and in the widest gap."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), max_bins)[1:-1]
    )
    edge_indices = np.append(
        quantiles.clip(max=len(midpoints) - 1), np.diff(distinct).argmax()
    )
    return midpoints[np.unique(edge_indices)]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _fit_best_tree(histograms: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split per axis.

    `histograms` holds the gradient and negated Hessian of the log-likelihood, summed per cell.
    """
    top_left = (
        histograms.reshape(2, histograms.shape[1], -1).cumsum(axis=1).cumsum(axis=2)
    )
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    leaf_sums = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    leaf_values = leaf_sums[0] / (leaf_sums[1] + ridge)
    gains = (leaf_values * leaf_sums[0]).sum(axis=0)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    table = leaf_values[
        2 * (rows > split_row) + (columns > split_column), split_row, split_column
    ]
    return gains[split_row, split_column], table.reshape(histograms.shape[1:])
