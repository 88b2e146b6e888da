"""A linear-chain conditional random field with batched training and decoding.

The input is a matrix of feature ids, with one row per template and one column per token, plus the
sequence offsets. Label 0 is the background label and the start and end state of every sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haulmail.llm.ragged import lengths_to_offsets, concat_ranges

_SEQUENCES_PER_UPDATE = 64
_LEARNING_RATE = 0.3


class Crf(NamedTuple):
    """CRF parameters: per-label feature weights and label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and label."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the labels of the most probable path through each sequence.

        If a token's background score wins by a margin that no transitions can offset, the best
        path must label it as background. Viterbi runs only between such tokens, so even a very
        long sequence splits into short segments that are decoded as a batch.
        """
        emissions = self.emissions(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        foreground_bound = (emissions + max_gain)[:, 1:].max(axis=1)
        ambiguous_tokens = np.flatnonzero(foreground_bound >= emissions[:, 0])
        is_segment_start = (np.diff(ambiguous_tokens, prepend=-2) > 1) | np.isin(
            ambiguous_tokens, offsets
        )

        labels = np.zeros(len(emissions), np.int64)
        segment_offsets = np.append(
            np.flatnonzero(is_segment_start), len(ambiguous_tokens)
        )
        labels[ambiguous_tokens] = viterbi(
            emissions[ambiguous_tokens], segment_offsets, transitions
        )
        return labels


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels for a batch of sequences. Ties go to the smaller label."""
    steps = list(_iter_time_steps(offsets))
    best_scores = emissions.copy()
    backpointers = np.zeros(emissions.shape, np.int16)
    for tokens in steps[:1]:
        best_scores[tokens] += transitions[0]
    for tokens in steps[1:]:
        candidate_scores = best_scores[tokens - 1, None, :] + transitions.T
        backpointers[tokens] = candidate_scores.argmax(axis=2)
        best_scores[tokens] += candidate_scores.max(axis=2)

    labels = (best_scores + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(steps[1:]):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 6,
) -> Crf:
    """Maximise the likelihood of `labels` with AdaGrad. `shape` is ``(n_features, n_labels)``."""
    model = Crf(np.zeros(shape), np.zeros((shape[1], shape[1])))
    squared_grad_sums = [np.full(param.shape, 1e-2) for param in model]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(np.diff(offsets)))
        for start in range(0, len(order), _SEQUENCES_PER_UPDATE):
            batch = order[start : start + _SEQUENCES_PER_UPDATE]
            lengths = offsets[batch + 1] - offsets[batch]
            tokens = concat_ranges(offsets[batch], lengths)
            grads = gradient(
                model, features[:, tokens], lengths_to_offsets(lengths), labels[tokens]
            )
            for param, squared_grad_sum, grad in zip(model, squared_grad_sums, grads):
                squared_grad_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return Crf(*(param.astype(np.float32) for param in model))


def gradient(
    model: Crf, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Crf:
    """Compute the log-likelihood gradient using forward-backward. Sequences must be non-empty."""
    emissions = model.emissions(features)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    steps = list(_iter_time_steps(offsets))

    forward = _normalized(exp_emissions * exp_transitions[0])
    for tokens in steps[1:]:
        forward[tokens] = _normalized(
            exp_emissions[tokens] * (forward[tokens - 1] @ exp_transitions)
        )
    backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
    for tokens in reversed(steps[1:]):
        backward[tokens - 1] = _normalized(
            (exp_emissions[tokens] * backward[tokens]) @ exp_transitions.T
        )

    observed = np.eye(len(exp_transitions))[labels]
    residuals = observed - _normalized(forward * backward)
    feature_residuals = np.tile(residuals.T, len(features))
    weight_grads = [
        np.bincount(features.ravel(), row, len(model.weights))
        for row in feature_residuals
    ]

    non_initial = np.delete(np.arange(len(exp_emissions)), offsets[:-1])
    prefix_scores = forward[non_initial - 1]
    suffix_scores = exp_emissions[non_initial] * backward[non_initial]
    suffix_scores /= (prefix_scores @ exp_transitions * suffix_scores).sum(
        axis=1, keepdims=True
    )
    transition_grad = (
        observed[non_initial - 1].T @ observed[non_initial]
        - prefix_scores.T @ suffix_scores * exp_transitions
    )
    transition_grad[0] += residuals[offsets[:-1]].sum(axis=0)
    transition_grad[:, 0] += residuals[offsets[1:] - 1].sum(axis=0)
    return Crf(np.column_stack(weight_grads), transition_grad)


def _iter_time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices at each time step for all sequences that have not yet ended."""
    tokens, ends = offsets[:-1], offsets[1:]
    while (is_active := tokens < ends).any():
        yield tokens[is_active]
        tokens = tokens[is_active] + 1
        ends = ends[is_active]


def _normalized(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
