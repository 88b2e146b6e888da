"""Nearest-neighbor scan over a list of vectors, with early pruning by blocks of dimensions.

After a random rotation, the first ``d`` of ``D`` coordinates account for about ``d / D`` of any
squared distance, with known variance. After each block, a candidate is pruned if its partial
distance rejects the hypothesis that it lies within the query's current search radius (Gao and
Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations", 2023). The remaining candidates are scored exactly.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_QUERIES_PER_STEP = 1024
_MEMBERS_PER_STEP = 128
_VALUES_PER_GATHER = 1 << 18
# Rotated points are single-precision unit vectors. This tolerance covers their rounding error.
_ROUNDING_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Vector ids, the original double-precision vectors, and rotated points in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def part(self, start: int, size: int) -> "Vectors":
        rows = slice(start, start + size)
        return Vectors(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate ids and inner-product scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls) -> "Matches":
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(values[indexer] for values in self))

    def best_with(self, other: "Matches", k: int, min_scores: np.ndarray) -> "Matches":
        """Merge into the top `k` per query, writing each k-th score to `min_scores` in place."""
        merged = Matches(*map(np.concatenate, zip(self, other)))
        merged = merged.take(np.lexsort((merged.ids, -merged.scores, merged.rows)))
        ranks = np.arange(len(merged.rows)) - np.searchsorted(merged.rows, merged.rows)
        min_scores[merged.rows[ranks == k - 1]] = merged.scores[ranks == k - 1]
        return merged.take(ranks < k)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning candidates by partial distance.

    Attributes:
        block_dims: Number of dimensions scanned between pruning tests.
        deviations: Standard deviations by which a partial distance may exceed the expected value
            for a candidate exactly on the radius. At 3, each test wrongly prunes under 1% of them.
    """

    block_dims: int = 16
    deviations: float = 3.0

    def limit(self, scanned_dims: int, n_dims: int) -> float:
        """Bound the beta-distributed fraction of the squared radius allowed in `scanned_dims`."""
        mean = scanned_dims / n_dims
        return min(
            1.0,
            mean + self.deviations * math.sqrt(2 * mean * (1 - mean) / (n_dims + 2)),
        )

    def column_blocks(self, points: np.ndarray) -> list[np.ndarray]:
        """Split `points` into one contiguous matrix per block of dimensions."""
        boundaries = range(self.block_dims, points.shape[1], self.block_dims)
        return [block.copy() for block in np.hsplit(points, boundaries)]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        squared_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices that pass all tests on their `column_blocks`."""
        cum_dims = np.cumsum([block.shape[1] for block in queries])
        thresholds = [
            squared_radii * self.limit(n, cum_dims[-1]) + _ROUNDING_TOLERANCE
            for n in cum_dims
        ]
        left, right = queries[0], candidates[0]
        distances = (
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
        )
        rows, columns = np.nonzero(distances <= thresholds[0][:, None])
        partial_dists = distances[rows, columns]

        # Skip the last block, since the remaining pairs are scored exactly afterwards.
        for left, right, limits in zip(queries[1:-1], candidates[1:], thresholds[1:]):
            partial_dists += _squared_norms(
                left.take(rows, axis=0) - right.take(columns, axis=0)
            )
            passing = np.flatnonzero(partial_dists <= limits[rows])
            rows = rows[passing]
            columns = columns[passing]
            partial_dists = partial_dists[passing]
        return rows, columns


def scan_list(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    max_norm: float,
    pruning: PruningConfig,
) -> Matches:
    """Return each query's top `k` candidates that meet its minimum score, excluding self-matches.

    Points are scaled so that score ``s`` maps to squared distance ``2 - 2s / (|query| max_norm)``.
    """
    results = []
    for query_start in range(0, len(queries.ids), _QUERIES_PER_STEP):
        query_batch = queries.part(query_start, _QUERIES_PER_STEP)
        top_k = Matches.none()
        thresholds = min_scores[query_start : query_start + _QUERIES_PER_STEP].copy()
        scales = np.maximum(
            np.linalg.norm(query_batch.originals, axis=1) * max_norm,
            np.finfo(float).tiny,
        )
        for candidate_start in range(0, len(candidates.ids), _MEMBERS_PER_STEP):
            candidate_batch = candidates.part(candidate_start, _MEMBERS_PER_STEP)
            squared_radii = 2 - 2 * thresholds / scales
            rows, columns = pruning.survivors(
                query_batch.blocks, candidate_batch.blocks, squared_radii
            )
            scores = inner_products(
                query_batch.originals, rows, candidate_batch.originals, columns
            )
            matches = Matches(rows, candidate_batch.ids[columns], scores)
            is_eligible = (scores >= thresholds[rows]) & (
                matches.ids != query_batch.ids[rows]
            )
            top_k = top_k.best_with(matches.take(is_eligible), k, thresholds)
        results.append(top_k._replace(rows=top_k.rows + query_start))
    return Matches(*map(np.concatenate, zip(Matches.none(), *results)))


def inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score the selected pairs. Equal vectors give bit-identical products, preserving ties."""
    scores = np.zeros(len(rows))
    batch_size = _VALUES_PER_GATHER // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = (
            left.take(rows[pairs], axis=0) * right.take(columns[pairs], axis=0)
        ).sum(1)
    return scores


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
