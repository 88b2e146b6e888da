"""Adjacency constraints for the pieces of a BPE vocabulary.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A
Viterbi search restricted to such transitions therefore finds exactly that encoding.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from haulmail.llm.ragged import lengths_to_offsets


class MergeRules:
    """The merges that build each piece from its characters, applied lowest cost first.

    Args:
        texts: The text of each piece id; empty for pieces excluded from merging.
        costs: The negated score of each text.
    """

    def __init__(self, texts: Sequence[str], costs: Mapping[str, float]) -> None:
        self._texts, self._costs = texts, costs
        ids = {text: piece_id for piece_id, text in enumerate(texts) if text}
        if not all(char in ids for text in ids for char in text):
            raise ValueError("every character of a BPE piece must be a piece itself")
        pair_costs = {
            ids[text[:split]] << 32 | ids[text[split:]]: costs[text]
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._pairs = pd.Index(pair_costs, dtype=np.int64)
        self._pair_costs = np.array([*pair_costs.values(), math.inf])

        # For each merge stage of a piece: (first symbol, last symbol, cost of the next merge).
        histories = [
            (
                [
                    (ids[symbols[0]], ids[symbols[-1]], cost)
                    for symbols, cost in self._stages(text)
                ]
                if text
                else [(piece_id, piece_id, math.inf)]
            )
            for piece_id, text in enumerate(texts)
        ]
        self._offsets = lengths_to_offsets(
            np.array([len(history) for history in histories])
        )
        first_symbols, last_symbols, next_costs = zip(
            *[stage for history in histories for stage in history]
        )
        self._firsts = np.array(first_symbols)
        self._lasts = np.array(last_symbols)
        self._next_costs = np.array(next_costs)

    def can_arise(self, piece_id: int) -> bool:
        """Return whether a piece is reachable by merging its own characters."""
        return self._firsts[self._offsets[piece_id + 1] - 1] == piece_id

    def allows(self, left: int, right: int) -> bool:
        """Return whether two reachable pieces are the BPE encoding of their concatenated text."""
        pair = [self._texts[left], self._texts[right]]
        return not all(pair) or list(self._stages("".join(pair)))[-1][0] == pair

    def allows_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized `allows`: replay both merge histories until a cross-boundary merge wins."""
        pair_indices, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_stage = self._offsets[pairs >> 32]
        right_stage = self._offsets[pairs & 0xFFFFFFFF]
        while len(pending):
            boundary_pair = self._pairs.get_indexer(
                self._lasts[left_stage] << 32 | self._firsts[right_stage]
            )
            boundary_cost = self._pair_costs[boundary_pair]
            left_cost = self._next_costs[left_stage]
            right_cost = self._next_costs[right_stage]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            allowed[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_cost, right_cost) < math.inf
            )
            left_stage = (left_stage + (left_cost <= right_cost))[is_active]
            right_stage = (right_stage + (left_cost > right_cost))[is_active]
            pending = pending[is_active]
        return allowed[pair_indices]

    def _stages(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield ``(symbols, cost)`` before each merge, then the final symbols with infinite cost."""
        symbols = list(text)
        while True:
            costs = [
                self._costs.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            min_cost = min(costs, default=math.inf)
            yield symbols, min_cost
            if min_cost == math.inf:
                return
            pos = costs.index(min_cost)
            symbols = [
                *symbols[:pos],
                symbols[pos] + symbols[pos + 1],
                *symbols[pos + 2 :],
            ]
