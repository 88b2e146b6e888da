"""Optimal segmentation of strings into pieces in a single left-to-right pass.

An Aho-Corasick automaton scans the bytes. At each position its output links list the pieces that
end there, and each piece relaxes that position's best score (the Viterbi algorithm).
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

from haulmail.llm.automaton import NO_PATTERN, Automaton
from haulmail.llm.piece_merges import MergeRules
from haulmail.llm.ragged import Ragged
from haulmail.llm.words import char_offsets

# Strings up to this length are searched in lockstep. Longer ones are too rare to vectorize well.
_MAX_LOCKSTEP_LENGTH = 96


class Lattice(NamedTuple):
    """The candidate pieces for segmenting a string.

    Attributes:
        automaton: Matches pieces and reports their ids.
        sizes: Length of each piece in bytes.
        scores: Each piece's contribution to the path score.
        unknown: Fallback piece id for a character that has no piece of its own.
        rules: Constraints on which pieces may be adjacent, or None to allow all pairs.
    """

    automaton: Automaton
    sizes: np.ndarray
    scores: np.ndarray
    unknown: int
    rules: MergeRules | None

    def best_paths(self, strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Segment non-empty `strings` and return flat arrays of piece ids and their byte sizes.

        Ties go to the path with the longer last piece.
        """
        char_bounds = char_offsets(strings.values)
        char_sizes = np.zeros(len(strings.values), np.int64)
        char_sizes[char_bounds[1:] - 1] = np.diff(char_bounds)
        last_pieces = np.full(len(strings.values), self.unknown)
        is_end = np.zeros(len(strings.values), bool)

        is_long = strings.lengths > _MAX_LOCKSTEP_LENGTH
        self._search_in_step(
            strings, np.flatnonzero(~is_long), char_sizes, last_pieces, is_end
        )
        if is_long.any():
            self._search_one_by_one(
                strings, np.flatnonzero(is_long), char_sizes, last_pieces, is_end
            )
        ends = np.flatnonzero(is_end)
        return last_pieces[ends], np.diff(ends, prepend=-1)

    def _search_in_step(
        self,
        strings: Ragged,
        rows: np.ndarray,
        char_sizes: np.ndarray,
        last_pieces: np.ndarray,
        is_end: np.ndarray,
    ) -> None:
        """Run a vectorized Viterbi search over `rows`.

        Stores the last piece of the best path to each byte in `last_pieces`, then backtracks to
        mark the piece boundaries of each complete path in `is_end`.
        """
        best_scores = np.full(len(last_pieces), -math.inf)

        def relax(
            ends: np.ndarray, pieces: np.ndarray, sizes: np.ndarray, bytes_read: int
        ) -> None:
            has_prev = sizes < bytes_read
            prev_ends = ends - sizes
            scores = np.where(has_prev, best_scores[prev_ends], 0) + self.scores[pieces]
            is_better = scores > best_scores[ends]
            if self.rules:
                to_check = np.flatnonzero(is_better & has_prev)
                is_better[to_check] = self.rules.allows_each(
                    last_pieces[prev_ends[to_check]], pieces[to_check]
                )
            best_scores[ends[is_better]], last_pieces[ends[is_better]] = (
                scores[is_better],
                pieces[is_better],
            )

        rows = rows[np.argsort(-strings.lengths[rows], kind="stable")]
        starts = strings.offsets[rows]
        lengths = strings.lengths[rows]
        states = np.zeros(len(rows), np.int64)
        is_unknown = char_sizes > 0
        for bytes_read in range(1, lengths.max(initial=0) + 1):
            ends = positions = (
                starts[: np.count_nonzero(lengths >= bytes_read)] + bytes_read - 1
            )
            states = self.automaton.step(states[: len(ends)], strings.values[ends])
            pieces = self.automaton.longest[states]
            while len(matched := np.flatnonzero(pieces != NO_PATTERN)):
                ends, pieces = ends[matched], pieces[matched]
                relax(ends, pieces, self.sizes[pieces], bytes_read)
                is_unknown[ends] = self.sizes[pieces] != char_sizes[ends]
                pieces = self.automaton.shorter[pieces]
            if len(ends := positions[is_unknown[positions]]):
                relax(
                    ends, np.full(len(ends), self.unknown), char_sizes[ends], bytes_read
                )

        backtrack_sizes = np.where(
            last_pieces == self.unknown, char_sizes, self.sizes[last_pieces]
        )
        ends = starts + lengths - 1
        while len(ends):
            is_end[ends] = True
            ends = ends - backtrack_sizes[ends]
            starts, ends = starts[ends >= starts], ends[ends >= starts]

    def _search_one_by_one(
        self,
        strings: Ragged,
        rows: np.ndarray,
        char_sizes: np.ndarray,
        last_pieces: np.ndarray,
        is_end: np.ndarray,
    ) -> None:
        """Run a scalar `_search_in_step`, whose cost per byte is independent of the other rows."""
        edges = {
            edge: state for state, edge in enumerate(self.automaton.edges.tolist(), 1)
        }
        failure, longest, shorter = (links.tolist() for links in self.automaton[1:])
        sizes = self.sizes.tolist()
        scores = self.scores.tolist()
        is_valid_pair = (
            cache(self.rules.allows) if self.rules else lambda left, right: True
        )

        for start, end in zip(strings.offsets[rows], strings.offsets[rows + 1]):
            # The best path to each position, as (score, last piece, size of that piece).
            state, paths = 0, [(0.0, self.unknown, 0)]
            data = zip(
                strings.values[start:end].tolist(), char_sizes[start:end].tolist()
            )
            for byte, char_size in data:
                while state and state << 8 | byte not in edges:
                    state = failure[state]
                state = edges.get(state << 8 | byte, 0)
                piece, pieces_by_size = longest[state], {}
                while piece != NO_PATTERN:
                    pieces_by_size[sizes[piece]], piece = piece, shorter[piece]
                if char_size:
                    pieces_by_size.setdefault(char_size, self.unknown)

                best = (-math.inf, self.unknown, 0)
                for size, piece in pieces_by_size.items():
                    score, prev_piece, _ = paths[-size]
                    if score + scores[piece] > best[0] and is_valid_pair(
                        prev_piece, piece
                    ):
                        best = (score + scores[piece], piece, size)
                paths.append(best)

            while end > start:
                _, last_pieces[end - 1], size = paths[end - start]
                is_end[end - 1] = True
                end -= size
