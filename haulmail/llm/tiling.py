"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token hashes."""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

from haulmail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Any odd base is invertible modulo 2**64. The inverse makes window hashes position-independent.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A contiguous token match between an item and a document."""

    item_start: int
    doc_start: int
    length: int


class RollingHash:
    """The Karp-Rabin hashes of all windows of a sequence, for any window length."""

    def __init__(self, tokens: np.ndarray) -> None:
        powers = np.full(len(tokens), _BASE, np.uint64).cumprod()
        self._prefixes = np.append(np.uint64(0), (tokens * powers).cumsum())
        self._inverses = np.full(len(tokens), _INVERSE_BASE, np.uint64).cumprod()

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverses[starts]


def window_hashes(sequences: Ragged, length: int) -> Ragged:
    """Hash each sequence's sliding windows of `length` tokens, in order."""
    counts = np.maximum(sequences.lengths - length + 1, 0)
    starts = concat_ranges(sequences.offsets[:-1], counts)
    return Ragged(
        RollingHash(sequences.values).windows(starts, length),
        lengths_to_offsets(counts),
    )


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none of at least `min_match` tokens remains.

    Tiles never overlap in either sequence and may appear in any order. Ties are broken by the
    earliest position in the item, then the earliest position in the document.
    """
    item_side = _Side(item)
    doc_side = _Side(doc)
    tiles = []
    doc_side.narrow_to(item_side, min_match)

    def has_no_match(length: int) -> bool:
        return not _is_in(
            item_side.unmarked(length)[1], doc_side.unmarked(length)[1]
        ).any()

    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while n_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        length = lengths[n_matching_lengths - 1]
        item_starts, item_hashes = item_side.unmarked(length)
        doc_starts, doc_hashes = doc_side.unmarked(length)
        is_shared = _is_in(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[is_shared], item_hashes[is_shared]
        ):
            if not item_side.is_free(item_start, length):
                continue
            window = item[item_start : item_start + length]
            for doc_start in doc_starts[doc_hashes == item_hash]:
                if (
                    doc_side.is_free(doc_start, length)
                    and (doc[doc_start : doc_start + length] == window).all()
                ):
                    item_side.mark(item_start, length)
                    doc_side.mark(doc_start, length)
                    tiles.append(Tile(int(item_start), int(doc_start), length))
                    break
        n_unmarked = len(item) - sum(tile.length for tile in tiles)
        lengths = range(min_match, min(length, n_unmarked + 1))
    return tiles


class _Side:
    """Tiling state for one of the two sequences, tracking which tokens are marked."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._hash = RollingHash(tokens)
        self._starts = np.arange(len(tokens))
        self._is_marked = np.zeros(len(tokens), bool)
        self._barriers = [len(tokens)]

    def narrow_to(self, other: "_Side", length: int) -> None:
        """Prune candidate starts to those whose `length`-token window also occurs in `other`."""
        starts, hashes = self.unmarked(length)
        self._starts = starts[_is_in(hashes, other.unmarked(length)[1])]

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows with no marked tokens."""
        starts = self._starts[~self._is_marked[self._starts]]
        boundaries = np.array(self._barriers)
        starts = starts[starts + length <= boundaries[boundaries.searchsorted(starts)]]
        return starts, self._hash.windows(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return not self._is_marked[start : start + length].any()

    def mark(self, start: int, length: int) -> None:
        self._is_marked[start : start + length] = True
        insort(self._barriers, start)


def _is_in(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    other_hashes = np.sort(other_hashes)
    return other_hashes.searchsorted(hashes) != other_hashes.searchsorted(
        hashes, side="right"
    )
