"""Ragged arrays (variable-length rows backed by flat NumPy arrays) and byte span hashing."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array with no nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray | list]) -> "Ragged":
        """Build from a non-empty sequence of rows."""
        return cls(
            np.concatenate(rows),
            lengths_to_offsets(np.array([len(row) for row in rows])),
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return Ragged(
            self.values[mask], lengths_to_offsets(row_sums(mask, self.offsets))
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive `group_offsets` into one row per group."""
        return Ragged(self.values, self.offsets[group_offsets])

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in np.flatnonzero(self.lengths > 1):
            sorted_rows.row(index).sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )

    def deduplicated(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct byte rows and each original row's index into them."""
        encoded = self.to_binaries().dictionary_encode()
        return Ragged.of_bytes(encoded.dictionary), encoded.indices.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit dtype. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection on unsigned 64-bit integers."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def byte_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each ``data[start:end]`` span."""
    windows = byte_windows(data)
    lengths = ends - starts
    hashes = splitmix64_mix(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_chunks)
    chunks = (
        windows[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    chunks = splitmix64_mix(splitmix64_mix(chunks) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        chunks, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return splitmix64_mix(hashes + lengths.view(np.uint64))
