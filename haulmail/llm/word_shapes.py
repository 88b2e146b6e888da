"""Tokenization and word-shape features for sequence tagging over blocks of text."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd

from haulmail.llm.ragged import Ragged, lengths_to_offsets, span_hashes
from haulmail.llm.words import WHITE_SPACE, byte_classes, find_words, translate

_SEPARATORS = WHITE_SPACE + b"\"'<>{}|="
_TRAILING_PUNCTUATION = byte_classes(b".", b",", b";", b":", b"!", b"?")
_LOWERCASE = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SHAPES = bytes.maketrans(
    _LOWERCASE + _CAPITALS + _DIGITS, b"a" * len(_LOWERCASE) + b"A" * 26 + b"0" * 10
)
_CHAR_CLASSES = byte_classes(_LOWERCASE, _CAPITALS, _DIGITS, b"-", b".", b":", b"_")
_LENGTH_BUCKETS = np.array([*range(1, 21), 24, 31, 48, 64])

# Feature templates: each attribute's context window, as offsets from the current token.
_TEMPLATES = {
    "shape": (-2, -1, 0, 1, 2),
    "make_up": (-1, 0, 1),
    "word": (-2, -1, 0, 1, 2),
    "closing_mark": (-1, 0),
}


class Tokens(NamedTuple):
    """A block's tokens: byte spans (minus a trailing punctuation mark), line offsets and attributes."""

    starts: np.ndarray
    ends: np.ndarray
    line_offsets: np.ndarray
    attributes: dict[str, np.ndarray]


def tokenize(texts: Ragged) -> Tokens:
    """Split texts on whitespace, quotes and other separators, and compute token attributes.

    ``shape`` collapses runs of the same character class, so ``(984)`` becomes ``(0)`` and ``Ann``
    becomes ``Aa``. ``make_up`` encodes the token's length bucket and the character classes in it.
    """
    data = texts.values
    starts, ends, _ = find_words(texts, _SEPARATORS)
    punctuation = np.where(
        ends - starts > 1, translate(data[ends - 1], _TRAILING_PUNCTUATION), 0
    )
    ends = ends - (punctuation > 0)

    shape_chars = translate(data, _SHAPES)
    is_run_start = shape_chars != np.roll(shape_chars, 1)
    is_run_start[starts] = True
    run_offsets = lengths_to_offsets(is_run_start)
    class_bits = np.append(np.uint8(1) << translate(data, _CHAR_CLASSES), np.uint8(0))
    class_masks = np.bitwise_or.reduceat(
        class_bits, np.column_stack([starts, ends]).ravel()
    )[::2]
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    attributes = {
        "shape": span_hashes(
            shape_chars[is_run_start], run_offsets[starts], run_offsets[ends]
        ),
        "make_up": np.searchsorted(_LENGTH_BUCKETS, ends - starts) << 8 | class_masks,
        "word": span_hashes(lowercased, starts, ends),
        "closing_mark": punctuation.astype(np.int64),
    }
    line_starts = np.union1d(texts.offsets, np.flatnonzero(data == ord("\n")))
    return Tokens(
        starts, ends, np.unique(np.searchsorted(starts, line_starts)), attributes
    )


class FeatureSpace:
    """Assigns feature IDs to attribute values that occur at least `min_count` times in `tokens`.

    Rarer values of an attribute share one ID, so a model learns to handle unseen values.
    """

    def __init__(self, tokens: Tokens, min_count: int = 3) -> None:
        self._known = {}
        for name, values in tokens.attributes.items():
            distinct, counts = np.unique(values, return_counts=True)
            self._known[name] = pd.Index(distinct[counts >= min_count])
        self.size = sum(
            (len(self._known[n]) + 2) * len(offsets)
            for n, offsets in _TEMPLATES.items()
        )

    def features(self, tokens: Tokens) -> np.ndarray:
        """Return one row of feature IDs per template offset. Features never cross line boundaries."""
        lengths = np.diff(tokens.line_offsets)
        num_before = np.arange(len(tokens.starts)) - np.repeat(
            tokens.line_offsets[:-1], lengths
        )
        num_after = np.repeat(lengths, lengths) - num_before - 1

        rows, base_id = [], 0
        for name, offsets in _TEMPLATES.items():
            value_ids = self._known[name].get_indexer(tokens.attributes[name]) + 2
            for offset in offsets:
                is_in_line = (
                    num_before >= -offset if offset < 0 else num_after >= offset
                )
                rows.append(base_id + np.roll(value_ids, -offset) * is_in_line)
                base_id += len(self._known[name]) + 2
        return np.stack(rows)
