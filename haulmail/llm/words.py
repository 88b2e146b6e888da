"""Find character and word boundaries in a block of texts."""

from typing import NamedTuple

import numpy as np

from haulmail.llm.ragged import Ragged, span_hashes

WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Start and end byte offsets of the words in a block, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_classes(*classes: bytes) -> bytes:
    """Build a `translate` table mapping each byte to its 1-based class ID, or 0 if it has none."""
    table = bytearray(256)
    for class_id, members in enumerate(classes, 1):
        for byte in members:
            table[byte] = class_id
    return bytes(table)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the data length."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def find_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> Words:
    """Find the words in each text, defined as maximal runs of bytes not in `separators`."""
    is_sep = np.concatenate(
        [[True], translate(texts.values, byte_classes(separators)) > 0, [True]]
    )
    is_boundary = is_sep[1:] != is_sep[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & ~is_sep[1:])
    ends = np.flatnonzero(is_boundary & ~is_sep[:-1])
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Ragged, separators: bytes = WHITE_SPACE) -> Ragged:
    """Return the 64-bit hashes of the words in each text."""
    words = find_words(texts, separators)
    return Ragged(span_hashes(texts.values, words.starts, words.ends), words.offsets)
