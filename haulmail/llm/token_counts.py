"""Count tokens under a byte-level BPE vocabulary, vectorized over all pre-tokens in a block.

The distinct pre-tokens of a block form the rows of one ragged array of symbols. Each pass merges
the lowest-ranked pair in every row and drops rows with no mergeable pair. A very long pre-token
would need thousands of passes over all its bytes, so it is split into overlapping windows.
"""

import json
import sys
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulmail.llm.blocks import with_text_columns
from haulmail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, row_sums
from haulmail.llm.words import char_offsets

# Large blocks are more efficient here, because each distinct pre-token is merged once per block.
_BLOCK_BYTES = 1 << 21
# Maximum pre-token length merged without windowing, and the window stride, both in bytes.
_LONGEST_WHOLE, _WINDOW_STEP = 4096, 128
_NO_RANK = np.iinfo(np.int32).max
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Arrow treats these control characters as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class ByteMerges(NamedTuple):
    """A byte-level BPE vocabulary stored as arrays.

    Attributes:
        byte_symbols: The symbol ID for each of the 256 byte values.
        pairs: Merge pairs packed as ``left << 32 | right``, ordered by rank.
        products: The symbol ID produced by each merge.
        special_tokens: Strings that always count as a single token.
        char_classes: The class of each code point: letter, number, whitespace or other.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    products: np.ndarray
    special_tokens: list[str]
    char_classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, _NO_RANK, indices).astype(np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, segment_offsets = _split_on_special_tokens(texts, self.special_tokens)
        starts = _pre_token_starts(segments, self.char_classes)
        distinct, inverse = Ragged(segments.values, starts).deduplicated()
        pre_token_offsets = np.searchsorted(starts, segments.offsets[segment_offsets])
        special_counts = np.diff(segment_offsets) - 1
        return (
            row_sums(_merged_lengths(distinct, self)[inverse], pre_token_offsets)
            + special_counts
        )


def load_merges(path: str) -> ByteMerges:
    """Load a plain byte-level BPE ``tokenizer.json``. Executors do not need a copy of the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    merge_table = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
    )
    left, right, merged_ids = merge_table.reshape(-1, 3).T

    # Merging all occurrences of a pair at once is correct if no merge enables a lower-ranked one.
    symbol_ranks = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(symbol_ranks, merged_ids, np.arange(len(merges)))
    if (
        np.maximum(symbol_ranks[left], symbol_ranks[right]) >= np.arange(len(merges))
    ).any():
        raise ValueError("a merge uses a token that a later merge makes")
    return ByteMerges(
        np.array([vocab[char] for char in _byte_characters()], np.int32),
        pd.Index(left << 32 | right),
        merged_ids.astype(np.int32),
        [token["content"] for token in config["added_tokens"]],
        _char_classes(),
    )


def count_tokens(
    docs: DataFrame, merges: ByteMerges, keep_text: bool = False
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as one token. Both counts
    are 0 for null and empty texts. When identical pairs overlap, the leftmost is merged. Returns
    one row per input row, replacing any existing columns with those two names.
    """

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        return [Ragged.of_bytes(texts).lengths, merges.count(texts)]

    schema = "n_bytes bigint, n_tokens bigint"
    return with_text_columns(docs, compute_counts, schema, keep_text, _BLOCK_BYTES)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefixes or dropout is supported"
        )


def _byte_characters() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _char_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    chars = Ragged(data, char_offsets(data)).to_binaries().cast(pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    classes = np.select(
        [np.array(pred(chars)) for pred in predicates], [_LETTER, _NUMBER, _WHITE]
    )
    classes[_INFORMATION_SEPARATORS] = _OTHER
    return classes.astype(np.uint8)


def _split_on_special_tokens(
    texts: pa.Array, tokens: list[str]
) -> tuple[Ragged, np.ndarray]:
    """Return the segments between special tokens and the offsets of each text's segments."""
    if not tokens:
        return Ragged.of_bytes(texts), np.arange(len(texts) + 1)
    longest_first = sorted(tokens, key=len, reverse=True)
    pattern = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in token) for token in longest_first
    )
    segments = pc.split_pattern_regex(texts, pattern)
    return Ragged.of_bytes(segments.flatten()), lengths_to_offsets(
        segments.value_lengths().to_numpy()
    )


def _pre_token_starts(texts: Ragged, char_classes: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the block's end offset.

    A pre-token is a contraction, a run of whitespace, or a run of letters, numbers or other
    characters with an optional leading space.
    """
    char_starts = char_offsets(texts.values)
    chars = np.frombuffer(
        (texts.values.tobytes().decode() + "\0").encode("utf-32-le"), "<u4"
    )
    classes = char_classes.take(chars)
    is_text_start = np.zeros(len(chars), bool)
    is_text_start[np.searchsorted(char_starts, texts.offsets)] = True

    is_start = is_text_start.copy()
    is_start[1:] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
    is_start[:-1] |= (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:]
    )

    apostrophes = np.flatnonzero(is_start & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (chars[matches + step] == ord(letter)) & ~is_text_start[matches + step]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return char_starts[is_start]


def _merged_lengths(pre_tokens: Ragged, merges: ByteMerges) -> np.ndarray:
    """Return the number of symbols in each non-empty row of bytes after applying all merges."""
    counts = np.zeros(pre_tokens.size, np.int64)
    is_long = pre_tokens.lengths > _LONGEST_WHOLE
    short_rows = pre_tokens.take(np.flatnonzero(~is_long))
    counts[~is_long] = row_sums(_merge_in_step(short_rows, merges), short_rows.offsets)
    for row in np.flatnonzero(is_long):
        counts[row] = _count_tokens_windowed(pre_tokens.row(row), merges, _WINDOW_STEP)
    return counts


def _count_tokens_windowed(data: np.ndarray, merges: ByteMerges, step: int) -> int:
    """Return the exact token count of one long pre-token, using overlapping windows.

    A token sequence is the BPE encoding of its text if every adjacent pair is (Berglund and van der
    Merwe, "Formalizing BPE tokenization", 2023). Two windows can therefore be spliced at any token
    they share at the same position. If any adjacent windows share none, retry with larger windows,
    eventually falling back to a single window.
    """
    overlap = step // 4
    window_starts = np.arange(0, max(len(data) - overlap, 1), step)
    lengths = np.minimum(step + overlap, len(data) - window_starts)
    windows = Ragged(
        data[concat_ranges(window_starts, lengths)], lengths_to_offsets(lengths)
    )
    starts = np.flatnonzero(_merge_in_step(windows, merges))
    sizes = np.zeros(len(windows.values), np.int32)
    sizes[starts] = np.diff(starts, append=len(sizes))

    overlap_idx = windows.offsets[1:-1, None] + np.arange(overlap)
    is_shared = (sizes[overlap_idx] > 0) & (
        sizes[overlap_idx] == sizes[overlap_idx - overlap]
    )
    if not is_shared.any(axis=1).all():
        return _count_tokens_windowed(data, merges, 4 * step)
    splice_idx = overlap_idx[:, 0] + is_shared.argmax(axis=1)
    return (
        len(starts)
        - (
            starts.searchsorted(splice_idx) - starts.searchsorted(splice_idx - overlap)
        ).sum()
    )


def _merge_in_step(rows: Ragged, merges: ByteMerges) -> np.ndarray:
    """Apply all merges to non-empty rows of bytes and return a mask of each token's first byte."""
    symbols = merges.byte_symbols[rows.values]
    lengths = rows.lengths
    positions = np.arange(len(symbols), dtype=np.uint32)
    is_token_start = np.ones(len(symbols), bool)
    is_last = np.zeros(len(symbols), bool)
    is_last[rows.offsets[1:] - 1] = True
    ranks = np.full(len(symbols), _NO_RANK, np.int32)
    is_stale = ~is_last

    while len(lengths):
        stale_idx = np.flatnonzero(is_stale)
        ranks[stale_idx] = merges.ranks(symbols[stale_idx], symbols[stale_idx + 1])
        row_starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, row_starts)
        is_active = min_ranks != _NO_RANK
        keep = np.repeat(is_active, lengths)
        idx = _drop_overlapping_positions(
            np.flatnonzero(keep & (ranks == np.repeat(min_ranks, lengths)))
        )

        symbols[idx], ranks[idx], is_last[idx] = (
            merges.products[ranks[idx]],
            _NO_RANK,
            is_last[idx + 1],
        )
        keep[idx + 1] = is_token_start[positions[idx + 1]] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[idx] = is_stale[idx - 1] = True
        lengths = lengths - np.diff(np.searchsorted(idx, row_starts), append=len(idx))

        keep_idx = np.flatnonzero(keep)
        symbols = symbols[keep_idx]
        ranks = ranks[keep_idx]
        is_last = is_last[keep_idx]
        is_stale = is_stale[keep_idx] & ~is_last
        positions = positions[keep_idx]
        lengths = lengths[is_active]
    return is_token_start


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_starts = np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]
