"""Prediction by partial matching (PPM): the code length of each text under a pretrained byte model.

Each byte is predicted from the longest context it was observed in. Every longer context adds an
escape cost based on its number of distinct successors (method C of Moffat, "Implementing the PPM
data compression scheme", 1990) and excludes those successors from the shorter contexts.

The trie is stored as a table keyed by path. An edge key encodes a context and its next byte as
base-256 digits after a leading 1. A node key is the negated encoding of its context. Every
successor of a context is also a successor of its suffix, so exclusion only rescales the suffix's
probabilities, and that factor is included in the node's escape weight.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, log10

from haulmail.llm.blocks import BLOCK_BYTES, count_keys, get_block_texts, sanitized_text
from haulmail.llm.ragged import Ragged, byte_windows, lengths_to_offsets, row_sums
from haulmail.llm.split_models import (
    MAX_IN_MEMORY_ENTRIES,
    collect_most_frequent,
    build_pending_lookups,
)
from haulmail.sources.workspace import materialize

MAX_ORDER = 6

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
_BOUNDARY = b"\xff"


class PartialMatchModel:
    """A PPM model for `score_texts`, trained on all contexts of up to `order` bytes in `docs`.

    Adds ``n_symbols`` (the UTF-8 byte count plus the end-of-text symbol) and ``score`` (their log10
    probability). ASCII letters are lowercased first. The trie is never pruned; `resident` only
    limits how many entries each task holds in memory. With no training documents, every symbol has
    probability 1/256.
    """

    schema = "n_symbols bigint, score double"

    def __init__(
        self, docs: DataFrame, order: int = 4, resident: int = MAX_IN_MEMORY_ENTRIES
    ) -> None:
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        counts = count_keys(
            docs.select(sanitized_text()), partial(_path_keys, order), "bigint"
        )
        trie = materialize(
            _build_trie(materialize(_build_edges(counts, order), "edges")), "trie"
        )
        self.table = trie.select("key", col("correction").alias("score"))

        top_entries = collect_most_frequent(trie.drop("correction"), resident)
        keys = pd.Index(top_entries["key"].to_numpy())
        weights = np.append(top_entries["weight"], 0.0)
        self.kernel = partial(_score_block, order, keys, weights)


def bits_per_symbol() -> Column:
    """Return the mean code length of a text scored by a `PartialMatchModel`."""
    return -col("score") * math.log2(10) / col("n_symbols")


def _paths(order: int, texts: pa.Array) -> Iterator[Ragged]:
    """Pack each symbol of each text and its `order` preceding bytes into one integer.

    A single long text is yielded in chunks to bound memory usage.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    padded = pc.binary_join_element_wise(_BOUNDARY * order, lowercased, _BOUNDARY, b"")
    data = Ragged.of_bytes(padded)
    chunks = [data]
    if data.size == 1:
        chunk_starts = range(0, len(data.values) - order, BLOCK_BYTES)
        chunks = (
            Ragged.of_rows([data.values[i : i + BLOCK_BYTES + order]])
            for i in chunk_starts
        )
    for chunk in chunks:
        paths = byte_windows(chunk.values, ">")[:-1] >> np.uint64(8 * (7 - order))
        invalid_starts = chunk.offsets[1:, None] - np.arange(1, order + 1)
        valid_paths = np.delete(paths.view(np.int64), invalid_starts.ravel())
        yield Ragged(valid_paths, lengths_to_offsets(chunk.lengths - order))


def _path_keys(order: int, block: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (paths.values for paths in _paths(order, get_block_texts(block)))


def _build_edges(path_counts: DataFrame, order: int) -> DataFrame:
    """Build the edges at every depth, each with its count, context and suffix (backoff) edge."""
    leading_one = explode(
        array(*[lit(_ALPHABET_SIZE**n).cast("bigint") for n in range(1, order + 2)])
    )
    context_window = Window.partitionBy("context")
    return (
        path_counts.withColumn("lead", leading_one)
        .groupBy(
            expr("lead + key % lead AS key"),
            expr(f"lead DIV {_ALPHABET_SIZE} AS next_lead"),
        )
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "key",
            "count",
            f"key DIV {_ALPHABET_SIZE} AS context",
            "next_lead + key % next_lead AS suffix",
        )
        .withColumn("mass", F.sum(col("count") + 1).over(context_window))
    )


def _build_trie(edges: DataFrame) -> DataFrame:
    """Return ``(key, count, weight, correction)`` for every edge and node.

    The weight is the log10 probability of an edge, or of a node's escape with exclusion. The
    correction is added when a task backed off to the suffix because the key was not in memory.
    Window partitions are bounded by the alphabet size.
    """
    suffixes = edges.selectExpr(
        "key AS suffix", "count AS suffix_count", "mass AS suffix_mass"
    )
    context_window = Window.partitionBy("context")
    n_successors = count("*").over(context_window)
    n_excluded = F.sum("suffix_count").over(context_window)
    exclusion_factor = col("suffix_mass") / (col("suffix_mass") - n_excluded)
    weighted = (
        edges.join(suffixes, "suffix", "left")
        .fillna({"suffix_count": 1, "suffix_mass": _ALPHABET_SIZE})
        .select(
            "*",
            log10(n_successors / col("mass") * exclusion_factor).alias("escape"),
            (col("key") == F.min("key").over(context_window)).alias("is_first"),
            expr("log10(count / mass) AS own"),
            expr("log10(suffix_count / suffix_mass) AS inherited"),
        )
    )
    edge = "struct(key, count, own AS weight, own - escape - inherited AS correction)"
    node = (
        "struct(-context AS key, mass AS count, escape AS weight, escape AS correction)"
    )
    return weighted.selectExpr(
        f"inline(if(is_first, array({edge}, {node}), array({edge})))"
    )


def _score_block(
    order: int, keys: pd.Index, weights: np.ndarray, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    chunk_results = [
        _walk_trie(order, keys, weights, paths) for paths in _paths(order, texts)
    ]
    symbol_counts, scores, text_indices, missing_keys = zip(*chunk_results)
    lookups = build_pending_lookups(
        np.concatenate(text_indices), np.concatenate(missing_keys), len(texts)
    )
    return [sum(symbol_counts), sum(scores), lookups]


def _walk_trie(
    order: int, keys: pd.Index, weights: np.ndarray, paths: Ragged
) -> list[np.ndarray]:
    """Score all symbols at once, backing off from the longest context to the empty one.

    Returns each text's symbol count and score, and the text index and key of each pending lookup.
    """
    scores = np.zeros(len(paths.values))
    unmatched = np.arange(len(paths.values))
    missing_positions, missing_keys = [], []

    def add_weights(lookup_keys: np.ndarray) -> np.ndarray:
        """Add the weights of in-memory keys, record the misses and return a mask of the misses."""
        indices = keys.get_indexer(lookup_keys)
        scores[unmatched] += weights[indices]
        is_missing = indices < 0
        missing_positions.append(unmatched[is_missing])
        missing_keys.append(lookup_keys[is_missing])
        return is_missing

    for depth in range(order, -1, -1):
        leading_one = _ALPHABET_SIZE ** (depth + 1)
        edges = paths.values[unmatched] & (leading_one - 1) | leading_one
        is_escape = add_weights(edges)
        unmatched = unmatched[is_escape]
        add_weights(-(edges[is_escape] // _ALPHABET_SIZE))
    scores[unmatched] -= math.log10(_ALPHABET_SIZE)

    text_indices = (
        np.searchsorted(paths.offsets, np.concatenate(missing_positions), side="right")
        - 1
    )
    return [
        paths.lengths,
        row_sums(scores, paths.offsets),
        text_indices,
        np.concatenate(missing_keys),
    ]
