"""Token-group matrix rows and their executor-side operations (Li, Yu and Koudas, "LES3", 2021).

Each row stores the union of a group's tokens, with one membership bit per (set, token) pair.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulmail.llm.ragged import Ragged
from haulmail.llm.token_groups import SETS_PER_GROUP, SimilarityRule, iter_grouped_sets
from haulmail.operators.components import min_reachable_nodes

ROW_SCHEMA = "struct<tokens:array<bigint>, bits:binary, sizes:array<bigint>, labels:array<bigint>>"
CELLS_SCHEMA = "array<struct<token:bigint, size:bigint, reach:bigint>>"

# Maximum number of sets and membership bits in a merged row.
_MERGED_SETS = 512
_MERGED_BITS = 1 << 22


class TokenGroup(NamedTuple):
    """Ascending tokens, a set-by-token membership matrix, and each set's full size and label."""

    tokens: np.ndarray
    has: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    @classmethod
    def of_sets(
        cls, sets: Ragged, sizes: np.ndarray, labels: np.ndarray
    ) -> "TokenGroup":
        tokens, token_idx = np.unique(sets.values, return_inverse=True)
        membership = np.zeros((sets.size, len(tokens)), bool)
        membership[sets.owners(), token_idx] = True
        return cls(tokens, membership, sizes, labels)

    @classmethod
    def merged(cls, groups: Sequence["TokenGroup"]) -> "TokenGroup":
        sets = Ragged.of_rows(
            [group.tokens[mask] for group in groups for mask in group.has]
        )
        _, _, sizes, labels = zip(*groups)
        return cls.of_sets(sets, np.concatenate(sizes), np.concatenate(labels))

    def links_with(self, other: "TokenGroup", rule: SimilarityRule) -> np.ndarray:
        """Return a ``(3, n_links)`` array of label in this group, label in `other`, and overlap.

        A set's overlap with the other group's token union is an upper bound on its overlap with
        any set in that group. Only sets whose bound meets the threshold are compared.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        left = self._qualifying(left_idx, rule)
        right = other._qualifying(right_idx, rule)
        overlaps = (left.has.astype(float) @ right.has.astype(float).T).astype(np.int64)
        rows, columns = np.nonzero(
            rule.links(overlaps, left.sizes[:, None] + right.sizes)
        )
        return np.stack(
            [left.labels[rows], right.labels[columns], overlaps[rows, columns]]
        )

    def leading_cells(self, token_idx: np.ndarray, rule: SimilarityRule) -> np.ndarray:
        """Return a ``(3, n_cells)`` array of token, size and reach for each prefix-filter token.

        `token_idx` indexes the tokens shared with other groups, in a global order. A prefix token
        is one that can be the first token two linked sets share. The suffix starting at that token
        bounds the overlap, and therefore the size of a matching set: this bound is the set's reach.
        Each cell holds the minimum size and maximum reach over the group's sets.
        """
        membership = self.has[:, token_idx]
        sizes = self.sizes[:, None]
        suffix_lengths = membership[:, ::-1].cumsum(axis=1)[:, ::-1]
        reach = suffix_lengths * (100 + rule.percent) // rule.percent - sizes
        in_prefix = membership & (100 * reach >= rule.percent * sizes)
        min_size = np.where(in_prefix, sizes, sizes.max()).min(axis=0)
        cells = np.stack(
            [self.tokens[token_idx], min_size, (in_prefix * reach).max(axis=0)]
        )
        return cells[:, in_prefix.any(axis=0)]

    def _qualifying(self, token_idx: np.ndarray, rule: SimilarityRule) -> "TokenGroup":
        membership = self.has[:, token_idx]
        mask = 100 * membership.sum(axis=1) >= rule.percent * self.sizes
        return TokenGroup(
            self.tokens[token_idx],
            membership[mask],
            self.sizes[mask],
            self.labels[mask],
        )


def matrix_rows(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert ``(group, texts)`` to ``(group, sets)``, giving each set a globally unique label."""
    for group_ids, sets, offsets in iter_grouped_sets(rule, batches):
        rows = []
        for group_id, bounds in zip(group_ids.to_numpy(), pairwise(offsets)):
            group_sets = sets.take(np.arange(*bounds))
            labels = group_id * SETS_PER_GROUP + np.arange(group_sets.size)
            rows.append(TokenGroup.of_sets(group_sets, group_sets.lengths, labels))
        yield pa.record_batch({"group": group_ids, "sets": _pack_groups(rows)})


def shared_rows(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Restrict ``(group, sets)`` to the ``shared`` tokens and add their prefix-filter ``cells``.

    ``shared`` holds each token's index (``place``) and group frequency (``spread``). Cells are
    sorted by frequency, rarest first.
    """
    for batch in batches:
        rows, cells = [], []
        for row, shared in zip(_unpack_groups(batch["sets"]), batch["shared"]):
            token_idx, frequencies = (
                values.to_numpy() for values in shared.values.flatten()
            )
            cells.append(
                row.leading_cells(token_idx[np.lexsort((token_idx, frequencies))], rule)
            )
            sorted_idx = np.sort(token_idx)
            rows.append(
                row._replace(tokens=row.tokens[sorted_idx], has=row.has[:, sorted_idx])
            )
        ragged_cells = Ragged.of_rows([row_cells.T for row_cells in cells])
        structs = pa.StructArray.from_arrays(
            list(ragged_cells.values.T), ["token", "size", "reach"]
        )
        lists = pa.ListArray.from_arrays(
            pa.array(ragged_cells.offsets, pa.int32()), structs
        )
        yield pa.record_batch(
            {"group": batch["group"], "sets": _pack_groups(rows), "cells": lists}
        )


def merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive ``(sets, cells)`` with the same ``anchor`` into rows of bounded size."""
    for batch in batches:
        rows, anchors = list(_unpack_groups(batch["sets"])), batch["anchor"].to_numpy()
        bounds, token_union, n_sets = [0], rows[0].tokens, len(rows[0].sizes)
        for i, row in enumerate(rows[1:], 1):
            token_union = np.union1d(token_union, row.tokens)
            n_sets = n_sets + len(row.sizes)
            is_full = n_sets > _MERGED_SETS or n_sets * len(token_union) > _MERGED_BITS
            if is_full or anchors[i] != anchors[i - 1]:
                bounds.append(i)
                token_union, n_sets = row.tokens, len(row.sizes)
        bounds.append(len(rows))
        merged = [TokenGroup.merged(rows[start:end]) for start, end in pairwise(bounds)]
        cells = pa.ListArray.from_arrays(
            batch["cells"].offsets.take(bounds), batch["cells"].values
        )
        yield pa.record_batch({"sets": _pack_groups(merged), "cells": cells})


def spanning_links(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify row pairs and yield a spanning forest of each pair's links as ``(one, other)``."""
    for batch in batches:
        forests = [np.zeros((2, 0), np.int64)]
        for links in _iter_pair_links(rule, batch):
            labels, endpoints = np.unique(links[:2].ravel(), return_inverse=True)
            roots = labels[min_reachable_nodes(*np.split(endpoints, 2), len(labels))]
            forests.append(np.stack([roots, labels])[:, roots != labels])
        yield pa.record_batch(list(np.hstack(forests)), ["one", "other"])


def all_links(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify row pairs and yield the labels ``(one, other)`` and ``overlap`` of every link."""
    for batch in batches:
        for links in _iter_pair_links(rule, batch):
            yield pa.record_batch(list(links), ["one", "other", "overlap"])


def _iter_pair_links(
    rule: SimilarityRule, pairs: pa.RecordBatch
) -> Iterator[np.ndarray]:
    self_pair_mask = pairs["one"].to_numpy() == pairs["other"].to_numpy()
    left_rows = _unpack_groups(pairs["one_sets"])
    right_rows = _unpack_groups(pairs["other_sets"])
    for left, right, is_self_pair in zip(left_rows, right_rows, self_pair_mask):
        links = left.links_with(right, rule)
        if links.size:
            yield links[:, links[0] < links[1]] if is_self_pair else links


def _pack_groups(groups: Sequence[TokenGroup]) -> pa.StructArray:
    tokens, memberships, sizes, labels = zip(*groups)
    bits = pa.array([np.packbits(membership).tobytes() for membership in memberships])
    lists = [Ragged.of_rows(rows).to_lists() for rows in (tokens, sizes, labels)]
    names = ["tokens", "bits", "sizes", "labels"]
    return pa.StructArray.from_arrays([lists[0], bits, *lists[1:]], names)


def _unpack_groups(rows: pa.StructArray) -> Iterator[TokenGroup]:
    bits = Ragged.of_bytes(rows.field("bits"))
    tokens, sizes, labels = (
        Ragged.of_lists(rows.field(n)) for n in ("tokens", "sizes", "labels")
    )
    for i, shape in enumerate(zip(sizes.lengths, tokens.lengths)):
        membership = (
            np.unpackbits(bits.row(i), count=shape[0] * shape[1])
            .view(bool)
            .reshape(shape)
        )
        yield TokenGroup(tokens.row(i), membership, sizes.row(i), labels.row(i))
