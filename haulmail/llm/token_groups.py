"""Text processing for the Jaccard similarity join: shingling and initial grouping.

A token is the 64-bit hash of a shingle. A group consists of a leader set and a bounded number of
sets whose similarity to the leader meets the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulmail.llm.blocks import split_batch, iter_text_blocks, get_block_texts
from haulmail.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64_mix,
)
from haulmail.llm.tiling import RollingHash
from haulmail.llm.words import word_hashes

SETS_PER_GROUP = 64

_MAX_LEADER_CANDIDATES = 4
_GROUPING_BLOCK_BYTES = 1 << 21
# Screening sample rate, as a multiple of the fraction of tokens in which matching sets may differ.
_SCREENING_MARGIN = 1.6


@dataclass(frozen=True)
class SimilarityRule:
    """Matches texts whose `width`-word shingles have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is
    a single shingle. A text with no words has no shingles and matches nothing.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def token_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct tokens of each text in ascending order."""
        words = word_hashes(Ragged.of_bytes(pc.ascii_lower(texts)))
        widths = np.clip(words.lengths, 1, self.width)
        counts = words.lengths - widths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = RollingHash(words.values).windows(starts, np.repeat(widths, counts))
        return Ragged(
            splitmix64_mix(hashes).view(np.int64), lengths_to_offsets(counts)
        ).distinct()

    def links(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return overlap * (100 + self.percent) >= size_sum * self.percent

    def is_screened(self, tokens: np.ndarray) -> np.ndarray:
        """Flag tokens in a fixed sample of the hash space, large enough to prune most sets."""
        return (
            tokens & 1023 <= 1024 * _SCREENING_MARGIN * max(100 - self.percent, 5) / 100
        )


@dataclass
class _PendingGroup:
    """A group's row indices within a block: all members, and one per distinct set (leader first)."""

    rows: list[int] = field(default_factory=list)
    distinct: list[int] = field(default_factory=list)


def sort_keys(rule: SimilarityRule, texts: pa.Array) -> list[np.ndarray]:
    """Return each set's minimum token, size and sum, which tend to sort similar sets together."""
    sets = rule.token_sets(texts)
    min_tokens = np.append(sets.values, 0)[sets.offsets[:-1]] * (sets.lengths > 0)
    return [min_tokens, sets.lengths, row_sums(sets.values, sets.offsets)]


def form_groups(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group ``(member, text)`` rows, sorted by `sort_keys`, into ``(members, texts, allowance)``.

    Texts are deduplicated by token set. If more than `allowance` of a group's screened tokens
    occur in no other group, none of its sets can match a set outside the group.
    """
    for block in iter_text_blocks(batches, _GROUPING_BLOCK_BYTES):
        texts = get_block_texts(block)
        sets = rule.token_sets(texts)
        groups = _group_similar_sets(sets, rule)
        screened = sets.where(rule.is_screened(sets.values))
        max_unmatched = sets.lengths * (100 - rule.percent) // 100 - (sets.lengths == 0)
        slack = max_unmatched - screened.lengths

        members = Ragged.of_rows([group.rows for group in groups])
        distinct = Ragged.of_rows([group.distinct for group in groups])
        unions = screened.take(distinct.values).joined(distinct.offsets).distinct()
        max_slack = np.maximum.reduceat(slack[distinct.values], distinct.offsets[:-1])
        yield pa.record_batch(
            {
                "members": _take_as_lists(block["member"], members),
                "texts": _take_as_lists(texts, distinct),
                "allowance": unions.lengths + max_slack,
            }
        )


def screened_cells(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``(group, texts)`` into distinct ``(token, group)`` pairs for the screened tokens."""
    for groups, sets, offsets in iter_grouped_sets(rule, batches):
        unions = sets.where(rule.is_screened(sets.values)).joined(offsets).distinct()
        yield pa.record_batch(
            {"token": unions.values, "group": groups.take(unions.owners())}
        )


def iter_grouped_sets(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, Ragged, np.ndarray]]:
    """Yield the group IDs, token sets and group offsets for each block of ``(group, texts)``."""
    for batch in batches:
        offsets = lengths_to_offsets(batch["texts"].value_lengths().to_numpy())
        group_bytes = row_sums(
            pc.binary_length(batch["texts"].flatten()).to_numpy(), offsets
        )
        for block in split_batch(batch, group_bytes):
            sets = rule.token_sets(block["texts"].flatten())
            yield block["group"], sets, lengths_to_offsets(
                block["texts"].value_lengths().to_numpy()
            )


def _group_similar_sets(sets: Ragged, rule: SimilarityRule) -> list[_PendingGroup]:
    """Assign each set to a recent group whose leader it matches, or start a new group with it."""

    def can_add_to_group(group: _PendingGroup, tokens: np.ndarray) -> bool:
        leader = sets.row(group.distinct[0])
        overlap = len(np.intersect1d(leader, tokens, assume_unique=True))
        has_capacity = len(group.distinct) < SETS_PER_GROUP
        return has_capacity and rule.links(overlap, len(leader) + len(tokens))

    groups: list[_PendingGroup] = []
    candidates: list[_PendingGroup] = []
    target = _PendingGroup()
    prev_tokens = np.zeros(0, np.int64)
    for row in range(sets.size):
        tokens = sets.row(row)
        if not (len(tokens) and len(prev_tokens) and tokens[0] == prev_tokens[0]):
            candidates = []
        if not (candidates and np.array_equal(tokens, prev_tokens)):
            target = next(
                (group for group in candidates if can_add_to_group(group, tokens)),
                _PendingGroup(),
            )
            if not target.rows:
                groups.append(target)
                candidates = [target, *candidates[: _MAX_LEADER_CANDIDATES - 1]]
            target.distinct.append(row)
        target.rows.append(row)
        prev_tokens = tokens
    return groups


def _take_as_lists(values: pa.Array, indices: Ragged) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(indices.offsets, pa.int32()), values.take(indices.values)
    )
