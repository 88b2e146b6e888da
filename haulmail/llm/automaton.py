"""A byte-level Aho-Corasick automaton, vectorized across many strings."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

NO_PATTERN = -1


class Automaton(NamedTuple):
    """An automaton with one state per pattern prefix. State 0 is the root (the empty prefix).

    Attributes:
        edges: Trie edges, encoded as ``state << 8 | byte``. Edge ``i`` leads to state ``i + 1``.
        failure: Failure links: for each state, the state of its longest proper suffix.
        longest: For each state, the longest pattern that ends there.
        shorter: Output links: for each pattern, the longest pattern that is a proper suffix of it.
    """

    edges: pd.Index
    failure: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each of `states`, given the corresponding byte of `data`."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = children = (
                self.edges.get_indexer(states << 8 | data[pending]) + 1
            )
            needs_fallback = (children == 0) & (states != 0)
            pending = pending[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states


def build_automaton(patterns: Mapping[bytes, int]) -> Automaton:
    """Build an automaton from a mapping of non-empty patterns to the ids reported on a match."""
    prefixes = {
        pattern[:end] for pattern in patterns for end in range(1, len(pattern) + 1)
    }
    prefixes_by_depth = [
        b"",
        *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
    ]
    states = {prefix: state for state, prefix in enumerate(prefixes_by_depth)}

    edges = []
    failure_links = [0]
    longest_matches = [NO_PATTERN]
    output_links = np.full(max(patterns.values(), default=0) + 1, NO_PATTERN)
    for prefix in prefixes_by_depth[1:]:
        suffix = prefix[1:]
        while suffix not in states:
            suffix = suffix[1:]
        edges.append(states[prefix[:-1]] << 8 | prefix[-1])
        failure_links.append(states[suffix])
        longest_matches.append(patterns.get(prefix, longest_matches[states[suffix]]))
        if prefix in patterns:
            output_links[patterns[prefix]] = longest_matches[states[suffix]]
    return Automaton(
        pd.Index(edges, dtype=np.int64),
        np.array(failure_links),
        np.array(longest_matches),
        output_links,
    )
