"""Cross-parsing of text into the longest phrases found in a sample (Ziv and Merhav, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The byte stream is split into lanes of this size, and parsing is vectorized across lanes.
_LANE_BYTES = 250


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton that matches a sample's substrings from state 0."""

    sample_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, using fewer than 2 states and 3 edges per byte."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            edges.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            return len(edges) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    dict(edges[target]), suffix_links[target], lengths[state] + 1
                )
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        flat_edges = (
            (state, *edge) for state, out in enumerate(edges) for edge in out.items()
        )
        return cls(
            len(sample), *np.fromiter(flat_edges, np.dtype((np.int32, 3))).T.copy()
        )

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a boolean mask of phrase starts, using greedy longest matches against the sample.

        A byte that does not occur in the sample forms its own phrase.
        """
        byte_to_symbol, transitions, n_symbols = self._table()
        symbols = byte_to_symbol.take(np.pad(stream, (0, -len(stream) % _LANE_BYTES)))
        lanes = symbols.reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(lanes.shape, np.int32)
        current_states = np.zeros(lanes.shape[1], np.int32)
        for step, step_symbols in enumerate(lanes):
            states[step] = current_states = transitions.take(
                current_states + step_symbols
            )
        states = states.T.ravel()
        _repair_lane_boundaries(states[: len(stream)], symbols, transitions)
        return states[: len(stream)] < n_symbols * n_symbols

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-symbol lookup (0 if unseen), flat transition table and symbol count.

        States are encoded as row offsets. The first rows, one per symbol, represent a new phrase
        starting with that symbol. Every missing transition falls back to one of these rows.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels))
        n_symbols = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, n_symbols)
        symbols = byte_to_symbol[self.labels]
        transitions = np.empty(
            (n_symbols + self.targets.max(initial=0) + 1, n_symbols), np.int32
        )
        transitions[:] = np.arange(n_symbols) * n_symbols
        transitions[n_symbols + self.sources, symbols] = (
            n_symbols + self.targets
        ) * n_symbols
        is_root_edge = self.sources == 0
        transitions[symbols[is_root_edge]] = transitions[
            n_symbols + self.targets[is_root_edge]
        ]
        return byte_to_symbol, transitions.ravel(), n_symbols


def _repair_lane_boundaries(
    states: np.ndarray, symbols: np.ndarray, transitions: np.ndarray
) -> None:
    """Reparse the start of each lane in place from the previous lane's final state.

    The two parses usually converge within a few phrases. On periodic text they may never converge,
    so the remainder is reparsed sequentially to keep the running time linear.
    """
    positions = np.arange(_LANE_BYTES, len(states), _LANE_BYTES)
    for _ in range(_LANE_BYTES):
        corrected = transitions[states[positions - 1] + symbols[positions]]
        changed = corrected != states[positions]
        states[positions] = corrected
        positions = positions[changed & (positions + 1 < len(states))] + 1

    states, symbols, transitions = map(memoryview, (states, symbols, transitions))
    for start in positions.tolist():
        for position in range(start, len(states)):
            corrected = transitions[states[position - 1] + symbols[position]]
            if corrected == states[position]:
                break
            states[position] = corrected
