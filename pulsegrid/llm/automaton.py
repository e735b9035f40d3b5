"""A generalised suffix automaton over word IDs (Blumer et al., 1985), stored in flat arrays.

Each state represents the n-grams that share the same end positions in the items. States are built
only for n-grams of up to ``window`` words, since longer matches add no information.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulsegrid.llm.packed import concat_ranges

# Sentinel that precedes each item or text. Also used for out-of-vocabulary words.
ITEM_SEPARATOR = -1

_ROOT = 0
_LANE_WORDS = 128


class SuffixAutomaton:
    """Matches the word n-grams of a set of items, using space linear in their total length.

    ``items`` contains their word IDs, with an `ITEM_SEPARATOR` before each item. An item's
    *windows* are its n-grams of ``window`` words, or the entire item if it is shorter.
    """

    def __init__(self, items: np.ndarray, window: int):
        self._window = window
        self._mark_windows(items, *self._build(items))

    def longest_matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each word, up to ``window``.

        Matching is vectorised over chunks of the input (lanes) that overlap by ``window - 1``.
        """
        overlap = self._window - 1
        padded = np.pad(words, (overlap, _LANE_WORDS), constant_values=ITEM_SEPARATOR)
        steps = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS].T
        lengths, states = np.zeros((2, *steps.shape), np.int32)
        length, state = np.zeros((2, steps.shape[1]), np.int64)
        for step, word in enumerate(steps):
            self._advance(length, state, word)
            lengths[step], states[step] = length, state
        return (
            lengths[overlap:].T.ravel()[: len(words)],
            states[overlap:].T.ravel()[: len(words)],
        )

    def find_windows(self, words: np.ndarray) -> np.ndarray:
        """Return a 3 x N array of the start, end and state of each window match, sorted by end."""
        lengths, states = self.longest_matches(words)
        ends = np.arange(1, len(words) + 1)
        matches = [np.zeros((3, 0), np.int64)]
        while len(ends):
            states = self._nearest_window[states]
            ends = ends[states != _ROOT]
            states = states[states != _ROOT]
            sizes = self._window_words[states]
            matches.append(
                np.stack([ends - sizes, ends, states])[:, lengths[ends - 1] >= sizes]
            )
            states = self._link[states]
        windows = np.hstack(matches)
        return windows[:, np.argsort(windows[1])]

    def items_with(self, states: np.ndarray) -> np.ndarray:
        """Return the 0-based indices of the items that contain these states' windows."""
        distinct = np.unique(states).astype(self._owned_states.dtype)
        start, end = (
            self._owned_states.searchsorted(distinct, side)
            for side in ("left", "right")
        )
        return np.unique(self._owners[concat_ranges(start, end - start)])

    def _advance(self, length: np.ndarray, state: np.ndarray, word: np.ndarray) -> None:
        """Advance each lane by one word in place, following suffix links on a mismatch."""
        np.minimum(length, self._window - 1, out=length)
        truncated_lanes = np.flatnonzero(self._shortest[state] > length)
        state[truncated_lanes] = self._link[state[truncated_lanes]]
        is_separator = word == ITEM_SEPARATOR
        state[is_separator], length[is_separator] = _ROOT, 0
        lanes = np.flatnonzero(~is_separator)
        while len(lanes):
            transition_keys = state[lanes] << 32 | word[lanes]
            indices = self._moves.searchsorted(transition_keys)
            has_transition = self._moves[indices] == transition_keys
            matched_lanes = lanes[has_transition]
            lanes = lanes[~has_transition & (state[lanes] != _ROOT)]
            state[matched_lanes] = self._targets[indices[has_transition]]
            length[matched_lanes] += 1
            length[lanes] = self._shortest[state[lanes]] - 1
            state[lanes] = self._link[state[lanes]]

    def _build(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend all n-grams left one word at a time; return each word's final length and state.

        An n-gram less frequent than its suffix gets a new state, linked to the suffix's state.
        """
        ends = np.arange(len(items), dtype=np.int32)
        lengths, states = np.zeros((2, len(items)), np.int32)
        link, shortest, counts = (
            np.array([value], np.int32) for value in (_ROOT, 0, len(items))
        )
        transitions = [np.array([np.iinfo(np.int64).max])]
        targets = [np.array([_ROOT], np.int32)]
        for length in range(1, self._window + 1):
            ends = ends[items[ends - length + 1] != ITEM_SEPARATOR]
            ngram_keys = states[ends].astype(np.int64) << 32 | items[ends - length + 1]
            ends = ends[np.argsort(ngram_keys)]
            ngram_keys.sort()
            offsets = np.flatnonzero(np.diff(ngram_keys, prepend=-1))
            ngram_ends = ends[offsets]
            freqs = np.diff(offsets, append=len(ends)).astype(np.int32)
            suffixes = states[ngram_ends]
            sources = states[ngram_ends - 1]
            is_new = freqs < counts[suffixes]
            ngram_states = np.where(
                is_new, len(link) - 1 + is_new.cumsum(dtype=np.int32), suffixes
            )
            # All n-grams in a state share its transitions, so record them only for the shortest.
            is_shortest = shortest[sources] == length - 1
            transitions.append(
                sources[is_shortest].astype(np.int64) << 32
                | items[ngram_ends[is_shortest]]
            )
            targets.append(ngram_states[is_shortest])
            link = np.append(link, suffixes[is_new])
            counts = np.append(counts, freqs[is_new])
            shortest = np.pad(shortest, (0, is_new.sum()), constant_values=length)
            lengths[ends], states[ends] = length, np.repeat(ngram_states, freqs)
        transitions = np.concatenate(transitions)
        self._targets = np.concatenate(targets)[np.argsort(transitions)]
        transitions.sort()
        self._moves, self._link, self._shortest = transitions, link, shortest
        return lengths, states

    def _mark_windows(
        self, items: np.ndarray, lengths: np.ndarray, states: np.ndarray
    ) -> None:
        """Index items by window state, and precompute each state's nearest window state."""
        is_separator = items == ITEM_SEPARATOR
        ends = np.flatnonzero(
            (lengths == self._window) | (~is_separator & np.roll(is_separator, -1))
        )
        ends = ends[np.argsort(states[ends])]
        self._owned_states, self._owners = (
            states[ends],
            is_separator.cumsum(dtype=np.int32)[ends] - 1,
        )
        self._window_words = np.zeros_like(self._link)
        self._window_words[self._owned_states] = lengths[ends]
        # States are ordered by minimum n-gram length, so suffix links point to earlier blocks.
        self._nearest_window = np.zeros_like(self._link)
        block_offsets = self._shortest.searchsorted(
            np.arange(1, self._window + 2, dtype=np.int32)
        )
        for block in map(np.arange, block_offsets[:-1], block_offsets[1:]):
            inherited = self._nearest_window[self._link[block]]
            self._nearest_window[block] = np.where(
                self._window_words[block], block, inherited
            )
