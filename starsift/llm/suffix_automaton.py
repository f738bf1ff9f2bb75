"""A suffix automaton: the minimal automaton accepting every substring of a set of token sequences.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from starsift.llm.arrays import RaggedArray

ROOT = 0
UNKNOWN = -1

_CURSOR_SPACING = 16


def _build_automaton(
    sequences: RaggedArray,
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]

    def add_state(predecessor: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(max_lengths[predecessor] + 1)
        return len(transitions) - 1

    def get_or_clone_target(state: int, token: int) -> int:
        """Return the transition's target, cloning it if it also represents longer substrings."""
        target = transitions[state][token]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        suffix_links[target] = clone = add_state(
            state, suffix_links[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = suffix_links[state]
        return clone

    def extend(state: int, token: int) -> int:
        if token in transitions[state]:
            return get_or_clone_target(state, token)
        new_state = add_state(state, ROOT, {})
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = get_or_clone_target(state, token)
        return new_state

    for start, stop in pairwise(sequences.offsets):
        last_state = ROOT
        for token in sequences.values[start:stop].tolist():
            last_state = extend(last_state, token)
    return transitions, suffix_links, max_lengths


class SuffixAutomaton:
    """A generalised suffix automaton stored in flat arrays.

    Each state represents substrings with the same end positions: one of ``longest[state]`` tokens,
    and its suffixes that are longer than any substring of the suffix link ``links[state]``.
    """

    def __init__(self, sequences: RaggedArray):
        transitions, suffix_links, max_lengths = _build_automaton(sequences)
        self.links = np.array(suffix_links)
        self.longest = np.array(max_lengths)
        keys = (
            token * len(transitions) + state
            for state, outgoing in enumerate(transitions)
            for token in outgoing
        )
        self._moves = pd.Index(np.fromiter(keys, np.int64))
        self._targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int64,
        )

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each cursor by one token in place, following suffix links on a mismatch."""
        is_known = tokens != UNKNOWN
        states *= is_known
        lengths *= is_known
        pending = np.flatnonzero(is_known)
        while len(pending):
            transition_indices = self._moves.get_indexer(
                tokens[pending] * len(self.links) + states[pending]
            )
            has_transition = transition_indices >= 0
            matched = pending[has_transition]
            pending = pending[~has_transition]
            states[matched] = self._targets[transition_indices[has_transition]]
            lengths[matched] += 1
            states[pending] = fallback_states = self.links[states[pending]]
            lengths[pending] = self.longest[fallback_states]

    def stream(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest matching substring ending at each token.

        The scan is vectorised over many cursors that start a few positions apart. A cursor that
        reaches already visited positions continues only while it finds a longer match.
        """
        num_tokens = len(texts.values)
        is_continuation = np.ones(num_tokens + 1, bool)
        is_continuation[texts.offsets] = False
        best_states = np.full(num_tokens, ROOT)
        best_lengths = np.full(num_tokens, -1)
        text_starts = texts.offsets[:-1][texts.counts > 0]
        positions = np.union1d(np.arange(0, num_tokens, _CURSOR_SPACING), text_starts)
        states = np.full_like(positions, ROOT)
        lengths = np.zeros_like(positions)
        while len(positions):
            self._advance(states, lengths, texts.values[positions])
            is_longer = lengths > best_lengths[positions]
            improved = positions[is_longer]
            best_states[improved], best_lengths[improved] = (
                states[is_longer],
                lengths[is_longer],
            )
            is_active = is_longer & is_continuation[positions + 1]
            positions = positions[is_active] + 1
            states = states[is_active]
            lengths = lengths[is_active]
        return best_states, best_lengths

    def suffix_states(
        self, states: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        """Map each state to the state of its suffix of the given length, which must be positive."""
        states, pending = states.copy(), np.arange(len(states))
        while len(pending):
            pending = pending[
                self.longest[self.links[states[pending]]] >= suffix_lengths[pending]
            ]
            states[pending] = self.links[states[pending]]
        return states
