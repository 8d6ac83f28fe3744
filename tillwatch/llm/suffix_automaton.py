"""A generalised suffix automaton that recognises all substrings of a set of token sequences.

Each state represents the substrings with the same end positions. Its suffix link points to the
state of their longest suffix outside that class (Blumer et al., "The smallest automaton recognizing
the subwords of a text", 1985).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.lanes import run_state_machine

# A sentinel token that appears in no sequence. It resets the automaton to its initial state.
UNKNOWN_TOKEN = -1


@dataclass(frozen=True)
class SuffixAutomaton:
    """A sorted transition table, with each state's suffix link and longest substring length."""

    keys: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, tokens: Iterable[int]) -> "SuffixAutomaton":
        """Build an automaton from sequences separated by ``UNKNOWN_TOKEN``."""
        builder = _AutomatonBuilder()
        state = 0
        for token in tokens:
            state = 0 if token == UNKNOWN_TOKEN else builder.extend(state, token)
        return builder.finished()

    def match(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token."""
        states, lengths = run_state_machine(self._step, np.zeros(2, np.int64), tokens).T
        return states, lengths

    def _step(self, prev_matches: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        next_matches = np.zeros(prev_matches.shape, np.int64)
        active = np.flatnonzero(tokens != UNKNOWN_TOKEN)
        states, lengths = prev_matches[active].T
        # The initial state has a transition for every known token, so this loop terminates.
        while active.size:
            lookup_keys = states << 32 | tokens[active]
            idx = self.keys.searchsorted(lookup_keys)
            found = self.keys.take(idx, mode="clip") == lookup_keys
            next_matches[active[found]] = np.column_stack(
                [self.targets[idx[found]], lengths[found] + 1]
            )
            active = active[~found]
            states = self.links[states[~found]]
            lengths = self.depths[states]
        return next_matches


class _AutomatonBuilder:
    """Builds a suffix automaton online, one token at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.depths = [0]

    def extend(self, last_state: int, token: int) -> int:
        """Append a token to the sequence ending in ``last_state`` and return the new last state."""
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, 0, self.depths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def finished(self) -> SuffixAutomaton:
        """Return the completed automaton in array form."""
        transitions = self.moves
        keys = np.fromiter(
            (s << 32 | t for s, edges in enumerate(transitions) for t in edges),
            np.int64,
        )
        targets = np.fromiter(
            (target for edges in transitions for target in edges.values()), np.int32
        )
        order = keys.argsort()
        links = np.maximum(self.links, 0)
        depths = np.array(self.depths, np.int32)
        return SuffixAutomaton(keys[order], targets[order], links, depths)

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token``, cloning it unless its depth is ``state``'s plus one."""
        target = self.moves[state][token]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.depths.append(depth)
        return len(self.moves) - 1
