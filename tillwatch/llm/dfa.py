"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns are parsed with Python's ``re`` parser. ASCII literals, character classes, groups,
alternation, greedy quantifiers and the ``i`` flag are supported; anchors, lookarounds and
backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from tillwatch.llm.lanes import run_state_machine
from tillwatch.llm.texts import END_BYTE, build_byte_mask

MAX_STATES = 20_000

_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA: a transition table indexed by state and byte, and the patterns each state accepts.

    State 0 is the start state. No pattern matches across ``END_BYTE``.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    can_accept: np.ndarray

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` once. Return each accepting position and the pattern accepted after it."""
        table = self.transitions.ravel()
        states = run_state_machine(
            lambda state, byte: table.take(state << 8 | byte),
            np.int32(0),
            data,
            single_step=self.transitions.item,
        )
        positions = np.flatnonzero(self.accepts.any(axis=1).take(states))
        match_indices, pattern_ids = np.nonzero(self.accepts[states[positions]])
        return positions[match_indices], pattern_ids

    def longest_match(self, pattern_id: int, data: memoryview) -> int:
        """Return the length of the longest prefix of ``data`` matching the pattern, or 0."""
        state = longest = 0
        for length, byte in enumerate(data, start=1):
            state = self.transitions.item(state, byte)
            if self.accepts.item(state, pattern_id):
                longest = length
            elif not self.can_accept.item(state, pattern_id):
                break
        return longest


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts a pattern when the entire input read so far matches it."""
    return _minimise_dfa(*_Nfa(patterns, backwards=False).determinised(restart=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that reads text in reverse and accepts a pattern wherever a match starts."""
    return _minimise_dfa(*_Nfa(patterns, backwards=True).determinised(restart=True))


def _minimise_dfa(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge equivalent states using partition refinement."""
    columns = np.unique(transitions, axis=1)
    signatures, group_count = accepts, 0
    while True:
        _, first_states, groups = np.unique(
            signatures, return_index=True, return_inverse=True, axis=0
        )
        if len(first_states) == group_count:
            break
        signatures = np.column_stack([groups, groups[columns]])
        group_count = len(first_states)
    representatives = np.sort(first_states)
    transitions = np.searchsorted(representatives, first_states[groups])[
        transitions[representatives]
    ].astype(np.int32)
    can_accept = accepts = accepts[representatives]
    while (
        (propagated := can_accept | can_accept[transitions].any(axis=1)) != can_accept
    ).any():
        can_accept = propagated
    return Automaton(transitions, accepts, can_accept)


class _Nfa:
    """A position (Glushkov) automaton: all transitions into a state share one byte class."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.backwards = backwards
        self.entered_by = [np.zeros(256, bool)]
        self.successors: list[set[int]] = [set()]
        parsed = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self.finals = [self._sequence(tree, {0}, tree.state.flags) for tree in parsed]

    def determinised(self, restart: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the DFA's transitions and accepted patterns, built by subset construction."""
        byte_classes, byte_to_class = np.unique(
            np.array(self.entered_by).T, axis=0, return_inverse=True
        )
        states_by_class = [
            set(np.flatnonzero(states).tolist()) for states in byte_classes
        ]
        restart_states = {0} if restart else set()
        subsets = [frozenset({0})]
        subset_ids, rows = {subsets[0]: 0}, []
        for subset in subsets:
            next_states = set().union(*(self.successors[state] for state in subset))
            targets = [
                frozenset(next_states & states | restart_states)
                for states in states_by_class
            ]
            for target in targets:
                if subset_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
            rows.append([subset_ids[target] for target in targets])
        accepts = [
            [bool(subset & finals) for finals in self.finals] for subset in subsets
        ]
        return np.array(rows, np.int32)[:, byte_to_class], np.array(accepts, bool)

    def _sequence(self, nodes: Iterable, end_states: set[int], flags: int) -> set[int]:
        """Append the parse nodes to the NFA after ``end_states`` and return the new end states."""
        for opcode, value in list(nodes)[:: -1 if self.backwards else 1]:
            if opcode is syntax.BRANCH:
                end_states = set().union(
                    *(self._sequence(branch, end_states, flags) for branch in value[1])
                )
            elif opcode is syntax.SUBPATTERN:
                _, added_flags, removed_flags, body = value
                end_states = self._sequence(
                    body, end_states, (flags | added_flags) & ~removed_flags
                )
            elif opcode is syntax.MAX_REPEAT:
                end_states = self._repetition(*value, end_states, flags)
            else:
                end_states = self._new_state(
                    _get_matching_bytes(opcode, value, flags), end_states
                )
        return end_states

    def _repetition(
        self,
        min_count: int,
        max_count: int,
        body: Iterable,
        end_states: set[int],
        flags: int,
    ) -> set[int]:
        for _ in range(min_count):
            end_states = self._sequence(body, end_states, flags)
        if max_count is not syntax.MAXREPEAT:
            last_states = end_states
            for _ in range(max_count - min_count):
                last_states = self._sequence(body, last_states, flags)
                end_states = end_states | last_states
            return end_states
        (loop_entry,) = self._new_state(np.zeros(256, bool), set())
        end_states = end_states | self._sequence(body, {loop_entry}, flags)
        for state in end_states:
            self.successors[state] |= self.successors[loop_entry]
        return end_states

    def _new_state(self, byte_mask: np.ndarray, predecessors: set[int]) -> set[int]:
        state = len(self.successors)
        self.entered_by.append(byte_mask)
        self.successors.append(set())
        for predecessor in predecessors:
            self.successors[predecessor].add(state)
        return {state}


def _get_matching_bytes(opcode: int, value: object, flags: int) -> np.ndarray:
    """Return a mask of the bytes matched by a literal, a dot or a character class."""
    if opcode is syntax.ANY:
        return build_byte_mask(rb"(?s)." if flags & re.DOTALL else rb".")
    if opcode is syntax.NOT_LITERAL:
        opcode = syntax.IN
        value = [(syntax.NEGATE, None), (syntax.LITERAL, value)]
    class_items = value if opcode is syntax.IN else [(opcode, value)]
    mask = np.zeros(256, bool)
    for item_opcode, argument in class_items:
        if item_opcode is syntax.LITERAL:
            mask[argument] = True
        elif item_opcode is syntax.RANGE:
            mask[argument[0] : argument[1] + 1] = True
        elif item_opcode is syntax.CATEGORY:
            mask |= build_byte_mask(_CATEGORIES[argument])
        elif item_opcode is not syntax.NEGATE:
            raise ValueError(
                f"a pattern uses {item_opcode}, which the automaton cannot express"
            )
    if flags & re.IGNORECASE:
        mask |= mask[list(bytes(range(256)).swapcase())]
    mask ^= class_items[0][0] is syntax.NEGATE
    mask[END_BYTE] = False
    return mask
