"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _compiler, _constants, _parser

import numpy as np

START = 0
# Each pattern uses one bit of a 64-bit mask, and state ids must fit in 16 bits.
MAX_PATTERNS = 63
MAX_STATES = 2**16


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA.

    Attributes:
        byte_class: maps each byte to a column of ``transitions``. Bytes equivalent in all patterns share a column.
        transitions: the next state, indexed by current state and byte class.
        accepted: a bitmask of the patterns accepted in each state.
    """

    byte_class: np.ndarray
    transitions: np.ndarray
    accepted: np.ndarray

    def accepting_places(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` and return the positions of the bytes that end a match, with their pattern bitmasks.

        The scan is vectorised: the input is split into lanes that each begin in the start state and advance one byte
        per array operation. Each lane is then rescanned from the previous lane's final state until the states converge.
        """
        length = math.isqrt(len(data)) + 1
        classes = np.zeros(length * length, np.uint8)
        classes[: len(data)] = self.byte_class[data]
        classes = np.ascontiguousarray(classes.reshape(length, length).T)
        table = self.transitions.ravel()
        n_classes = np.int32(self.transitions.shape[1])

        states = np.empty(classes.shape, np.uint16)
        current = np.full(length, START, np.uint16)
        for step in range(length):
            current = states[step] = table.take(current * n_classes + classes[step])
        for lane in range(1, length):
            state = states[-1, lane - 1]
            for step in range(length):
                state = self.transitions[state, classes[step, lane]]
                if state == states[step, lane]:
                    break
                states[step, lane] = state

        steps, lanes = np.nonzero((self.accepted != 0)[states])
        positions = np.sort(lanes * length + steps)
        positions = positions[positions < len(data)]
        return positions, self.accepted[states[positions % length, positions // length]]

    def longest_match(self, data: memoryview, start: int, stop: int) -> int | None:
        """Return the end offset of the longest match in ``data[start:stop]`` anchored at ``start``, or None."""
        transitions, accepted, is_dead = self._as_lists
        state = START
        end = start if accepted[START] else None
        for position in range(start, stop):
            state = transitions[state][data[position]]
            if accepted[state]:
                end = position + 1
            elif is_dead[state]:
                break
        return end

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[int], list[bool]]:
        is_sink = (self.transitions == np.arange(len(self.transitions))[:, None]).all(
            axis=1
        )
        return (
            self.transitions[:, self.byte_class].tolist(),
            self.accepted.tolist(),
            is_sink.tolist(),
        )


def compile_patterns(
    patterns: Sequence[str], *, backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile Python regexes into a DFA. Anchors, lookarounds, backreferences and lazy quantifiers are unsupported.

    If ``backwards`` is set, the DFA matches in reverse byte order. If ``anywhere`` is set, matches are unanchored.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton holds at most {MAX_PATTERNS} patterns.")
    nfa = _PositionGraph(backwards)
    if anywhere:
        nfa.follow[START].add(START)
    parse_trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    accepting_nodes = [
        nfa.extend({START}, tree, tree.state.flags) for tree in parse_trees
    ]
    return _minimise(_determinise(nfa, accepting_nodes))


class _PositionGraph:
    """A Glushkov NFA with one node per byte-matching position in a pattern, and a follow set for each node."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.reads = [np.ones(256, dtype=bool)]
        self.follow: list[set[int]] = [set()]

    def extend(
        self, end_nodes: set[int], tree: _parser.SubPattern, flags: int
    ) -> set[int]:
        """Append ``tree`` after ``end_nodes`` and return the new end nodes."""
        for opcode, operand in reversed(tree.data) if self.backwards else tree.data:
            if opcode is _constants.SUBPATTERN:
                _, add_flags, del_flags, group = operand
                end_nodes = self.extend(
                    end_nodes, group, (flags | add_flags) & ~del_flags
                )
            elif opcode is _constants.BRANCH:
                end_nodes = set().union(
                    *(self.extend(end_nodes, branch, flags) for branch in operand[1])
                )
            elif opcode is _constants.MAX_REPEAT:
                end_nodes = self._repeat(end_nodes, *operand, flags)
            elif opcode in (
                _constants.LITERAL,
                _constants.NOT_LITERAL,
                _constants.IN,
                _constants.ANY,
            ):
                byte_pattern = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, operand)]), flags
                )
                node = self._node(byte_pattern)
                self._connect(end_nodes, {node})
                end_nodes = {node}
            else:
                raise ValueError(f"An automaton cannot express {opcode} in a pattern.")
        return end_nodes

    def _repeat(
        self,
        end_nodes: set[int],
        n_min: int,
        n_max: int,
        body: _parser.SubPattern,
        flags: int,
    ) -> set[int]:
        for _ in range(n_min):
            end_nodes = self.extend(end_nodes, body, flags)
        if n_max is _constants.MAXREPEAT:
            # Prepend a sentinel node that never matches; its follow set identifies the body's first nodes.
            sentinel = self._node(re.compile(b"(?!)"))
            end_nodes = (end_nodes | self.extend({sentinel}, body, flags)) - {sentinel}
            self._connect(end_nodes, self.follow[sentinel])
            return end_nodes
        frontier = end_nodes
        for _ in range(n_max - n_min):
            frontier = self.extend(frontier, body, flags)
            end_nodes = end_nodes | frontier
        return end_nodes

    def _node(self, byte_pattern: re.Pattern) -> int:
        self.reads.append(
            np.array(
                [byte_pattern.match(bytes([byte])) is not None for byte in range(256)]
            )
        )
        self.follow.append(set())
        return len(self.follow) - 1

    def _connect(self, sources: set[int], targets: set[int]) -> None:
        for source in sources:
            self.follow[source] |= targets


def _determinise(nfa: _PositionGraph, accepting_nodes: Sequence[set[int]]) -> Automaton:
    """Convert the NFA to a DFA by subset construction. Each DFA state is a set of reachable NFA nodes."""
    columns, byte_class = np.unique(np.array(nfa.reads), axis=1, return_inverse=True)
    nodes_by_class = [
        frozenset(np.flatnonzero(column).tolist()) for column in columns.T
    ]
    subsets, transitions = [frozenset({START})], []
    state_ids = {subsets[0]: START}
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follow[node] for node in subset))
        targets = [reachable & nodes for nodes in nodes_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "The patterns need too many states. Replace counted repeats with + and a least length."
            )
        transitions.append([state_ids[target] for target in targets])
    accepted = [
        sum(1 << bit for bit, nodes in enumerate(accepting_nodes) if nodes & subset)
        for subset in subsets
    ]
    return Automaton(
        byte_class.ravel().astype(np.uint8),
        np.array(transitions),
        np.array(accepted, np.int64),
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Minimise the DFA with Moore's algorithm, merging states with the same accepted patterns and successor groups."""
    group_ids, n_groups = dfa.accepted, 0
    while True:
        signatures = np.column_stack([group_ids, group_ids[dfa.transitions]])
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        # Number groups in order of their first state so that the start state keeps its id.
        group_ids = representatives.argsort().argsort()[group_ids.ravel()]
        representatives = np.sort(representatives)
        if len(representatives) == n_groups:
            transitions = group_ids[dfa.transitions[representatives]].astype(np.uint16)
            return Automaton(dfa.byte_class, transitions, dfa.accepted[representatives])
        n_groups = len(representatives)
