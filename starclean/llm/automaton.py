"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is safe as a delimiter between texts.
SEPARATOR = 0xFF

MAX_STATES = 50_000
MAX_PATTERNS = 63
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA with initial state 0, where ``transitions[state, byte_classes[byte]]`` is the next state.

    Bit i of ``accepts[state]`` is set if pattern i matches in that state.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes for vectorised processing, each starting in the initial state. A lane is
        rerun whenever its predecessor's end state differs from its start state, until all lanes converge.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        symbols = self.byte_classes.take(padded).reshape(-1, _LANE_BYTES)
        states = np.empty(symbols.shape, np.int32)
        start_states = np.zeros(len(symbols), np.int32)
        pending_lanes = np.arange(len(symbols))
        while len(pending_lanes):
            states[pending_lanes] = self._advance(
                start_states[pending_lanes], symbols[pending_lanes]
            )
            pending_lanes = np.flatnonzero(start_states[1:] != states[:-1, -1]) + 1
            start_states[pending_lanes] = states[pending_lanes - 1, -1]
        return states.ravel()[: len(data)]

    def _advance(self, current_states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        steps = np.ascontiguousarray(symbols.T, np.int32)
        for step in steps:
            step[:] = current_states = self.transitions.take(
                current_states * self.transitions.shape[1] + step
            )
        return steps.T

    def matches(self, data: memoryview) -> Iterator[tuple[int, int]]:
        """Yield the length and accept bitmask of each matching prefix of the data, shortest first."""
        byte_transitions, accepts = self._as_lists
        dead_state = byte_transitions[0][SEPARATOR]
        state = 0
        for length, byte in enumerate(data, start=1):
            state = byte_transitions[state][byte]
            if state == dead_state:
                return
            if accepts[state]:
                yield length, accepts[state]

    @cached_property
    def _as_lists(self) -> tuple[list, list]:
        return self.transitions[:, self.byte_classes].tolist(), self.accepts.tolist()


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that accepts when the bytes read so far are a non-empty match of a pattern."""
    return _minimise(
        _determinise(_GlushkovNfa(patterns, backwards=False), floating=False)
    )


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text in reverse and accepts at every byte where a match starts."""
    return _minimise(
        _determinise(_GlushkovNfa(patterns, backwards=True), floating=True)
    )


class _Fragment(NamedTuple):
    """A subexpression's first and last positions as bit sets, and whether it can match the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


def _members(bit_set: int) -> Iterator[int]:
    while bit_set:
        yield (bit_set & -bit_set).bit_length() - 1
        bit_set &= bit_set - 1


class _GlushkovNfa:
    """Glushkov nondeterministic finite automaton (NFA), with one state per character set in the patterns."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
        self.backwards = backwards
        self.follow: list[int] = []
        self.reading = [0] * 256
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
        self.patterns = [self._sequence(tree, tree.state.flags) for tree in trees]

    def _sequence(self, items, flags: int) -> _Fragment:
        fragments = [self._item(opcode, value, flags) for opcode, value in items]
        return reduce(
            self._chain,
            reversed(fragments) if self.backwards else fragments,
            _Fragment(),
        )

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _members(head.last):
            self.follow[position] |= tail.first
        first = head.first | (tail.first if head.optional else 0)
        last = tail.last | (head.last if tail.optional else 0)
        return _Fragment(first, last, head.optional and tail.optional)

    def _item(self, opcode, value, flags: int) -> _Fragment:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                return self._character_set(opcode, value, flags)
            case _parser.SUBPATTERN:
                _, added_flags, removed_flags, body = value
                return self._sequence(body, (flags | added_flags) & ~removed_flags)
            case _parser.BRANCH:
                branches = [self._sequence(branch, flags) for branch in value[1]]
                return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
            case _parser.MAX_REPEAT:
                return self._repeat(*value, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _character_set(self, opcode, value, flags: int) -> _Fragment:
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        charset_regex = _compiler.compile(
            _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
        )
        for (byte,) in charset_regex.findall(bytes(range(SEPARATOR))):
            self.reading[byte] |= position_bit
        return _Fragment(position_bit, position_bit, optional=False)

    def _repeat(self, min_count: int, max_count: int, body, flags: int) -> _Fragment:
        is_unbounded = max_count == _parser.MAXREPEAT
        copies = [
            self._sequence(body, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._chain(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._chain, copies, _Fragment())


def _determinise(nfa: _GlushkovNfa, floating: bool) -> Automaton:
    """Convert the NFA to a DFA by subset construction. If ``floating``, matches are unanchored and may start anywhere."""
    class_ids = {
        position_mask: class_id
        for class_id, position_mask in enumerate(dict.fromkeys(nfa.reading))
    }
    first_positions = reduce(or_, (pattern.first for pattern in nfa.patterns), 0)
    follow = [*nfa.follow, first_positions]
    subsets = [1 << len(nfa.follow)]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_,
            (follow[position] for position in _members(subset)),
            first_positions if floating else 0,
        )
        targets = [reachable & position_mask for position_mask in class_ids]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, pattern in enumerate(nfa.patterns) if subset & pattern.last)
        for subset in subsets
    ]
    byte_classes = np.array(
        [class_ids[position_mask] for position_mask in nfa.reading], np.uint8
    )
    return Automaton(
        byte_classes, np.array(transitions, np.int32), np.array(accepts, np.int64)
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise the DFA with Moore's algorithm, grouping states that share an accept bitmask and successor groups."""
    groups, num_groups = automaton.accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[automaton.transitions]])
        group_ids: dict[bytes, int] = {}
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        automaton.byte_classes,
        groups[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )
