"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use ASCII literals, escapes, classes, `.`, groups, `|` and greedy quantifiers, and may
begin with `(?i)`. Anchors, lookaround and backreferences are unsupported because the transition
table cannot represent them.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF
START_STATE = 0

_TOKEN_PATTERN = re.compile(
    r"\(\?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\{\d+,?\d*\}|.", re.DOTALL
)
_UNSUPPORTED_PATTERN = re.compile(r"[$^*+?]|\{\d.*|\\[AbBZz\d]")
_QUANTIFIER_SHORTHANDS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}

# Builds an NFA fragment: takes the next state, adds its own states and returns its start state.
_FragmentBuilder = Callable[[int], int]


class Automaton(NamedTuple):
    """`transitions[state, byte]` is the next state; `accepts[state, pattern]` marks a match."""

    transitions: np.ndarray
    accepts: np.ndarray


def compile_patterns(
    patterns: Sequence[str], anchored: bool = False, backwards: bool = False
) -> Automaton:
    """Compile all patterns into one DFA. Unless `anchored`, a match may begin at any byte."""
    nfa = _NFA(len(patterns), backwards)
    start_states = [
        nfa.parse(pattern)(pattern_id) for pattern_id, pattern in enumerate(patterns)
    ]
    byte_masks = np.array([np.arange(256) == SEPARATOR, *nfa.readers.values()])
    _, sample_bytes, byte_classes = np.unique(byte_masks, True, True, axis=1)
    transitions, accepts = _minimise_dfa(
        *_nfa_to_dfa(nfa, start_states, sample_bytes, anchored)
    )
    byte_transitions = transitions[:, byte_classes].astype(
        np.min_scalar_type(len(transitions)), order="C"
    )
    return Automaton(byte_transitions, accepts)


class _NFA:
    """A nondeterministic finite automaton (Thompson, 1968). State n accepts pattern n."""

    def __init__(self, num_patterns: int, backwards: bool):
        self.targets: list[list[int]] = [[] for _ in range(num_patterns)]
        self.readers: dict[int, np.ndarray] = {}
        self._backwards = backwards

    def parse(self, pattern: str) -> _FragmentBuilder:
        flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        tokens = [")", *reversed(_TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")))]
        re.compile(pattern.encode("ascii"))
        return self._group(tokens, flags)

    def reachable(self, states: Sequence[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting states in the epsilon closure of `states`."""
        seen, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in seen:
                seen.add(state)
                stack += [] if state in self.readers else self.targets[state]
        return frozenset(
            state for state in seen if state in self.readers or not self.targets[state]
        )

    def _group(self, tokens: list[str], flags: re.RegexFlag) -> _FragmentBuilder:
        branches: list[list[_FragmentBuilder]] = [[]]
        while (token := tokens.pop()) != ")":
            if token == "|":
                branches.append([])
                continue
            fragment = (
                self._group(tokens, flags)
                if token[0] == "("
                else self._byte(token, flags)
            )
            quantifier = _QUANTIFIER_SHORTHANDS.get(tokens[-1], tokens[-1])
            if counts := re.fullmatch(r"\{(\d+)(?:,(\d*))?\}", quantifier):
                tokens.pop()
                fragment = self._repeat(fragment, *counts.groups(counts[1]))
            branches[-1].append(fragment)
        return lambda next_state: self._node(
            [self._chain(branch, next_state) for branch in branches]
        )

    def _byte(self, token: str, flags: re.RegexFlag) -> _FragmentBuilder:
        if _UNSUPPORTED_PATTERN.fullmatch(token):
            raise ValueError(f"an automaton cannot express {token!r} in this place")
        matches = re.compile(token.encode(), flags).fullmatch
        byte_mask = np.array(
            [n != SEPARATOR and bool(matches(bytes([n]))) for n in range(256)]
        )

        def build_fragment(next_state: int) -> int:
            state = self._node([next_state])
            self.readers[state] = byte_mask
            return state

        return build_fragment

    def _repeat(
        self, fragment: _FragmentBuilder, min_count: str, max_count: str
    ) -> _FragmentBuilder:
        def build_fragment(next_state: int) -> int:
            tail_state = self._node([next_state])
            if not max_count:
                self.targets[tail_state].append(fragment(tail_state))
            for _ in range(int(min_count), int(max_count or 0)):
                tail_state = self._node([fragment(tail_state), next_state])
            return self._chain([fragment] * int(min_count), tail_state)

        return build_fragment

    def _chain(self, fragments: list[_FragmentBuilder], next_state: int) -> int:
        for fragment in fragments if self._backwards else reversed(fragments):
            next_state = fragment(next_state)
        return next_state

    def _node(self, targets: list[int]) -> int:
        self.targets.append(targets)
        return len(self.targets) - 1


def _nfa_to_dfa(
    nfa: _NFA, start_states: list[int], sample_bytes: np.ndarray, anchored: bool
) -> Automaton:
    """Build a DFA by subset construction, using one sample byte per byte equivalence class."""
    moves = {
        state: (
            np.flatnonzero(byte_mask[sample_bytes]).tolist(),
            nfa.reachable(nfa.targets[state]),
        )
        for state, byte_mask in nfa.readers.items()
    }
    subsets = [nfa.reachable(start_states)]
    restart_states = frozenset() if anchored else subsets[START_STATE]
    state_ids = {subsets[START_STATE]: START_STATE}
    transitions = []
    for subset in subsets:
        targets_by_class = defaultdict(list)
        for byte_classes, next_states in (
            moves[state] for state in subset if state in moves
        ):
            for byte_class in byte_classes:
                targets_by_class[byte_class].append(next_states)
        successors = [
            restart_states.union(*targets_by_class[byte_class])
            for byte_class in range(len(sample_bytes))
        ]
        for successor in successors:
            if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                subsets.append(successor)
        transitions.append([state_ids[successor] for successor in successors])
    accepts = [
        [pattern_id in subset for pattern_id in range(len(start_states))]
        for subset in subsets
    ]
    return Automaton(np.array(transitions), np.array(accepts, bool))


def _minimise_dfa(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    blocks = _factorise_rows(accepts)
    while not np.array_equal(
        refined := _factorise_rows(np.c_[blocks, blocks[transitions]]), blocks
    ):
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(blocks[transitions[representatives]], accepts[representatives])


def _factorise_rows(table: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct row, in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in table])
