"""Secret scanning, with all rules compiled into one automaton that reads each byte once.

The forward pass finds where matches end. Each rule's reverse automaton then runs only from those
few positions to find where the matches start.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm import arrays, workers
from clickloom.llm.automata import SEPARATOR, START_STATE, Automaton, compile_patterns
from clickloom.llm.texts import Texts, text_or_empty

_SPAN_FIELDS = ("kind", "start", "end", "secret_start")
_RESULT_SCHEMA = "secrets array<struct<kind:string,start:int,end:int,secret_start:int>>"
_LANE_BYTES = 250


class Rule(NamedTuple):
    """Matches the prefix `lead` followed by `secret`. Secrets below `min_length` are discarded."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal key.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        min_length=8,
        lead=r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Published formats: a PEM private key header, a JSON Web Token, a repository access token, and
# the password in a URL.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key", "-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----"
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("url_password", r"[\w.~%!$*+=-]+@", min_length=5, lead=r"://[\w.~%-]+:"),
)


class _Locator(NamedTuple):
    rule: Rule
    backwards: Automaton
    whole: Automaton
    lead: Automaton


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add `secrets`: the `kind`, `start`, `end` and `secret_start` of each match in the full text.

    Each rule yields non-overlapping leftmost-longest matches. A match discarded as too short still
    consumes its text. Matches of different rules may overlap. Results are sorted by start, then by
    rule order; positions are character offsets, end exclusive.

    Null or empty texts have no secrets. Each row is scanned independently, including duplicates.
    """
    batch_fn = partial(_scan, *_compile_rules(tuple(rules)))
    return workers.add_columns(
        docs, _RESULT_SCHEMA, batch_fn, [text_or_empty(text_column)]
    )


def run_automaton(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """Return the automaton's state after each byte.

    The input is split into lanes that advance in lockstep, each from the start state. If a partial
    match crosses a lane boundary, the lane's first states are recomputed until they converge.
    """
    lanes = (
        np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES).T.copy()
    )
    table = automaton.transitions.ravel()
    lane_states = np.empty(lanes.shape, table.dtype)
    current = np.full(lanes.shape[1], START_STATE)
    for step, column in enumerate(lanes):
        current = lane_states[step] = table.take(current.astype(np.intp) << 8 | column)
    states = lane_states.T.ravel()[: len(data)]

    lane_starts = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
    transitions, states_view, content = map(
        memoryview, (automaton.transitions, states, data)
    )
    for lane_start in lane_starts.tolist():
        for pos in range(lane_start, len(data)):
            state = transitions[states_view[pos - 1], content[pos]]
            if state == states_view[pos]:
                break
            states_view[pos] = state
    return states


@lru_cache(maxsize=8)
def _compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, list[_Locator]]:
    patterns = [f"{rule.lead}({rule.secret})" for rule in rules]
    combined = compile_patterns(patterns)
    if combined.accepts[START_STATE].any():
        raise ValueError("no rule may match the empty text")
    locators = [
        _Locator(
            rule,
            compile_patterns([pattern], backwards=True),
            compile_patterns([pattern], anchored=True),
            compile_patterns([rule.lead], anchored=True),
        )
        for rule, pattern in zip(rules, patterns)
    ]
    return combined, locators


def _scan(
    combined: Automaton, locators: list[_Locator], text: pa.Array
) -> workers.Columns:
    texts = Texts(text)
    data = np.insert(texts.data, texts.bounds[1:], SEPARATOR)
    states = run_automaton(combined, data)
    accept_positions = np.flatnonzero(combined.accepts.any(axis=1).take(states))
    accepted = combined.accepts[states[accept_positions]]
    matches = sorted(
        (start, rule_index, end, secret_start)
        for rule_index, locator in enumerate(locators)
        for start, end, secret_start in _locate_matches(
            locator, data, accept_positions[accepted[:, rule_index]] + 1
        )
    )

    starts, rule_indices, *other_positions = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    text_indices = (
        np.searchsorted(texts.bounds + np.arange(len(texts) + 1), starts, "right") - 1
    )
    text_offsets = texts.characters_before(texts.bounds[text_indices])
    starts, ends, secret_starts = (
        texts.characters_before(positions - text_indices) - text_offsets
        for positions in (starts, *other_positions)
    )
    kinds, _, min_lengths, _ = zip(*(locator.rule for locator in locators))
    meets_min_length = ends - secret_starts >= np.take(min_lengths, rule_indices)
    columns = [pa.array(kinds).take(rule_indices), starts, ends, secret_starts]
    spans = pa.StructArray.from_arrays(columns, _SPAN_FIELDS).filter(
        pa.array(meets_min_length)
    )
    return [
        arrays.to_list_array(
            spans,
            np.searchsorted(text_indices[meets_min_length], np.arange(len(texts) + 1)),
        )
    ]


def _locate_matches(
    locator: _Locator, data: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield (start, end, secret_start) for each of a rule's leftmost-longest matches."""
    content, end = memoryview(data), 0
    for start in reversed(list(_find_match_starts(locator.backwards, content, ends))):
        if start >= end:
            end = start + _find_longest_match(locator.whole, content[start:])
            yield start, end, start + _find_longest_match(
                locator.lead, content[start : end - 1]
            )


def _find_match_starts(
    reverse_automaton: Automaton, content: memoryview, ends: np.ndarray
) -> Iterator[int]:
    """Yield every match start position in descending order. No byte is read twice."""
    transitions, accepts = map(memoryview, reverse_automaton)
    pos = len(content)
    for end in memoryview(ends)[::-1]:
        if end > pos:
            continue
        state = START_STATE
        for pos in range(end - 1, -1, -1):
            state = transitions[state, content[pos]]
            if state == START_STATE:
                break
            if accepts[state, 0]:
                yield pos


def _find_longest_match(anchored_automaton: Automaton, content: memoryview) -> int:
    transitions, accepts = map(memoryview, anchored_automaton)
    state = START_STATE
    dead_state = transitions[START_STATE, SEPARATOR]
    longest = 0
    for length, byte in enumerate(content, 1):
        state = transitions[state, byte]
        if state == dead_state:
            break
        if accepts[state, 0]:
            longest = length
    return longest
