"""Tests for the automaton and secret scanner against Python's regular expressions.

Every key, token and password in this file is fake test data.
"""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.llm import jobs
from clickloom.llm.automata import START_STATE, compile_patterns
from clickloom.llm.secret_scan import RULES, Rule, find_secrets, run_automaton
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_PATTERNS = [
    ("assign", f"(?i){ASSIGNMENT}(?P<secret>[A-Za-z0-9+/_.=-]+)", 8),
    ("access", "(?P<secret>AKIA[A-Z0-9]+)", 16),
    ("hex", "(?P<secret>[0-9a-f]+)", 32),
]
ALL_PATTERNS = BASE_PATTERNS + [
    (rule.kind, f"{rule.lead}(?P<secret>{rule.secret})", rule.min_length)
    for rule in RULES[3:]
]


def find_spans_by_regex(text: str | None, patterns: list[tuple]) -> list[tuple]:
    spans = [
        (kind, *match.span(), match.start("secret"))
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match["secret"]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def walk(automaton, data: bytes) -> list[int]:
    states = [START_STATE]
    for byte in data:
        states.append(automaton.transitions[states[-1], byte])
    return states


def test_automaton_accepts_same_strings_as_regex():
    patterns = [
        "(a|b)*abb",
        "a{2,3}c?",
        "(?:ab|c){2,}",
        "(?i)A[^b].",
        r"\x61(b*|c)+",
        "b{2}",
        "",
    ]
    forward_dfa = compile_patterns(patterns, anchored=True)
    reverse_dfa = compile_patterns(patterns, anchored=True, backwards=True)
    for length in range(7):
        for text in map("".join, product("abc", repeat=length)):
            expected = [bool(re.fullmatch(pattern, text)) for pattern in patterns]
            assert (
                forward_dfa.accepts[walk(forward_dfa, text.encode())[-1]].tolist()
                == expected
            )
            assert (
                reverse_dfa.accepts[walk(reverse_dfa, text.encode()[::-1])[-1]].tolist()
                == expected
            )


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"], anchored=True).transitions) == 5
    assert len(compile_patterns(["ax|bx|cx"]).transitions) == 3


@pytest.mark.parametrize(
    "pattern", ["^a", "a$", r"\ba", "a+?", "(?=a)b", r"(a)\1", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_rejects_rule_matching_empty_string(spark):
    with pytest.raises(ValueError, match="empty"):
        find_secrets(documents(spark, []), [Rule("anything", "a*")])


def test_vectorized_states_match_sequential_scan():
    automaton = compile_patterns(["b(aa)+c", "a{5}"])
    data = b"".join(b"b" + b"a" * length + b"c" for length in range(0, 900, 37))
    assert (
        run_automaton(automaton, np.frombuffer(data, "u1")).tolist()
        == walk(automaton, data)[1:]
    )


def test_secret_spans_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        *" \n=:\"'.@é😀",
        "Token",
        "api_key",
        "PASSWD",
        "toKen=",
        "ſecret=",
        "AKIA",
        "X7" * 4,
    ]
    parts += ["0f" * 8, "abcd", "eyJabc.eyJdef.", "ghp_", "://me:"]
    parts += ["-----BEGIN EC PRIVATE KEY-----"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        "f" * 31,
        "f",
        "token=",
        "abcdefgh",
    ]
    texts += ["é " * 600_000 + "secret = '" + "a1" * 100_000, "token=" * 30_000]
    expected = [find_spans_by_regex(text, ALL_PATTERNS) for text in texts]
    actual = collect_by_doc_id(find_secrets(documents(spark, texts)), "secrets")
    assert actual == [(spans,) for spans in expected]
    assert {span[0] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }


def test_job_scans_every_sample_document(spark, sample_dir):
    sample_texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = []
    for spans in (find_spans_by_regex(text, BASE_PATTERNS) for text in sample_texts):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, _, _ in BASE_PATTERNS
        ]
        expected.append((*counts, sha256(serialized.encode()).hexdigest()))
    scanned = jobs.secret_spans(spark, sample_dir)
    assert (
        collect_by_doc_id(scanned, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
