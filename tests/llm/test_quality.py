"""Tests for suffix arrays and quality rules against brute-force reference implementations."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import jobs
from clickloom.llm.quality import apply_quality_rules
from clickloom.llm.suffixes import longest_repeat_lengths, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@given(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 4))
def test_suffix_array_and_repeat_lengths_match_brute_force(pattern, repetitions):
    symbols = pattern * repetitions
    suffixes = [symbols[start:] for start in range(len(symbols))]
    expected_lengths = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    array = np.array(symbols, np.int64)
    assert [suffixes[start] for start in build_suffix_array(array)] == sorted(suffixes)
    assert longest_repeat_lengths(array).tolist() == expected_lengths


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(90), 2) for _ in range(200)] * 2
    texts += [*EDGE_CASE_TEXTS, "la " * 400_000, generate_text(rng, 150_000, 6)]
    result = apply_quality_rules(documents(spark, texts))
    assert collect_by_doc_id(result, *BASE_METRIC_COLUMNS) == [
        reference_base_metrics(text) for text in texts
    ]


def test_adjacent_or_overlapping_repeat_spans_merge_within_each_document(spark):
    passage = "a b c d e f g h"
    texts = [
        f"x {passage} y {passage}",
        f"{passage} {passage}",
        "la " * 9 + "end",
        passage,
        None,
    ]
    spans = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "repeat_spans"
    )
    assert spans == [([(1, 9), (10, 18)],), ([(0, 16)],), ([(0, 9)],), ([],), ([],)]


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(2)

    def repeat_with_gap(passage: str, gap_words: int) -> str:
        return f"{passage} {generate_text(rng, gap_words)} {passage}"

    texts = [
        generate_text(rng, 19),
        generate_text(rng, 20),
        repeat_with_gap("a b c d e f g h i", 41),
        repeat_with_gap("a b c d e f g h i", 42),
        repeat_with_gap(generate_text(rng, 251), 5000),
        repeat_with_gap(generate_text(rng, 250), 5000),
        repeat_with_gap(" ".join(letter * 50 for letter in "abcdefgh"), 100),
    ]
    result = apply_quality_rules(documents(spark, texts))
    assert collect_by_doc_id(result, "longest_repeat", "base_failed", "kept") == [
        (0, True, False),
        (0, False, True),
        (9, True, False),
        (9, False, True),
        (251, False, False),
        (250, False, True),
        (8, False, False),
    ]


def test_job_computes_metrics_for_every_sample_document(spark, sample_dir):
    sample_texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    verdicts = jobs.quality_verdicts(spark, sample_dir)
    assert collect_by_doc_id(verdicts, *BASE_METRIC_COLUMNS) == [
        reference_base_metrics(text) for text in sample_texts
    ]
