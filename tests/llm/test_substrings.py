"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from clickloom.llm import jobs, recurrence
from clickloom.llm.substrings import remove_repeated_passages
from clickloom.specs import read_sql
from tests.building import fail_first_task_attempts
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
    split_words,
)


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    kept_words = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return kept_words


def assert_dedup_matches_reference(spark, rows: list[tuple], window: int) -> None:
    actual = remove_repeated_passages(table(spark, rows), window).collect()
    expected = zip(rows, reference_substring_dedup([text for _, text in rows], window))
    assert Counter(
        (row.doc_id, row.text, *split_words(row.kept_text)) for row in actual
    ) == Counter((*row, *kept_words) for row, kept_words in expected)
    for row in actual:
        assert row.n_words == len(split_words(row.text))
        assert row.n_removed == row.n_words - len(split_words(row.kept_text))
        assert row.n_removed == sum(end - start for start, end in row.repeats)


def test_detects_minimum_length_repeats_at_every_alignment(spark):
    rng, texts = random.Random(1), []
    for length in (34, 35, 36):
        for offset_a in range(19):
            for offset_b in range(19):
                passage = generate_text(rng, length)
                texts += [
                    f"{generate_text(rng, n)}\n{passage} {generate_text(rng, n % 3)}"
                    for n in (offset_a, offset_b)
                ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), 35)


@pytest.mark.parametrize("window", [1, 8, 13])
def test_handles_small_vocabulary_and_edge_case_rows(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40), 2 + window % 3) for _ in range(150)),
    ]
    duplicate_text = generate_text(rng, 20)
    edge_case_rows = [
        (None, generate_text(rng, 30)),
        (None, texts[-1]),
        (3, generate_text(rng, 30)),
        *[(-5, duplicate_text)] * 2,
    ]
    assert_dedup_matches_reference(spark, [*enumerate(texts), *edge_case_rows], window)


def test_handles_high_frequency_passage_and_very_long_text(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    intra_doc_passage = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, n % 23)} {passage * (n % 3 == 0)} {generate_text(rng, 9)}"
        for n in range(900)
    ]
    texts += [
        f"{intra_doc_passage} {generate_text(rng, 200_000)} {intra_doc_passage}",
        "la " * 5000,
    ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), 35)


def test_routes_hashes_correctly_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "BUCKET_BYTES", 100)
    monkeypatch.setattr(recurrence, "DIRECT_BUCKETS", 10)
    rng = random.Random(3)
    assert_dedup_matches_reference(
        spark, [(n, generate_text(rng, 30, 3)) for n in range(100)], 8
    )


def test_task_retries_do_not_cause_self_matches(spark):
    docs = fail_first_task_attempts(documents(spark, ["a b c d", "x a b c", "p q r s"]))
    assert collect_by_doc_id(remove_repeated_passages(docs, 3), "n_removed") == [
        (3,),
        (3,),
        (0,),
    ]


def test_preserves_whitespace_in_kept_text(spark):
    docs = documents(spark, ["x  y\ta b\nc  z\n", " a b c d ", "b c d"])
    assert collect_by_doc_id(
        remove_repeated_passages(docs, 3), "kept_text", "repeats"
    ) == [
        ("x  y\tz\n", [(2, 5)]),
        (" ", [(0, 4)]),
        ("", [(0, 3)]),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        read_sql("clickloom.llm", "repeated_passages"), sample_dir, ["documents"]
    )
    assert_same_table(jobs.repeated_passages(spark, sample_dir), expected)
