"""Tests for line deduplication, checked against all-pairs edit distance."""

import gc
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import lines
from clickloom.llm.lines import remove_repeated_lines, is_within_edit_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
    split_words,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(
    texts: list[str | None], max_edits: int, min_words: int
) -> list[tuple]:
    def matches(words, other) -> bool:
        bound = max_edits if min(len(words), len(other)) >= min_words else 0
        return (
            abs(len(words) - len(other)) <= bound
            and edit_distance(words, other) <= bound
        )

    seen_lines, results = [], []
    for text in texts:
        removed_indices, kept_lines = [], []
        for index, line in enumerate((text or "").split("\n")):
            words = split_words(line)
            if words and any(matches(words, other) for other in seen_lines):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen_lines += [words] if words else []
        results.append((removed_indices, "\n".join(kept_lines)))
    return results


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, bound):
    assert is_within_edit_distance(left, right, bound) == (
        edit_distance(left, right) <= bound
    )


@pytest.mark.parametrize(
    "max_edits, min_words, vocabulary", [(0, 1, 3), (1, 4, 3), (2, 1, 5)]
)
def test_matches_reference_on_small_vocabulary_and_edge_cases(
    spark, max_edits, min_words, vocabulary
):
    rng = random.Random(max_edits)
    texts = EDGE_CASE_TEXTS + [
        "\n".join(
            generate_text(rng, rng.randrange(10), vocabulary)
            for _ in range(rng.randrange(8))
        )
        for _ in range(120)
    ]
    deduped_df = remove_repeated_lines(documents(spark, texts), max_edits, min_words)
    expected = reference_line_dedup(texts, max_edits, min_words)
    assert collect_by_doc_id(deduped_df, "removed_lines", "kept_text") == expected


def test_handles_null_and_duplicate_ids_and_very_long_lines(spark):
    long_line = generate_text(random.Random(1), 150_000)
    rows = [
        (None, "a\nb"),
        (7, "a\nc"),
        (7, "a\nc"),
        (9, "d\ne"),
        (9, "d\nf"),
        (None, "g"),
    ]
    rows += [
        (1, f"{long_line} x"),
        (2, f"{long_line}\nh"),
        (3, "la " * 9000),
        (4, "la " * 9001),
    ]
    deduped = remove_repeated_lines(table(spark, rows)).collect()
    line_counts = Counter(
        (row.doc_id, line[:3]) for row in deduped for line in row.kept_text.split("\n")
    )
    expected_once = [
        (None, "b"),
        (None, "g"),
        (9, "d"),
        (9, "e"),
        (9, "f"),
        (2, "h"),
        (3, "la "),
        (4, ""),
    ]
    assert line_counts == Counter(
        [*expected_once, (1, long_line[:3]), *[(7, "a"), (7, "c")] * 2]
    )


def test_large_document_is_split_once_even_with_downstream_filter(spark, capsys):
    text = "\n".join(f"line {n % 50_000}" for n in range(100_000))
    deduped_df = remove_repeated_lines(documents(spark, [text])).filter(
        "kept_text <> ''"
    )
    deduped_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert collect_by_doc_id(deduped_df, "removed_lines") == [
        (list(range(50_000, 100_000)),)
    ]


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified by each deduplication run."""
    counts, original_verified = [], lines._verified

    def record_pair_count(pairs, *args):
        counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(lines, "_verified", record_pair_count)
    return counts


@pytest.mark.parametrize("template_at", [0, 3000])
def test_template_insertions_produce_linear_pair_count(spark, pair_counts, template_at):
    words = generate_text(random.Random(1), 99).split()
    texts = [
        " ".join([*words[: n % 100], f"user{n}", *words[n % 100 :]])
        for n in range(3000)
    ]
    texts.insert(template_at, " ".join(words))
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "kept_text"
    )
    assert [text for (text,) in actual if text] == texts[: 100 if template_at else 1]
    assert pair_counts[0] <= 2 * len(texts)


def test_template_substitutions_produce_one_pair_per_line(spark, pair_counts):
    texts = [
        f"this page was last changed by user{n} on a Monday\nbody{n}"
        for n in range(3000)
    ]
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "kept_text"
    )
    assert actual == [(texts[0],), *((f"body{n}",) for n in range(1, 3000))]
    assert pair_counts == [2999]


def test_worker_releases_memory_of_processed_batches():
    batch = pa.array([generate_text(random.Random(n), 50) for n in range(400)])

    def measure_retained_bytes(n_batches: int) -> int:
        for _ in range(n_batches):
            assert len(list(lines.EditNeighbourhood(1, 8).variants(batch))) == 2
        return tracemalloc.get_traced_memory()[0]

    measure_retained_bytes(1)
    gc.disable()
    tracemalloc.start()
    try:
        assert measure_retained_bytes(20) < batch.nbytes
    finally:
        tracemalloc.stop()
        gc.enable()
