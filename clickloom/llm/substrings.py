"""Exact substring deduplication: remove long repeated passages using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block. Only
those blocks are indexed. The rolling block at each word then probes the index, so if a window
occurs twice, both occurrences contain a hit.

A block shared by thousands of documents would need millions of pairwise extensions. Instead, each
hit is extended independently, left and right, into the windows that contain it. Windows that match
any other window are duplicates, and overlapping duplicates are merged into maximal spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.hashing import RollingHash
from clickloom.llm.recurrence import (
    Probes,
    estimate_bucket_count,
    find_duplicate_positions,
    unpack_runs,
)
from clickloom.llm.rows import KeyedDocuments
from clickloom.llm.texts import (
    WORD_SPANS_TYPE,
    Texts,
    Words,
    text_or_empty,
    valid_utf8_or_empty,
)

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, repeats {WORD_SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first, both within and across documents. Words are
    compared exactly, ignoring the whitespace between them. Adds `n_words`, `n_removed`, `repeats`
    (maximal removed ranges of word indices, end exclusive) and `kept_text` (whitespace preserved).

    Nothing is removed from null, empty or short texts, and texts are never truncated. Every row is
    a document, even with a null or duplicate id, so duplicate rows count as repeats of each other.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    block = (window + 1) // 2
    keyed = KeyedDocuments(docs, id_column, text_column)
    corpus = keyed.rows.select(
        text_or_empty(text_column).alias("text"), F.col(keyed.key).alias("row")
    )
    num_buckets = estimate_bucket_count(corpus)

    hits = find_duplicate_positions(corpus, partial(_probe_blocks, block), num_buckets)
    hit_texts = corpus.join(hits, "row").select("text", "row", "starts", "ends")
    duplicate_windows = find_duplicate_positions(
        hit_texts, partial(_extend_hits, block, window), num_buckets
    )

    joined, runs_column = keyed.attach(duplicate_windows)
    inputs = [
        valid_utf8_or_empty(text_column),
        F.col(runs_column)["starts"],
        F.col(runs_column)["ends"],
    ]
    return workers.add_columns(
        joined, _RESULT_SCHEMA, partial(_remove_repeats, window), inputs
    ).drop(runs_column)


def _probe_blocks(block: int, text: pa.Array, row: pa.Array) -> Iterator[Probes]:
    """Yield a probe for the block at each word; those at a multiple of `block` are anchors."""
    words = Words(Texts(text))
    positions = np.arange(len(words)) - words.bounds[words.owners]
    starts = np.flatnonzero(positions + block <= words.counts[words.owners])
    positions = positions[starts]
    hashes = RollingHash(words.hashes()).of(starts, block)
    yield Probes(
        row.to_numpy()[words.owners[starts]], positions, hashes, positions % block == 0
    )


def _extend_hits(
    block: int, window: int, text: pa.Array, row: pa.Array, *hit_runs: pa.Array
) -> Iterator[Probes]:
    """Yield exactly one probe for each window that contains a matched block."""
    words = Words(Texts(text))
    text_indices, hit_starts, hit_ends = unpack_runs(*hit_runs)
    range_starts = np.maximum(hit_starts - (window - block), 0)
    range_ends = np.minimum(hit_ends, words.counts[text_indices] - window + 1)
    text_offsets = words.bounds[text_indices]
    is_start = arrays.ranges_to_mask(
        len(words), text_offsets + range_starts, text_offsets + range_ends
    )
    starts = np.flatnonzero(is_start)

    hashes, check_hashes = (
        RollingHash(words.hashes(seed)).of(starts, window) for seed in (0, 1)
    )
    text_indices = words.owners[starts]
    yield Probes(
        row.to_numpy()[text_indices],
        starts - words.bounds[text_indices],
        hashes,
        checks=check_hashes,
    )


def _remove_repeats(
    window: int, text: pa.Array, *window_runs: pa.Array
) -> workers.Columns:
    texts = Texts(text)
    words = Words(texts)
    text_indices, starts, ends = unpack_runs(*window_runs)
    text_offsets = words.bounds[text_indices]
    is_removed = arrays.ranges_to_mask(
        len(words), text_offsets + starts, text_offsets + ends - 1 + window
    )
    run_starts, run_ends = words.runs(is_removed)

    # Remove the whitespace after a repeat; keep the whitespace before it as a word separator.
    next_word_starts = np.r_[words.starts, len(texts.data)][run_ends]
    text_ends = texts.bounds[words.owners[run_starts] + 1]
    removed_positions = arrays.concat_ranges(
        words.starts[run_starts], np.minimum(next_word_starts, text_ends)
    )
    output_offsets = texts.bounds - np.searchsorted(removed_positions, texts.bounds)
    return (
        words.counts,
        arrays.count_per_segment(np.flatnonzero(is_removed), words.bounds),
        words.spans(run_starts, run_ends),
        arrays.to_binary_array(
            np.delete(texts.data, removed_positions), output_offsets
        ),
    )
