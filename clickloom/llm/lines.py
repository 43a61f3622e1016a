"""Corpus-wide line deduplication, by exact match or word-level edit distance.

Two lines within k edits become equal when at most k words are deleted from each, so they are found
by joining on the hashes of those deletion variants. A corpus has about as many variants as words,
and almost all are unique. Lines are therefore prefiltered on a few coarse variants, with no false
negatives. The variants of the remaining candidates are matched in packed form, and only those with
a match are expanded into rows.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.hashing import RollingHash, mix64
from clickloom.llm.recurrence import (
    Probes,
    estimate_bucket_count,
    find_duplicate_positions,
    unpack_runs,
)
from clickloom.llm.rows import KeyedDocuments, with_struct_fields
from clickloom.llm.texts import Texts, Words, normalise_whitespace, text_or_empty
from clickloom.operators.joins import lookup_join
from clickloom.scratch import IterationCheckpoint, materialize

_VARIANTS_PER_BATCH = 1 << 20
_BLOCKS_PER_LINE = 4
# Wildcard join keys for `gaps`: any variant with edit budget left, and any variant at all.
_SPARING, _ANY = 0, -1


class DeletionVariants(NamedTuple):
    """Variants with `deleted` words removed: line index, hash and hash of the deleted positions."""

    deleted: int
    lines: np.ndarray
    hashes: np.ndarray
    gaps: np.ndarray


class EditNeighbourhood(NamedTuple):
    """Matches lines of at least `min_words` words within a word edit distance of `max_edits`."""

    max_edits: int
    min_words: int

    def matches(self, line: bytes, other: bytes) -> bool:
        """Return whether two lines are within `max_edits`. Short lines must have the same words."""
        left_words = line.split()
        right_words = other.split()
        long_enough = min(len(left_words), len(right_words)) >= self.min_words
        return is_within_edit_distance(
            left_words, right_words, self.max_edits if long_enough else 0
        )

    def variants(self, lines: pa.Array) -> Iterator[DeletionVariants]:
        """Yield the variants of each non-blank line with 0 to `max_edits` words deleted."""
        words = Words(Texts(lines))
        rolling = RollingHash(words.hashes())
        non_blank = np.flatnonzero(words.counts)
        zeros = np.zeros(len(non_blank), np.uint64)
        return self._delete_more(
            words, rolling, 0, non_blank, words.bounds[non_blank], zeros, zeros
        )

    def coarse_variants(
        self, lines: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield line indices and hashes such that any two matching lines share a hash.

        A single edit falls in one block of the shorter line, and both lines agree before and after
        that block. Regardless of its size, a line therefore needs one hash per block for its own
        length and one for a word less. Multiple edits can fall anywhere, so other values of
        `max_edits` fall back to all variants.
        """
        if self.max_edits != 1:
            yield from map(_deduplicate_variants, self.variants(lines))
            return
        words = Words(Texts(lines))
        rolling = RollingHash(words.hashes())
        min_length = max(self.min_words, 1)

        def hash_prefix_and_suffix(
            line_ids, prefix_length, suffix_length
        ) -> np.ndarray:
            start = words.bounds[line_ids]
            end = words.bounds[line_ids + 1]
            prefix_hash = mix64(rolling.term(start, start + prefix_length, start))
            return mix64(
                prefix_hash
                + rolling.term(end - suffix_length, end, end - suffix_length)
            )

        short_ids = np.flatnonzero((words.counts > 0) & (words.counts < min_length))
        signatures = [
            (short_ids, hash_prefix_and_suffix(short_ids, words.counts[short_ids], 0))
        ]
        for lengths in (words.counts, words.counts - 1):
            line_ids = np.flatnonzero(lengths >= min_length)
            offsets = (
                np.outer(np.arange(_BLOCKS_PER_LINE + 1), lengths[line_ids])
                // _BLOCKS_PER_LINE
            )
            for block, (block_start, block_end) in enumerate(pairwise(offsets)):
                hashes = hash_prefix_and_suffix(
                    line_ids, block_start, lengths[line_ids] - block_end
                )
                signatures.append(
                    (
                        line_ids,
                        hashes ^ mix64(lengths[line_ids] * _BLOCKS_PER_LINE + block),
                    )
                )
        line_ids, hashes = map(np.concatenate, zip(*signatures))
        order = line_ids.argsort(kind="stable")
        yield line_ids[order], hashes[order]

    def _delete_more(
        self, words, rolling, deleted, line_ids, start, prefix, gaps
    ) -> Iterator[DeletionVariants]:
        """Yield the current variants, then recurse with one more word deleted.

        `start` is the word after the last deletion, and `prefix` is the hash sum of the words
        retained before it.

        This is a method because a recursive closure would create a reference cycle, keeping every
        batch's arrays alive in the worker until Python's next full garbage collection.
        """
        end = words.bounds[line_ids + 1]
        origin = words.bounds[line_ids] + deleted
        yield DeletionVariants(
            deleted, line_ids, mix64(prefix + rolling.term(start, end, origin)), gaps
        )
        if deleted == self.max_edits:
            return
        child_counts = np.where(
            words.counts[line_ids] >= self.min_words, end - start, 0
        )
        for batch in arrays.batch_slices(child_counts, _VARIANTS_PER_BATCH):
            positions = arrays.concat_ranges(
                start[batch], start[batch] + child_counts[batch]
            )
            parent = np.repeat(np.arange(batch.start, batch.stop), child_counts[batch])
            child_prefix = prefix[parent] + rolling.term(
                start[parent], positions, origin[parent]
            )
            gap = (positions - origin[parent] + 1).astype(np.uint64)
            child_gaps = np.repeat(mix64(gaps[batch]), child_counts[batch]) + gap
            yield from self._delete_more(
                words,
                rolling,
                deleted + 1,
                line_ids[parent],
                positions + 1,
                child_prefix,
                child_gaps,
            )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line within `max_edits` word edits of an earlier line, even a removed one.

    Lines are compared word by word. A single word can change the meaning of a short line, so lines
    with fewer than `min_words` words only match exact duplicates. Lines are ordered by document id
    and then position. A line of n words has about n ** `max_edits` variants, so values above 1 are
    only practical for short lines.

    Adds `n_lines`, `removed_lines` (zero-based line numbers) and `kept_text`. Blank lines are
    always kept, a null text counts as one blank line, and texts and lines are never truncated.
    Null ids sort last, and different texts with the same id sort in an arbitrary but deterministic
    order. Rows with the same id and text count as one document and get the same result.
    """
    if max_edits < 0:
        raise ValueError(f"the edit bound must not be negative: {max_edits}")
    neighbourhood = EditNeighbourhood(max_edits, min_words)
    keyed = KeyedDocuments(docs, id_column, text_column)
    corpus = keyed.rows.select(
        text_or_empty(text_column).alias("text"),
        F.col(keyed.key).alias("row"),
        F.col(id_column).cast("long").alias("id"),
    )
    candidates = IterationCheckpoint(_find_candidate_lines(corpus, neighbourhood))
    distinct_lines = IterationCheckpoint(
        candidates.rows.groupBy("digest")
        .agg(F.min("place").alias("first"), F.first("text").alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    variants = IterationCheckpoint(
        _find_shared_variants(distinct_lines.rows, neighbourhood)
    )
    near_duplicates = _verified(
        _find_candidate_pairs(variants.rows), distinct_lines.rows, neighbourhood
    )
    retained = distinct_lines.rows.join(near_duplicates, "row", "anti").select(
        F.col("first").alias("place")
    )
    removed = candidates.rows.join(retained, "place", "anti").groupBy(
        F.col("place.row").alias("row")
    )
    removed_numbers = materialize(
        removed.agg(F.sort_array(F.collect_set("place.number")).alias("numbers"))
    )
    for checkpoint in (candidates, distinct_lines, variants):
        checkpoint.release()
    return _remove_lines(*keyed.attach(removed_numbers), text_column)


def is_within_edit_distance(left: Sequence, right: Sequence, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most `max_distance`."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    index = next(mismatches, None)
    if index is None:
        return True
    return max_distance > 0 and any(
        is_within_edit_distance(
            left[index + left_skip :], right[index + right_skip :], max_distance - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _find_candidate_lines(
    corpus: DataFrame, neighbourhood: EditNeighbourhood
) -> DataFrame:
    """Return the `place`, normalised `text` and `digest` of each line that may share a variant."""

    def make_line_probes(text: pa.Array, row: pa.Array) -> Iterator[Probes]:
        lines, offsets = Texts(text).lines()
        doc_indices = arrays.owners(offsets)
        rows = row.to_numpy()[doc_indices]
        line_numbers = np.arange(len(lines)) - offsets[doc_indices]
        for line_ids, hashes in neighbourhood.coarse_variants(lines):
            yield Probes(rows[line_ids], line_numbers[line_ids], hashes)

    matches = find_duplicate_positions(
        corpus.select("text", "row"), make_line_probes, estimate_bucket_count(corpus)
    )
    line_numbers = F.flatten(
        F.zip_with("starts", "ends", lambda start, end: F.sequence(start, end - 1))
    )
    candidate_lines = F.transform(
        line_numbers,
        lambda i: F.struct(i.alias("number"), F.col("lines")[i].alias("line")),
    )
    split_docs = corpus.join(matches, "row").withColumn("lines", F.split("text", "\n"))
    position = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "number")
    return (
        split_docs.select("id", "row", F.inline(candidate_lines))
        .select(
            position.alias("place"), normalise_whitespace(F.col("line")).alias("text")
        )
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _find_shared_variants(
    distinct_lines: DataFrame, neighbourhood: EditNeighbourhood
) -> DataFrame:
    """Return each `variant` that a distinct `line` may share with another.

    `gaps` is the hash of the deleted positions, and `spent` is true if all edits are used.
    """

    def make_variant_probes(text: pa.Array, row: pa.Array) -> Iterator[Probes]:
        for line_ids, hashes in map(
            _deduplicate_variants, neighbourhood.variants(text)
        ):
            yield Probes(row.to_numpy()[line_ids], _hash_to_mark(hashes), hashes)

    def emit_matched_variants(
        text: pa.Array, line: pa.Array, *runs: pa.Array
    ) -> Iterator[tuple]:
        marks = arrays.concat_ranges(*unpack_runs(*runs)[1:])
        for variants in neighbourhood.variants(text):
            is_shared = np.isin(_hash_to_mark(variants.hashes), marks)
            hashes = [
                values[is_shared].view(np.int64)
                for values in (variants.hashes, variants.gaps)
            ]
            at_edit_limit = np.full(
                is_shared.sum(), variants.deleted == neighbourhood.max_edits
            )
            yield line.take(variants.lines[is_shared]), *hashes, at_edit_limit

    texts = distinct_lines.select("text", "row")
    matches = find_duplicate_positions(
        texts, make_variant_probes, estimate_bucket_count(texts)
    )
    matched_lines = distinct_lines.join(matches, "row").select(
        "text", F.struct("first", "row").alias("line"), "starts", "ends"
    )
    line_type = matched_lines.schema["line"].dataType.simpleString()
    schema = f"line {line_type}, variant long, gaps long, spent boolean"
    return workers.map_batches(matched_lines, schema, emit_matched_variants)


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Return candidate near-duplicate pairs (`row`, `earlier`) of lines that share a variant.

    Lines that produce a variant by deleting the same positions are equally far from any other line
    via that variant, so the earliest represents the group. Two lines that both use all their edits,
    at different positions, exceed the limit via that variant and are not joined. The pair count
    thus stays about linear in the line count, even for a template with a million different values
    in one or more slots.
    """
    at_limit = F.col("spent")
    gaps = F.col("gaps")
    under_limit_key = F.lit(_SPARING)
    any_key = F.lit(_ANY)
    index_keys = F.array(F.when(at_limit, gaps).otherwise(under_limit_key), any_key)
    probe_keys = F.when(at_limit, F.array(gaps, under_limit_key)).otherwise(
        F.array(any_key)
    )

    earliest = variants.groupBy("variant", "gaps", "spent").agg(
        F.min("line").alias("leader")
    )
    representatives = earliest.select(
        "variant", F.explode(index_keys).alias("through"), "leader"
    ).distinct()
    lines = variants.select(
        "variant", F.explode(probe_keys).alias("through"), "line"
    ).distinct()
    pairs = lines.join(representatives, ["variant", "through"])
    ordered_pairs = pairs.filter(F.col("leader") < F.col("line"))
    return ordered_pairs.select(
        "line.row", F.col("leader.row").alias("earlier")
    ).distinct()


def _verified(
    pairs: DataFrame, distinct_lines: DataFrame, neighbourhood: EditNeighbourhood
) -> DataFrame:
    """Return the distinct `row` values of the pairs that pass the exact edit distance check."""

    def verify_pairs(
        text: pa.Array, other: pa.Array, row: pa.Array
    ) -> Iterator[workers.Columns]:
        is_match = map(neighbourhood.matches, text.to_pylist(), other.to_pylist())
        yield [row.filter(pa.array(is_match))]

    texts = distinct_lines.select("row", F.col("text").cast("binary"))
    text_pairs = lookup_join(
        pairs.join(texts, "row"), texts.toDF("earlier", "other"), ["earlier"]
    )
    return workers.map_batches(
        text_pairs.select("text", "other", "row"), "row long", verify_pairs
    ).distinct()


def _remove_lines(docs: DataFrame, removal_column: str, text_column: str) -> DataFrame:
    """Remove the lines listed in `removal_column` and add the result columns.

    The results go through `explode` so that a downstream filter does not split the text again.
    """
    removed_numbers = F.coalesce(
        F.col(removal_column)["numbers"], F.array().cast("array<int>")
    )

    def build_result(lines: Column) -> Column:
        kept_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_numbers
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            removed_numbers.alias("removed_lines"),
            F.array_join(F.transform(kept_numbers, lambda i: lines[i]), "\n").alias(
                "kept_text"
            ),
        )

    result = F.explode(
        F.transform(F.array(F.split(text_or_empty(text_column), "\n")), build_result)
    )
    return with_struct_fields(docs, result).drop(removal_column)


def _deduplicate_variants(variants: DeletionVariants) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and hashes, dropping duplicates caused by equal adjacent words."""
    run_starts = arrays.find_run_offsets(variants.lines, variants.hashes)[:-1]
    return variants.lines[run_starts], variants.hashes[run_starts]


def _hash_to_mark(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 34).astype(np.int64)
