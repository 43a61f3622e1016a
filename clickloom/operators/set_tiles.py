"""Compute set intersection sizes without shuffling a row per pair.

Whole sets are hash-partitioned into stripes, and each pair of stripes forms a tile. A tile holds
every member of its sets, so it computes final counts locally and emits only the relevant pairs.
Each stripe is materialized once and read by all its tiles, so adding stripes does not increase disk
usage per set. Two stripes must fit in a task's memory. `row_count` is the total number of members
across all sets, and `batch_size` is the approximate number of pairs a task holds at a time.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize

# Target number of members across all sets in a stripe.
STRIPE_ROWS = 1 << 23

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parallel arrays: the indices of two sets within their tile, and their shared member count.
OverlapCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_top_candidates(
    sets: DataFrame, row_count: int, n: int, high_degree_count: int, batch_size: int
) -> DataFrame:
    """Return the candidates for the top `n` neighbours of each (item, members, broad) set.

    `shared` counts only the listed `members`. `broad` is how many of the `high_degree_count`
    unlisted high-degree members a set also contains.
    """

    def select_pairs(tile: _Tile) -> Iterator[OverlapCounts]:
        high_degree_sizes = tile.sets["broad"].to_numpy()
        for left, right, shared in tile.shared_counts(both_ways=True):
            lower_bound = upper_bound = shared
            if high_degree_count:
                lower_bound = shared + np.maximum(
                    high_degree_sizes[left]
                    + high_degree_sizes[right]
                    - high_degree_count,
                    0,
                )
                upper_bound = shared + np.minimum(
                    high_degree_sizes[left], high_degree_sizes[right]
                )
            is_top_n, thresholds = _select_top_n_per_group(left, lower_bound, n)
            selected = np.flatnonzero(
                is_top_n | (upper_bound > lower_bound) & (upper_bound >= thresholds)
            )
            yield left[selected], right[selected], shared[selected]

    # Coalesce so that a few tasks process all tiles of a stripe. The downstream ranking can then
    # reduce each set's candidates from all tiles in a task to `n` before the shuffle.
    stripes = _materialize_stripes(sets, row_count)
    tiles = _build_stripe_pairs(stripes, stripes.coalesce(_min_stripe_count(sets)))
    return _map_tiles(tiles, sets, batch_size, "broad", select_pairs)


def find_similar_sets(
    sets: DataFrame,
    row_count: int,
    threshold: Fraction,
    min_shared: int,
    batch_size: int,
) -> DataFrame:
    """Return each pair of sets with Jaccard similarity >= `threshold` exactly once.

    `sets` has columns (item, members, set_aside, size, cutoff). Only the prefix, `members`,
    generates candidate pairs. `set_aside` is the suffix: members with a degree above `cutoff`.
    """

    def select_pairs(tile: _Tile) -> Iterator[OverlapCounts]:
        size, cutoff = (tile.sets[name].to_numpy() for name in ("size", "cutoff"))

        def find_qualifying_indices(
            left: np.ndarray, right: np.ndarray, shared: np.ndarray
        ) -> np.ndarray:
            union_size = size[left] + size[right] - shared
            meets_threshold = (
                shared * threshold.denominator >= union_size * threshold.numerator
            )
            return np.flatnonzero(meets_threshold & (shared >= min_shared))

        suffixes = tile.lists["set_aside"]
        membership_keys = tile.memberships()
        for left, right, shared in tile.shared_counts(both_ways=False):
            # Counts are complete up to the lower cutoff, so only that set's suffix needs checking.
            probe = np.where(cutoff[left] <= cutoff[right], left, right)
            max_overlap = np.minimum(size[left], size[right])
            candidates = find_qualifying_indices(
                left, right, np.minimum(shared + suffixes.lengths[probe], max_overlap)
            )
            probe, target, shared = (
                probe[candidates],
                (left + right - probe)[candidates],
                shared[candidates],
            )
            for batch in _portions(suffixes.lengths[probe], batch_size):
                pair_indices, members = suffixes.of(probe[batch])
                lookup_keys = target[batch][pair_indices] << 32 | members
                found = (
                    membership_keys.take(
                        np.searchsorted(membership_keys, lookup_keys), mode="clip"
                    )
                    == lookup_keys
                )
                shared[batch] += np.bincount(
                    pair_indices[found], minlength=batch.stop - batch.start
                )
            selected = find_qualifying_indices(probe, target, shared)
            yield probe[selected], target[selected], shared[selected]

    stripes = _materialize_stripes(sets, row_count)
    tiles = _build_stripe_pairs(stripes, stripes).filter(
        F.col("stripe") <= F.col("facing")
    )
    return _map_tiles(tiles, sets, batch_size, "size", select_pairs)


class _RaggedArray:
    """Variable-length lists of numbers stored contiguously in one flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self._starts = np.cumsum(lengths) - lengths

    def of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the lists at `indices` into parallel arrays of (position in `indices`, value)."""
        lengths = self.lengths[indices]
        positions = np.repeat(np.arange(len(indices)), lengths)
        offsets = self._starts[indices] - np.cumsum(lengths) + lengths
        return positions, self.values[np.arange(len(positions)) + offsets[positions]]


class _Tile:
    """The sets of one stripe or a pair of stripes, with dictionary-encoded members in `lists`."""

    def __init__(self, stripes: list[pa.Table], batch_size: int):
        sets = pa.concat_tables(stripes)
        self._own_count = len(stripes[0])
        list_cols = [
            field.name for field in sets.schema if pa.types.is_list(field.type)
        ]
        chunks = [chunk.flatten() for name in list_cols for chunk in sets[name].chunks]
        members = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        lengths = [pc.list_value_length(sets[name]).to_numpy() for name in list_cols]
        member_codes = np.split(
            members.indices.to_numpy(),
            np.cumsum([col_lengths.sum() for col_lengths in lengths]),
        )
        self.lists = dict(zip(list_cols, map(_RaggedArray, member_codes, lengths)))
        self.sets = sets.drop_columns(list_cols).combine_chunks()
        self._member_count = len(members.dictionary)
        self._at_once = batch_size

    def memberships(self) -> np.ndarray:
        """Return sorted keys with the set index in the high 32 bits and the member in the low 32."""
        high_bits = np.arange(len(self.sets)) << 32
        arrays = self.lists.values()
        keys = np.concatenate(
            [high_bits.repeat(array.lengths) | array.values for array in arrays]
        )
        keys.sort()
        return keys

    def shared_counts(self, both_ways: bool) -> Iterator[OverlapCounts]:
        """Yield counts for pairs that share `members`, grouped by left set and ordered by item.

        When a stripe is paired with itself, each pair is yielded in both directions if `both_ways`
        is true, and once otherwise.
        """
        sorted_indices = pc.sort_indices(self.sets["item"]).to_numpy().astype(np.int64)
        is_left = sorted_indices < self._own_count
        if not is_left.all():
            yield from self._between(sorted_indices[is_left], sorted_indices[~is_left])
            return
        for left, right, shared in self._between(sorted_indices, sorted_indices):
            mask = left != right if both_ways else left < right
            yield left[mask], right[mask], shared[mask]

    def _between(self, left: np.ndarray, right: np.ndarray) -> Iterator[OverlapCounts]:
        members = self.lists["members"]
        inverted_index = self._holders(right)
        for batch in _portions(members.lengths[left], self._at_once):
            sets = left[batch]
            left_positions, member_codes = members.of(sets)
            match_counts = np.bincount(
                left_positions, inverted_index.lengths[member_codes]
            ).astype(np.int64)
            for sub_batch in _portions(match_counts, self._at_once):
                left_positions, member_codes = members.of(sets[sub_batch])
                member_positions, right_positions = inverted_index.of(member_codes)
                pair_keys, shared = np.unique(
                    left_positions[member_positions] << 32 | right_positions,
                    return_counts=True,
                )
                yield sets[sub_batch][pair_keys >> 32], right[
                    pair_keys & 0xFFFFFFFF
                ], shared

    def _holders(self, sets: np.ndarray) -> _RaggedArray:
        """Build an inverted index from each member to the positions in `sets` that contain it."""
        positions, members = self.lists["members"].of(sets)
        positions |= members.astype(np.int64) << 32
        positions.sort()
        return _RaggedArray(
            positions.astype(np.int32),
            np.bincount(members, minlength=self._member_count),
        )


def _min_stripe_count(sets: DataFrame) -> int:
    """Return a stripe count large enough to give every core a tile."""
    return isqrt(2 * sets.sparkSession.sparkContext.defaultParallelism) + 1


def _materialize_stripes(sets: DataFrame, row_count: int) -> DataFrame:
    """Materialize one row per `stripe`, with its `sets` serialized as a compressed Arrow stream."""
    num_stripes = max(_min_stripe_count(sets), ceil(row_count / STRIPE_ROWS))

    def serialize_stripe(stripe: pa.Table) -> pa.Table:
        payload = stripe.drop_columns("stripe").combine_chunks()
        stream = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(stream, payload.schema, options=options) as writer:
            writer.write_table(payload)
        return pa.table(
            {"stripe": stripe["stripe"][:1], "sets": [stream.getvalue().to_pybytes()]}
        )

    return materialize(
        sets.withColumn(
            "stripe", F.pmod(F.xxhash64("item"), F.lit(num_stripes)).cast("int")
        )
        .repartitionById(num_stripes, "stripe")
        .groupBy("stripe")
        .applyInArrow(serialize_stripe, "stripe int, sets binary")
    )


def _build_stripe_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join the stripes. Tasks read the stripe files directly, with no shuffle or broadcast."""
    return right.toDF("facing", "facing_sets").crossJoin(
        left.hint("shuffle_replicate_nl")
    )


def _map_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    batch_size: int,
    stat_col: str,
    select_pairs: Callable[[_Tile], Iterable[OverlapCounts]],
) -> DataFrame:
    """Apply `select_pairs` to each tile and return (item, other, shared) with both items' `stat_col`."""
    output_cols = ["item", "other", stat_col, f"other_{stat_col}", "shared"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            payloads = {row["stripe"]: row["sets"], row["facing"]: row["facing_sets"]}
            tile = _Tile(
                [
                    pa.ipc.open_stream(payload).read_all()
                    for payload in payloads.values()
                ],
                batch_size,
            )
            columns = [tile.sets[name] for name in ("item", stat_col)]
            for left, right, shared in select_pairs(tile):
                pair_columns = [
                    column.take(side) for column in columns for side in (left, right)
                ]
                yield from filter(
                    len, pa.table([*pair_columns, shared], output_cols).to_batches()
                )

    output_schema = (
        sets.select("item", "item", stat_col, stat_col, F.lit(0).cast("long"))
        .toDF(*output_cols)
        .schema
    )
    return tiles.mapInArrow(process_batches, output_schema.toNullable())


def _select_top_n_per_group(
    group_ids: np.ndarray, scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each group's top `n` scores and, per element, its group's n-th best score.

    Ties are broken by input order. The n-th best score is 0 for groups smaller than `n`.
    """
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    lengths = np.diff(starts, append=len(group_ids))
    sorted_keys = np.sort(np.repeat(starts << 32, lengths) | scores)
    nth_scores = sorted_keys.take(starts + lengths - n, mode="clip") & 0xFFFFFFFF
    thresholds = np.repeat(np.where(lengths >= n, nth_scores, 0), lengths)
    is_above = scores > thresholds
    is_tied = scores == thresholds
    tie_rank = np.cumsum(is_tied)
    max_tie_rank = (
        tie_rank[starts]
        - is_tied[starts]
        + n
        - np.add.reduceat(is_above, starts, dtype=np.int64)
    )
    return (
        is_above | is_tied & (tie_rank <= np.repeat(max_tie_rank, lengths)),
        thresholds,
    )


def _portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `sizes` into contiguous slices whose sum exceeds `limit` by at most the last element."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )
