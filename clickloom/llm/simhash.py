"""SimHash near-duplicate detection, using an exact tiled comparison of fingerprints.

Flipping a bit changes the popcount by one, so two tiles whose popcounts differ by more than the
Hamming radius have no edges between them and are never joined. A single popcount over all 64 bits
would still leave a third of all pairs. For larger corpora, the fingerprint is therefore split into
parts and the per-part differences are summed. The number of parts is chosen so that fingerprints
with the same popcounts fit in about one tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.rows import unique_column_name, hint_shuffle_hash
from clickloom.llm.texts import Texts, Words, text_or_empty
from clickloom.llm.tiles import find_spanning_edges, with_components, with_tiles
from clickloom.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 1024
# More parts prune more pairs but join each tile with more neighbours; this caps the fan-out.
_MAX_NEIGHBOUR_CELLS = 2048
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `radius`.

    Returns one row per input row, including duplicates, with only the id, the `fingerprint` as 16
    hex digits and `component_id`, the cluster's minimum id. Texts are never truncated. Null texts
    and texts with no words have fingerprint zero and are clustered like any other. The minimum
    ignores nulls, so `component_id` is null only if every id in the cluster is null.
    """
    clustered = _cluster_documents(docs, shingle_words, radius, id_column, text_column)
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0"))
    return clustered.select(
        F.col("id").alias(id_column),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each cluster found by `find_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by row content.
    """
    clustered = _cluster_documents(docs, shingle_words, radius, id_column, text_column)
    min_id_rows = clustered.filter(F.col("id").eqNullSafe(F.col("component_id")))
    key = unique_column_name(docs, "document_key")
    rank_column = unique_column_name(docs, "copy")
    representatives = min_id_rows.groupBy("group").agg(F.min("identity").alias(key))

    tiebreakers = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.drop(text_column).columns
    ]
    dedup_window = Window.partitionBy(key).orderBy(F.to_json(F.struct(*tiebreakers)))
    keyed = docs.withColumn(key, _dedup_key(id_column, text_column))
    deduplicated = keyed.withColumn(
        rank_column, F.row_number().over(dedup_window)
    ).filter(F.col(rank_column) == 1)
    return deduplicated.join(
        hint_shuffle_hash(representatives.select(key)), key, "semi"
    ).drop(key, rank_column)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add the SimHash `fingerprint`, a long with the bits set in over half of the shingle hashes.

    A shingle is `shingle_words` consecutive words (or all words of a shorter text), joined by a
    space and ASCII-lowercased. Shingles are hashed with XXH64, and every occurrence counts.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    batch_fn = partial(_compute_fingerprints, shingle_words)
    return workers.add_columns(
        docs, "fingerprint long", batch_fn, [text_or_empty(text_column)]
    )


def find_fingerprint_edges(
    nodes: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (node, neighbour) edges connecting distinct `node` fingerprints within `radius`."""
    num_parts = _choose_part_count(nodes.count(), radius, tile_size)
    popcounts = [
        F.bit_count(F.col("node").bitwiseAND(mask)) for mask in _part_masks(num_parts)
    ]
    tiled_nodes = with_tiles(nodes.withColumn("cell", F.array(*popcounts)), tile_size)
    by_tile = tiled_nodes.groupBy(F.struct("cell", "tile").alias("name"))
    tiles = materialize(by_tile.agg(F.collect_list("node").alias("nodes")))

    forward_deltas = [
        delta
        for delta in _popcount_deltas(num_parts, radius)
        if delta >= [0] * num_parts
    ]
    tile_deltas = tiles.select("name", F.explode(F.lit(forward_deltas)).alias("step"))
    neighbour_cell = F.zip_with(
        "name.cell", "step", lambda popcount, delta: popcount + delta
    )
    tile_pairs = (
        tile_deltas.select("name", neighbour_cell.alias("cell"))
        .join(tiles.select("name.cell", F.col("name").alias("other")), "cell")
        .filter(F.col("name") <= F.col("other"))
    )
    pairs_with_nodes = tile_pairs.join(tiles, "name").join(
        tiles.toDF("other", "other_nodes"), "other"
    )
    batch_fn = partial(_compare_tiles, radius)
    edge_schema = "node long, neighbour long"
    return workers.map_batches(
        pairs_with_nodes.select("nodes", "other_nodes"), edge_schema, batch_fn
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    if radius < 0:
        raise ValueError(f"the radius must not be negative: {radius}")
    texts = docs.select(id_column, _dedup_key(id_column, text_column), text_column)
    fingerprints = with_fingerprint(texts.toDF("id", "identity", "text"), shingle_words)
    members = materialize(
        fingerprints.select("id", "identity", F.col("fingerprint").alias("node"))
    )
    nodes = materialize(members.select("node").distinct())
    return with_components(members, find_fingerprint_edges(nodes, radius))


def _dedup_key(id_column: str, text_column: str) -> Column:
    """Build a single-column key so that deduplication and the semi join share one shuffle."""
    return F.concat_ws(":", id_column, F.xxhash64(F.col(text_column).cast("string")))


def _compute_fingerprints(shingle_words: int, text: pa.Array) -> workers.Columns:
    words = Words(Texts(text))
    word_bytes, word_offsets = words.spaced()
    content = word_bytes.tobytes().lower()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_lengths, words.counts - shingle_lengths + 1, 0)
    first_words = arrays.concat_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (digest(content[start:end], SEED) for start, end in spans), "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(text)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(text)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _compare_tiles(
    radius: int, tiles: pa.Array, others: pa.Array
) -> Iterator[workers.Columns]:
    edges = []
    for left_tile, right_tile in zip(tiles, others):
        left = left_tile.values.to_numpy()
        right = right_tile.values.to_numpy()
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        edges.append(
            find_spanning_edges(left, right, (distances <= radius) & (distances > 0))
        )
    yield np.concatenate(edges).T


def _choose_part_count(num_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the fewest parts for which a random fingerprint's cell is expected to fit a tile."""
    for num_parts in range(1, FINGERPRINT_BITS):
        widths = [end - start for start, end in _part_ranges(num_parts)]
        expected_cell_size = num_fingerprints * prod(
            comb(2 * width, width) / 4**width for width in widths
        )
        next_fanout = sum(
            2**k * comb(num_parts + 1, k) * comb(radius, k) for k in range(radius + 1)
        )
        if expected_cell_size <= tile_size or next_fanout > _MAX_NEIGHBOUR_CELLS:
            return num_parts
    return FINGERPRINT_BITS


def _part_ranges(num_parts: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        FINGERPRINT_BITS * part // num_parts for part in range(num_parts + 1)
    )


def _part_masks(num_parts: int) -> list[int]:
    masks = [(1 << end) - (1 << start) for start, end in _part_ranges(num_parts)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _popcount_deltas(num_parts: int, radius: int) -> list[list[int]]:
    """Return all per-part popcount deltas that flipping up to `radius` bits can produce."""
    if not num_parts:
        return [[]]
    deltas = range(-radius, radius + 1)
    return [
        [first, *rest]
        for first in deltas
        for rest in _popcount_deltas(num_parts - 1, radius - abs(first))
    ]
