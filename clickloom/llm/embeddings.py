"""Near-duplicate embedding detection, with binary codes as a prefilter for exact cosine similarity.

Identical vectors are deduplicated by a 128-bit digest. Random-hyperplane locality-sensitive hashing
(LSH) then assigns each vector to a cell (bucket) in several independent tables, and only vectors
that share a cell are compared. Cosine similarity is estimated from the binary codes, and pairs
whose confidence bound reaches the threshold are verified in double precision. Tasks return link
counts and a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.binary_codes import Codes, rotate, l2_normalise
from clickloom.llm.tiles import find_spanning_edges, with_components, with_tiles
from clickloom.operators.joins import lookup_join
from clickloom.scratch import IterationCheckpoint, materialize

_MATCH_SCHEMA = "node long, links long, neighbour long"
_TABLE_SHIFT = 32
_DIMENSION_SHIFT = 44
_MAX_TABLES = 1 << _DIMENSION_SHIFT - _TABLE_SHIFT
# Each LSH table shuffles all vectors, so search a few at a time to bound disk usage.
_TABLES_PER_BATCH = 2
# Number of similarity estimates a task holds in memory at a time.
_ESTIMATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Recall and partitioning settings for the similarity search.

    `miss_rate` is the probability that a pair exactly at the threshold shares no cell; more similar
    pairs are missed less often. `sigmas` is the error margin of an estimate, in standard
    deviations. Cells hold half a tile on average, and oversized cells are split into tiles of
    `tile_size` vectors.
    """

    miss_rate: float = 1e-4
    sigmas: float = 5.0
    tile_size: int = 4096
    seed: int = 0


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity is at least `threshold`, with no false positives.

    Returns one row per input row, with only the id, `n_links` (links to other rows), `component_id`
    (the minimum id in its connected component) and `kept` (whether that is the row's own id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. `component_id` is
    null only if every id in the component is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    digest = F.struct(*(F.xxhash64(F.lit(salt), "vector") for salt in range(2)))
    valid_vectors = vectors.filter(_is_finite_nonzero("vector")).withColumn(
        "digest", digest
    )
    deduplicated = valid_vectors.groupBy("digest").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")
    )
    nodes = IterationCheckpoint(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    with_node_ids = lookup_join(valid_vectors, nodes.rows, ["digest"])
    members = materialize(with_node_ids.select("id", "node", "copies"))
    search = _Search.planned(nodes.rows.count(), threshold, settings)
    encoded = materialize(search.with_codes(nodes.rows))
    nodes.release()

    matches = search.run(encoded)
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = with_components(members, matches.select("node", "neighbour").dropna())
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    linked = lookup_join(clustered, degrees, ["node"], "left").select(
        "id", n_links, "component_id"
    )
    invalid = vectors.filter(~_is_finite_nonzero("vector")).select(
        "id", F.lit(0), F.col("id").alias("own")
    )
    labelled = linked.union(invalid).toDF(id_column, "n_links", "component_id")
    return labelled.withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def _is_finite_nonzero(column: str) -> Column:
    is_finite = F.forall(column, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


@dataclass(frozen=True)
class _Search:
    threshold: float
    settings: SearchSettings
    tables: int
    planes: int

    @classmethod
    def planned(
        cls, n_vectors: int, threshold: float, settings: SearchSettings
    ) -> "_Search":
        """Choose enough hyperplanes to keep cells small and enough tables to meet the miss rate."""
        n_planes = min(
            ceil(log2(max(1, 2 * n_vectors / settings.tile_size))), _TABLE_SHIFT
        )
        while True:
            miss_prob = 1 - (1 - acos(threshold) / pi) ** n_planes
            if miss_prob**_MAX_TABLES <= settings.miss_rate:
                n_tables = (
                    ceil(log(settings.miss_rate) / log(miss_prob)) if miss_prob else 1
                )
                return cls(threshold, settings, n_tables, n_planes)
            n_planes -= 1

    def with_codes(self, nodes: DataFrame) -> DataFrame:
        """Add each vector's binary `code`, correction `factor` and LSH `cells`."""
        vectors = nodes.select("vector", "node", "copies")
        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
        schema = f"{input_schema}, code binary, factor float, cells array<long>"
        return workers.map_batches(vectors, schema, self._encode)

    def run(self, encoded: DataFrame) -> DataFrame:
        """Return rows holding either a node's partial `links` count or a connected `neighbour`."""
        bucketed = encoded.withColumn("cell", F.explode("cells")).drop("cells")
        tiled = with_tiles(bucketed, self.settings.tile_size)
        replicated = tiled.withColumn(
            "faces", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        pair_keys = {
            "low": F.least("tile", "faces"),
            "high": F.greatest("tile", "faces"),
        }
        tile_pairs = replicated.withColumns(pair_keys).drop("tiles", "faces")
        table_idx = F.shiftright("cell", _TABLE_SHIFT) % _MAX_TABLES

        def search_batch(start: int) -> DataFrame:
            batch = tile_pairs.filter(
                table_idx.between(start, start + _TABLES_PER_BATCH - 1)
            )
            return materialize(
                workers.map_groups(
                    batch, ["cell", *pair_keys], _MATCH_SCHEMA, self._compare
                )
            )

        return reduce(
            DataFrame.union, map(search_batch, range(0, self.tables, _TABLES_PER_BATCH))
        )

    def _encode(
        self, vectors: pa.Array, *other_columns: pa.Array
    ) -> Iterator[workers.Columns]:
        dims = arrays.get_lengths(vectors)
        for dim in np.unique(dims):
            columns = [
                column.filter(pa.array(dims == dim))
                for column in (vectors, *other_columns)
            ]
            unit_vectors = _to_unit_vectors(columns[0])
            codes = Codes.of(rotate(unit_vectors, self.settings.seed))
            offsets = np.arange(len(unit_vectors) + 1)
            packed = arrays.to_binary_array(
                codes.bits.ravel(), offsets * codes.bits.shape[1]
            )
            cells = arrays.to_list_array(
                self._cells(unit_vectors).ravel(), offsets * self.tables
            )
            yield *columns, packed, codes.factors, cells

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id per table, packing the dimension, table index and sign bits.

        Rounding to integers makes the dot products exact, so hashing is the same on every machine.
        """
        n_vectors, dimensions = unit_vectors.shape
        normals = _random_hyperplanes(
            dimensions, self.tables * self.planes, self.settings.seed
        )
        signs = (np.rint(unit_vectors * 2**20) @ normals > 0).reshape(
            n_vectors, self.tables, self.planes
        )
        table_bits = np.arange(self.tables) << _TABLE_SHIFT
        return (
            dimensions << _DIMENSION_SHIFT
            | table_bits
            | signs @ (1 << np.arange(self.planes))
        )

    def _compare(self, group: pa.Table) -> Iterator[workers.Columns]:
        """Find links within a tile or between two tiles, skipping those found by earlier tables."""
        nodes, copies, tiles = (
            group[name].to_numpy() for name in ("node", "copies", "tile")
        )
        low = group["low"][0].as_py()
        high = group["high"][0].as_py()
        left = np.flatnonzero(tiles == low)
        right = np.flatnonzero(tiles == high)
        adjacency = np.zeros((len(left), len(right)), bool)
        link_counts = np.zeros(len(nodes), np.int64)
        for left_idx, right_idx, matches in self._close_pairs(
            group, left, right, low == high
        ):
            adjacency[np.ix_(left_idx, right_idx)] = matches
            link_counts[left[left_idx]] += matches @ copies[right[right_idx]]
            link_counts[right[right_idx]] += copies[left[left_idx]] @ matches

        linked_rows = np.flatnonzero(link_counts)
        forest = find_spanning_edges(nodes[left], nodes[right], adjacency)
        yield nodes[linked_rows], link_counts[linked_rows], pa.nulls(len(linked_rows))
        yield forest[:, 0], pa.nulls(len(forest)), forest[:, 1]

    def _close_pairs(
        self, group: pa.Table, left: np.ndarray, right: np.ndarray, same_tile: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices into `left` and `right`, and a mask that marks each new link once."""
        unit_vectors = _to_unit_vectors(group["vector"].combine_chunks())
        bits = arrays.from_binary_array(group["code"].combine_chunks())[0].reshape(
            len(unit_vectors), -1
        )
        factors = group["factor"].to_numpy()
        nodes = group["node"].to_numpy()
        table_idx = (group["cell"][0].as_py() >> _TABLE_SHIFT) % _MAX_TABLES
        earlier_cells = self._cells(unit_vectors).T[:table_idx].copy()
        rotated = rotate(unit_vectors[right], self.settings.seed)

        for batch in arrays.batch_slices(
            np.full(len(left), len(right)), _ESTIMATES_PER_BATCH
        ):
            codes = Codes(bits[left[batch]], factors[left[batch]])
            cutoffs = self.threshold - codes.margins(
                self.threshold, self.settings.sigmas
            )
            candidates = codes.estimates(rotated) >= cutoffs[:, None]
            if same_tile:
                candidates &= nodes[left[batch], None] < nodes[right]
            left_idx, right_idx = (
                np.flatnonzero(candidates.any(axis)) for axis in (1, 0)
            )
            mask = candidates[np.ix_(left_idx, right_idx)]
            left_idx = left_idx + batch.start
            left_rows = left[left_idx]
            right_rows = right[right_idx]
            for cells in earlier_cells:
                mask &= cells[left_rows, None] != cells[right_rows]
            if mask.any():
                yield left_idx, right_idx, mask & (
                    unit_vectors[left_rows] @ unit_vectors[right_rows].T
                    >= self.threshold
                )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return l2_normalise(vectors.flatten().to_numpy().reshape(len(vectors), -1))


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.rint(
        np.random.default_rng([seed, 1]).normal(0, 2**10, (dimensions, count))
    )
