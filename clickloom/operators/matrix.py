"""A block-partitioned sparse matrix cached on the executors for repeated matrix-vector products.

Sources and targets are each hash-partitioned into stripes, and each pair of stripes forms a tile.
Multiplication needs no broadcast and never shuffles matrix entries. It shuffles at most one row per
node and stripe, compared with up to one row per node and task for arbitrarily partitioned entries.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil, isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import cached

# Nodes per stripe. Each task holds the values of one source stripe and sums of one target stripe.
STRIPE_NODES = 1 << 19


class TiledMatrix(NamedTuple):
    """A matrix's (node, target, weight, stripe) `entries` and its multiplication function.

    `times` takes one row of values per `node`. For each target of those nodes it returns a row
    with the same columns, holding the weighted sums of its sources' values.

    If the input lists the `stripes` of each node's entries, rows are replicated only to those
    stripes, so shuffled rows never outnumber entries. Two optional arguments take SQL expressions
    that are evaluated within the tile to avoid shuffling their results: the `values` to sum,
    computed from the row's columns, and the `weight`, computed from the entry and the row's
    non-value columns.
    """

    entries: DataFrame
    times: Callable[..., DataFrame]


@contextmanager
def tiled_matrix(entries: DataFrame, node_count: int) -> Iterator[TiledMatrix]:
    """Cache `entries` partitioned by tile for the duration of the context. Null is a valid node."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_target_stripes = max(isqrt(parallelism), ceil(node_count / STRIPE_NODES))
    num_source_stripes = max(parallelism // num_target_stripes, num_target_stripes)

    def hash_to_stripe(column: str, num_stripes: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_stripes)).cast("int")

    def partition_by_tile(df: DataFrame, target_stripe: Column) -> DataFrame:
        tile_id = F.col("tile") * num_source_stripes + hash_to_stripe(
            "node", num_source_stripes
        )
        tiled_df = (
            df.withColumn("tile", target_stripe)
            .withColumn("tile", tile_id)
            .drop("stripes")
        )
        return tiled_df.repartitionById(num_target_stripes * num_source_stripes, "tile")

    def multiply(
        df: DataFrame, values: Sequence[str] = (), weight: str = "weight"
    ) -> DataFrame:
        all_stripes = F.sequence(F.lit(0), F.lit(num_target_stripes - 1))
        replicated = partition_by_tile(
            df, F.explode("stripes" if "stripes" in df.columns else all_stripes)
        )
        values = values or replicated.drop("node", "tile").columns
        value_cols = replicated.selectExpr(*values).columns
        replicated = replicated.selectExpr(
            *replicated.drop(*value_cols).columns, *values
        )
        sums = (F.sum(F.col("weight") * F.col(name)).alias(name) for name in value_cols)
        sources = replicated.withColumnsRenamed(
            {"tile": "offered_to", "node": "source"}
        )
        conditions = [
            F.col("tile") == F.col("offered_to"),
            F.col("node").eqNullSafe(F.col("source")),
        ]
        joined = tiles.join(sources.hint("shuffle_hash"), conditions).withColumn(
            "weight", F.expr(weight)
        )
        return joined.groupBy(F.col("target").alias("node")).agg(*sums)

    with cached(
        partition_by_tile(entries, hash_to_stripe("target", num_target_stripes))
    ) as tiles:
        # The planner only knows a cached DataFrame's partitioning once it has been materialized.
        tiles.count()
        striped_entries = tiles.drop("tile").withColumn(
            "stripe", hash_to_stripe("target", num_target_stripes)
        )
        yield TiledMatrix(striped_entries, multiply)
