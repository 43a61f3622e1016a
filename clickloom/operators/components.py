"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup_join
from clickloom.scratch import IterationCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of undirected (node, neighbour) edges with its `component` representative.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours, then drops self-loops. The graph shrinks by a constant factor regardless of shape,
    so a long chain takes O(log n) iterations. Alternate iterations order by node ID instead, which
    collapses a star centred on its smallest node in one step. Edges are only processed by
    aggregations and lookup joins, so high-degree nodes do not cause skewed tasks.
    """
    graph = IterationCheckpoint(_normalise_edges(edges))
    leader_history = []
    for seed in count():
        if graph.rows.isEmpty():
            break
        leaders = materialize(_pick_leaders(graph.rows, seed))
        leader_history.append(leaders)
        contracted = _relabel(
            _relabel(graph.rows, "node", leaders), "neighbour", leaders
        )
        prev_graph = graph
        graph = IterationCheckpoint(_normalise_edges(contracted))
        prev_graph.release()

    labels = graph.rows.select("node", F.col("neighbour").alias("leader"))
    for leaders in reversed(leader_history):
        labels = _relabel(leaders, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    return (
        non_loops.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str):
        priority = F.xxhash64(F.lit(seed), endpoint) if seed % 2 else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(sort_key("node"), sort_key("neighbour")).alias("winner")
    candidates = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("winner")["id"].alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup_join(
        df, leaders.select("node", "leader").toDF(column, "_new"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
