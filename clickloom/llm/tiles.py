"""Helpers for tiled pairwise comparison and for grouping its edges into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.operators.joins import lookup_join
from clickloom.scratch import materialize


def with_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each `cell`'s distinct `node`s, adding the count `tiles` and index `tile`.

    A tile holds at most roughly `tile_size` nodes, however skewed the cell sizes are.
    """
    tile_counts = nodes.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    oversized_cells = materialize(tile_counts.filter(F.col("tiles") > 1))
    joined = nodes.join(oversized_cells, "cell", "left").fillna({"tiles": 1})
    return joined.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return edges from each node to its component's minimum, given two tiles' adjacency matrix."""
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    if not row_mask.any():
        return np.empty((0, 2), np.int64)
    adjacency = adjacency[np.ix_(row_mask, column_mask)]
    left = left[row_mask]
    right = right[column_mask]
    left_labels = np.arange(len(left), dtype=np.int32)
    sentinel = len(left)
    while True:
        right_labels = np.where(adjacency, left_labels[:, None], sentinel).min(axis=0)
        new_labels = np.where(adjacency, right_labels, sentinel).min(axis=1)
        if np.array_equal(new_labels, left_labels):
            break
        np.minimum.at(new_labels, left_labels, new_labels.copy())
        left_labels = new_labels[new_labels]
    nodes = np.r_[left, right]
    labels = np.r_[left_labels, right_labels]
    min_nodes = left.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return np.c_[nodes, min_nodes[labels]][nodes != min_nodes[labels]]


def with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each (`node`, `id`) row's component as `group`, and its minimum id as `component_id`."""
    labels = connected_components(edges)
    nodes = (
        members.groupBy("node")
        .agg(F.min("id").alias("id"))
        .join(labels, "node", "left")
    )
    nodes = materialize(
        nodes.select("node", "id", F.coalesce("component", "node").alias("group"))
    )
    component_ids = nodes.groupBy("group").agg(F.min("id").alias("component_id"))
    return lookup_join(
        members, lookup_join(nodes.drop("id"), component_ids, ["group"]), ["node"]
    )
