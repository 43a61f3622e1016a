"""Video embeddings learned from users' click sequences."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.analytics.journeys import compute_cooccurrence_weights
from clickloom.functions.actions import is_video_click
from clickloom.functions.vectors import dot
from clickloom.operators.matrix import TiledMatrix, tiled_matrix
from clickloom.operators.moments import product_sums
from clickloom.scratch import IterationCheckpoint, materialize

# Weight of a video's own vector in each iteration. Without it, two videos that only co-occur with
# each other would swap vectors instead of converging.
SELF_WEIGHT = 0.3


def embed_videos(detail: DataFrame, dimensions: int = 48, passes: int = 4) -> DataFrame:
    """Compute a unit-length `embedding` per clicked video. Related videos have a high dot product.

    The vectors span the leading subspace of the degree-normalized click co-occurrence matrix,
    found by randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Unlike MLlib's
    Word2Vec, this never holds all embeddings in one process. `companion_count` is the number of
    co-occurring videos an embedding was learned from; if it is 0, the embedding is random.
    """
    clicked = detail.filter(is_video_click()).select(F.col("video_id").alias("node"))
    videos = materialize(clicked.distinct())
    self_loops = videos.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("weight")
    )
    edges = self_loops.union(compute_cooccurrence_weights(detail))
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    random_init = [
        f"xxhash64(node, '{name}') / pow(2, 63) AS {name}" for name in dim_cols
    ]
    with tiled_matrix(edges, videos.count()) as matrix:
        scales = materialize(
            matrix.entries.groupBy("node").agg(
                (F.count("*") - 1).alias("companion_count"),
                F.expr("ifnull(try_divide(1, sqrt(sum(weight))), 1)").alias("scale"),
                F.collect_set("stripe").alias("stripes"),
            )
        )
        vectors, value_exprs, prev_checkpoint = scales, random_init, None
        for _ in range(passes):
            checkpoint = IterationCheckpoint(
                _propagate_embeddings(vectors, value_exprs, matrix, scales)
            )
            if prev_checkpoint:
                prev_checkpoint.release()
            vectors, value_exprs, prev_checkpoint = (
                checkpoint.rows,
                dim_cols,
                checkpoint,
            )
    vectors = vectors.selectExpr("node AS video_id", "companion_count", *value_exprs)
    whitened = _matrix_vector_product(
        _compute_whitening_matrix(product_sums(vectors, dim_cols)), F.col("embedding")
    )
    return (
        vectors.select(
            "video_id", "companion_count", F.array(*dim_cols).alias("embedding")
        )
        .withColumn("embedding", whitened)
        .withColumn("length", F.sqrt(dot(F.col("embedding"), F.col("embedding"))))
        .withColumn(
            "embedding", F.transform("embedding", lambda x: x / F.col("length"))
        )
        .drop("length")
    )


def _propagate_embeddings(
    vectors: DataFrame, value_exprs: list[str], matrix: TiledMatrix, scales: DataFrame
) -> DataFrame:
    """Run one iteration: replace each vector with a weighted sum of itself and its neighbours.

    Edge weights are divided by the square roots of both videos' weighted degrees. Applying that
    `scale` to the vectors before and after the product avoids two joins on the much larger edge
    table. Self-loops supply each video's own vector, avoiding another shuffle of the old vectors.
    """
    weight_expr = f"if(node = target, {SELF_WEIGHT}D / scale, weight * scale)"
    sums = matrix.times(vectors, value_exprs, weight_expr)
    scaled_exprs = (f"scale * {name} AS {name}" for name in sums.drop("node").columns)
    return sums.join(scales.hint("shuffle_hash"), "node").selectExpr(
        *scales.columns, *scaled_exprs
    )


def _compute_whitening_matrix(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalizes the dimensions, dropping near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return (eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])) @ eigenvectors[
        :, nonzero
    ].T


def _matrix_vector_product(matrix: np.ndarray, vector: Column) -> Column:
    matrix_rows = F.from_json(
        F.lit(json.dumps(matrix.tolist())), "array<array<double>>"
    )
    return F.transform(matrix_rows, lambda row: dot(row, vector))
