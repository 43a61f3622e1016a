"""Weighted PageRank on DataFrames."""

from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.vectors import weighted_sum
from clickloom.operators.joins import _ROWS_PER_TASK
from clickloom.operators.matrix import TiledMatrix, tiled_matrix
from clickloom.operators.moments import product_sums
from clickloom.scratch import IterationCheckpoint

STEPS_PER_CYCLE = 12


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return (node, score) for distinct `nodes` connected by (node, target, weight) `edges`.

    Dangling nodes distribute their score uniformly. The scores are then the solution of
    y = 1 + M y normalised to sum to 1, where M is the transition matrix scaled by `damping`. The
    solver tracks an estimate and its residual. Once no residual exceeds `tolerance`, the relative
    error of every entry of y is at most `tolerance`.

    Power iteration needs over 150 passes over the edges to converge. Here each cycle runs a few
    passes and takes the linear combination that minimises the residual, as in restarted GMRES
    (Saad and Schultz, 1986), which needs about a quarter as many passes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    damped_weight = (damping * F.col("weight") / F.col("total")).alias("weight")
    transitions = _ROWS_PER_TASK(edges, ["node"], "weight").select(
        "node", "target", damped_weight
    )
    checkpoint = IterationCheckpoint(
        nodes.withColumns({"estimate": F.lit(0.0), "residual_0": F.lit(1.0)})
    )
    state, max_residual = checkpoint.rows, inf
    with tiled_matrix(transitions, state.count()) as matrix:
        while max_residual > tolerance:
            previous_checkpoint, checkpoint = checkpoint, _propagate(state, matrix)
            previous_checkpoint.release()
            state, max_residual = _minimise_residual(checkpoint.rows)
    (total,) = state.agg(F.sum("estimate")).first()
    return state.select("node", (F.col("estimate") / F.lit(total)).alias("score"))


def _propagate(state: DataFrame, matrix: TiledMatrix) -> IterationCheckpoint:
    """Add the columns residual_k = M^k residual_0, propagating only the latest one at each step."""
    checkpoints = []
    residual_df = state.select("node", "residual_0")
    for step in range(1, STEPS_PER_CYCLE + 1):
        checkpoints.append(
            IterationCheckpoint(
                matrix.times(residual_df).toDF("node", f"residual_{step}")
            )
        )
        residual_df = checkpoints[-1].rows
        state = state.unionByName(residual_df, allowMissingColumns=True)
    agg_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in state.columns[1:])
    merged_checkpoint = IterationCheckpoint(state.groupBy("node").agg(*agg_exprs))
    for checkpoint in checkpoints:
        checkpoint.release()
    return merged_checkpoint


def _minimise_residual(residuals_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the next solver state and its maximum absolute residual.

    Adding c * residual_k to the estimate reduces the residual by c * (residual_k - residual_k+1).
    The weights are fitted by least squares. Unit weights are equivalent to power iteration, which
    always reduces the residual's L1 norm, and are used whenever they outperform the fit.
    """
    residuals = [F.col(f"residual_{step}") for step in range(STEPS_PER_CYCLE + 1)]
    deltas = [before - after for before, after in zip(residuals, residuals[1:])]
    gram_matrix = product_sums(residuals_df, [*deltas, residuals[0]])
    scale = np.sqrt(np.diag(gram_matrix)[:-1]).clip(min=1e-150)
    normal_matrix = gram_matrix[:-1, :-1] / np.outer(scale, scale)
    fitted_weights = (
        np.linalg.lstsq(normal_matrix, gram_matrix[:-1, -1] / scale, rcond=1e-15)[0]
        / scale
    )

    def compute_residual(weights: np.ndarray) -> Column:
        return residuals[0] - weighted_sum(deltas, weights)

    candidate_weights = [fitted_weights, np.ones(STEPS_PER_CYCLE)]
    errors = [F.abs(compute_residual(weights)) for weights in candidate_weights]
    norms = residuals_df.agg(
        *(F.array(F.sum(error), F.max(error)) for error in errors)
    ).first()
    best_idx = min(range(len(candidate_weights)), key=lambda idx: norms[idx][0] or 0.0)
    estimate = F.col("estimate") + weighted_sum(
        residuals[:-1], candidate_weights[best_idx]
    )
    state = residuals_df.select(
        "node",
        estimate.alias("estimate"),
        compute_residual(candidate_weights[best_idx]).alias("residual_0"),
    )
    return state, norms[best_idx][1] or 0.0
