"""User segmentation by engagement behaviour."""

from itertools import permutations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import ACTIONS, REACTIONS, is_action
from clickloom.scratch import materialize

RATE_COLUMNS = [f"{reaction}_rate" for reaction in REACTIONS]


def segment_users(detail: DataFrame, num_runs: int = 2) -> DataFrame:
    """Compute each user's like, comment and share rates and assign one of four k-means segments.

    Segments are numbered by characteristic action: 0 watching, 1 liking, 2 commenting, 3 sharing.
    K-means can converge to a poor local optimum, so the best of `num_runs` seeded fits is kept.
    """
    rates = [
        F.avg(is_action(action).cast("int")).alias(name)
        for action, name in zip(REACTIONS, RATE_COLUMNS)
    ]
    users = materialize(detail.groupBy("user_id").agg(*rates))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    features_df = users.withColumn("features", array_to_vector(F.array(*RATE_COLUMNS)))
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=len(ACTIONS), maxIter=50, solver="row")
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segment_ids = F.lit(
        _match_centroids_to_actions(np.array(best_model.clusterCenters()))
    )
    segment = F.get(segment_ids, F.col("prediction")).alias("segment")
    return best_model.transform(features_df).select(*users.columns, segment)


def _match_centroids_to_actions(centroids: np.ndarray) -> list[int]:
    """Assign a distinct action to each centroid, maximizing the sum of the assigned rates."""
    action_rates = np.column_stack([1 - centroids.sum(axis=1), centroids])
    clusters = range(len(action_rates))
    assignments = map(list, permutations(range(len(ACTIONS)), len(action_rates)))
    return max(assignments, key=lambda actions: action_rates[clusters, actions].sum())
