"""Personalized recommendations of unseen videos, based on clusters of similar users.

This is a mixture model: each cluster (the `taste` column) has its own distribution over videos.
It trains on every observed user-video pair, at a cost linear in the number of pairs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import with_parsed_date
from clickloom.operators.joins import lookup_join
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.operators.repeating import repeat_rows
from clickloom.operators.running import with_running_aggregates
from clickloom.scratch import IterationCheckpoint, materialize

NUM_CLUSTERS = 16
NUM_ITERATIONS = 5
# Half-life of a user's interest in a video, measured from their last interaction with it.
HALF_LIFE_DAYS = 7
# Weight of recent global popularity in a score; the remainder comes from the user's cluster.
POPULARITY_WEIGHT = 0.5
# Strength of the global prior used while clustering, as a fraction of the average cluster size.
SMOOTHING = 0.5
# Sums use fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 2**20


def recommend(
    detail: DataFrame,
    trained_until: date,
    length: int = 10,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return the top-scoring unseen videos for each user observed up to `trained_until`.

    A score estimates the probability that a user in the cluster picks the video next. The catalogue
    is ranked once per cluster. A user who has seen n videos only needs the top n + `length`
    candidates, which avoids a cross join of users and videos.
    """
    train_df = with_parsed_date(detail).filter(
        F.col("video_id").isNotNull() & (F.col("day") <= trained_until)
    )
    days_ago = F.datediff(F.lit(trained_until), F.max("day"))
    interest = F.greatest(
        _to_fixed_point(F.pow(0.5, days_ago / HALF_LIFE_DAYS)), F.lit(1)
    )
    interactions = train_df.groupBy("user_id", "video_id").agg(
        interest.alias("interest")
    )
    clustered = _cluster_users(interactions, num_clusters)

    candidate_counts = clustered.groupBy("user_id", "taste").agg(
        (F.count("*") + length).alias("places")
    )
    candidate_ranks = repeat_rows(candidate_counts, "places").withColumnRenamed(
        "copy", "place"
    )
    candidates = lookup_join(
        candidate_ranks,
        _rank_videos_per_cluster(clustered, num_clusters),
        ["taste", "place"],
    )
    unseen = candidates.join(clustered, ["user_id", "video_id"], "left_anti")
    recommendations = top_n(unseen, ["user_id"], [F.asc("place")], length)
    return recommendations.select("user_id", "rank", "video_id", "score")


def _cluster_users(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Initialize clusters by hash, then iteratively reassign users to their most likely cluster."""
    checkpoint = IterationCheckpoint(
        interactions.withColumn(
            "taste", F.pmod(F.xxhash64("user_id"), F.lit(num_clusters))
        )
    )
    for _ in range(NUM_ITERATIONS):
        assignments = _assign_best_clusters(checkpoint.rows, num_clusters)
        reassigned = lookup_join(
            checkpoint.rows.drop("taste"), assignments, ["user_id"]
        )
        prev_checkpoint = checkpoint
        checkpoint = IterationCheckpoint(reassigned)
        prev_checkpoint.release()
    return checkpoint.rows


def _assign_best_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return each user's most likely cluster, excluding their own rows so they can switch."""
    (cluster_sizes,) = interactions.agg(_sum_by_cluster(F.lit(1), num_clusters)).first()
    prior = SMOOTHING / num_clusters
    video_stats = interactions.groupBy("video_id").agg(
        _sum_by_cluster(F.lit(1), num_clusters).alias("users"),
        (prior * F.count("*")).alias("prior"),
    )

    def log_likelihood(cluster: int) -> Column:
        is_member = (F.col("taste") == cluster).cast("int")
        log_count_sum = F.sum(
            _to_fixed_point(F.log(F.col("users")[cluster] - is_member + F.col("prior")))
        )
        cluster_total = (
            cluster_sizes[cluster] - F.sum(is_member) + prior * sum(cluster_sizes)
        )
        return log_count_sum / _FIXED_POINT_SCALE - F.count("*") * F.log(cluster_total)

    likelihoods = F.array(*map(log_likelihood, range(num_clusters))).alias(
        "likelihoods"
    )
    users = (
        lookup_join(interactions, video_stats, ["video_id"])
        .groupBy("user_id")
        .agg(likelihoods)
    )
    best_cluster = F.array_position("likelihoods", F.array_max("likelihoods")) - 1
    return users.select("user_id", best_cluster.alias("taste"))


def _rank_videos_per_cluster(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Compute the `score` and rank (`place`) of every video in every cluster."""
    interests = _sum_by_cluster(F.col("interest"), num_clusters)
    (cluster_totals,) = interactions.agg(interests).first()
    video_stats = interactions.groupBy("video_id").agg(
        interests.alias("interests"),
        (F.sum("interest") / max(sum(cluster_totals), 1)).alias("popularity"),
    )
    by_cluster = materialize(video_stats).select(
        "*", F.posexplode("interests").alias("taste", "interest")
    )
    cluster_share = F.zeroifnull(
        F.try_divide("interest", F.lit(cluster_totals)[F.col("taste")])
    )
    score = (1 - POPULARITY_WEIGHT) * cluster_share + POPULARITY_WEIGHT * F.col(
        "popularity"
    )
    scored = by_cluster.select("taste", "video_id", score.alias("score"))
    return with_running_aggregates(
        scored, desc_with_tiebreak("score"), ["taste"], totals={"place": F.lit(1)}
    )


def _sum_by_cluster(value: Column, num_clusters: int) -> Column:
    """Aggregate `value` into an array with one sum per cluster."""
    masked_values = (
        F.when(F.col("taste") == cluster, value) for cluster in range(num_clusters)
    )
    return F.array(*(F.zeroifnull(F.sum(masked)) for masked in masked_values))


def _to_fixed_point(value: Column) -> Column:
    return F.floor(value * _FIXED_POINT_SCALE)
