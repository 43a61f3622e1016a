"""Post-click behaviour: engagement funnels, reaction attribution and video transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import REACTIONS, is_action, is_video_click
from clickloom.functions.times import MICROS_PER_SECOND, SESSION_GAP_SECONDS
from clickloom.operators.joins import _ROWS_PER_TASK
from clickloom.operators.pagerank import pagerank
from clickloom.operators.sequences import match_as_of, with_predecessors

_USER_VIDEO_KEYS = ["user_id", "video_id"]


def engagement_funnel(detail: DataFrame) -> DataFrame:
    """Count the users who clicked each video, then liked it, then commented on or shared it.

    The join matches one row per user and video against deduplicated like timestamps, so neither
    hot videos nor duplicate events can skew it.
    """
    events = detail.filter(
        F.col("video_id").isNotNull() & F.col("event_time").isNotNull()
    )

    def event_time_if(condition: Column) -> Column:
        return F.when(condition, F.col("event_time"))

    action_times = events.groupBy(*_USER_VIDEO_KEYS).agg(
        F.min(event_time_if(is_action("click"))).alias("first_click"),
        F.max(event_time_if(is_action("comment"))).alias("last_comment"),
        F.max(event_time_if(is_action("share"))).alias("last_share"),
    )
    likes = (
        events.filter(is_action("like"))
        .select(*_USER_VIDEO_KEYS, "event_time")
        .distinct()
    )
    return (
        action_times.filter(F.col("first_click").isNotNull())
        .join(likes, _USER_VIDEO_KEYS, "left")
        .groupBy(*action_times.columns)
        .agg(
            F.min(event_time_if(F.col("event_time") >= F.col("first_click"))).alias(
                "liked_at"
            )
        )
        .groupBy("video_id")
        .agg(
            F.count("*").alias("clicked_users"),
            F.count("liked_at").alias("liked_users"),
            F.count_if(F.col("last_comment") >= F.col("liked_at")).alias(
                "commented_users"
            ),
            F.count_if(F.col("last_share") >= F.col("liked_at")).alias("shared_users"),
        )
    )


def attribute_reactions(
    detail: DataFrame, within_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Attribute each reaction to the user's last click on that video within `within_seconds`."""
    events = detail.select(*_USER_VIDEO_KEYS, "action", "event_time")
    matched = match_as_of(
        events,
        is_video_click(),
        is_action(*REACTIONS),
        _USER_VIDEO_KEYS,
        "event_time",
        within_seconds,
    ).withColumnRenamed("latest_mark", "click_time")
    delay_micros = F.unix_micros("event_time") - F.unix_micros("click_time")
    return matched.withColumn(
        "seconds_after_click", F.floor(delay_micros / MICROS_PER_SECOND)
    )


def get_video_transitions(detail: DataFrame, depth: int = 1) -> DataFrame:
    """Return (user_id, video_id, next_video_id, distance) for each in-session change of video.

    A `depth` above 1 also includes pairs of clicks up to that many steps apart.
    """
    click_pairs = with_predecessors(
        _get_timestamped_clicks(detail),
        "user_id",
        "event_time",
        "video_id",
        SESSION_GAP_SECONDS,
        depth,
    )
    return click_pairs.filter(F.col("previous") != F.col("video_id")).select(
        "user_id",
        F.col("previous").alias("video_id"),
        F.col("video_id").alias("next_video_id"),
        "distance",
    )


def transitions(detail: DataFrame) -> DataFrame:
    """Return each transition's count, distinct users and share of the source video's total."""
    # Aggregate per user first so the totals reuse that shuffle instead of recomputing transitions.
    counts = (
        get_video_transitions(detail)
        .groupBy("video_id", "next_video_id", "user_id")
        .count()
        .groupBy("video_id", "next_video_id")
        .agg(F.sum("count").alias("move_count"), F.count("*").alias("user_count"))
    )
    share = (F.col("move_count") / F.col("total")).alias("move_share")
    return _ROWS_PER_TASK(counts, ["video_id"], "move_count").select(
        *counts.columns, share
    )


def compute_cooccurrence_weights(detail: DataFrame, depth: int = 3) -> DataFrame:
    """Return symmetric (video_id, companion, weight) rows for videos clicked within `depth` steps.

    Each co-occurrence adds to the weight: 1 for consecutive clicks, halved for each extra step.
    """
    pair_cols = ("video_id", "next_video_id")
    symmetric_pairs = F.stack(F.lit(2), "lesser", "greater", "greater", "lesser")
    return (
        get_video_transitions(detail, depth)
        .groupBy(
            F.least(*pair_cols).alias("lesser"), F.greatest(*pair_cols).alias("greater")
        )
        .agg(F.sum(F.pow(0.5, F.col("distance") - 1)).alias("weight"))
        .select(symmetric_pairs.alias("video_id", "companion"), "weight")
    )


def path_rank(detail: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each clicked video in the transition graph."""
    nodes = (
        _get_timestamped_clicks(detail)
        .select(F.col("video_id").alias("node"))
        .distinct()
    )
    edges = get_video_transitions(detail).groupBy("video_id", "next_video_id").count()
    scores = pagerank(nodes, edges.toDF("node", "target", "weight"), damping)
    return scores.withColumnRenamed("node", "video_id")


def _get_timestamped_clicks(detail: DataFrame) -> DataFrame:
    return detail.filter(is_video_click() & F.col("event_time").isNotNull())
