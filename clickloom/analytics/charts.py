"""Daily top-N video rankings that complement the standard hot list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.times import (
    DAYS_PER_WEEK,
    MINUTE,
    floor_to_multiple,
    with_parsed_date,
)
from clickloom.operators.joins import lookup_join
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.plans.layers import HOT_LIST_LENGTH
from clickloom.scratch import materialize

OTHER_METRICS = ["uv", "like_count", "comment_count", "share_count"]


def by_metric(summary: DataFrame, length: int = HOT_LIST_LENGTH) -> DataFrame:
    """Return each day's top videos by distinct users, likes, comments and shares."""
    metrics = summary.unpivot(
        ["event_date", "video_id"], OTHER_METRICS, "metric", "metric_value"
    )
    ranked = top_n(
        metrics, ["event_date", "metric"], desc_with_tiebreak("metric_value"), length
    )
    return ranked.select("event_date", "metric", "rank", "video_id", "metric_value")


def movement(hot_lists: DataFrame) -> DataFrame:
    """Return each hot list entry with its previous-day rank and consecutive days on the list."""
    window = Window.partitionBy("video_id").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(window)) == 1
    streak_start = F.max(F.when(F.col("previous_rank").isNull(), F.col("day"))).over(
        window
    )
    return (
        with_parsed_date(hot_lists)
        .withColumn("previous_rank", F.when(is_consecutive, F.lag("rank").over(window)))
        .withColumn("days_in_a_row", F.datediff("day", streak_start) + 1)
        .select(
            "event_date", "rank", "video_id", "pv", "previous_rank", "days_in_a_row"
        )
    )


def trending(detail: DataFrame, length: int = HOT_LIST_LENGTH) -> DataFrame:
    """Return each day's top videos by `lift`: clicks / (1 + daily mean of the prior 7 days)."""
    prior_week_window = (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    clicks = detail.filter(is_video_click())
    daily_lift = (
        with_parsed_date(
            clicks.groupBy("event_date", "video_id").agg(F.count("*").alias("pv"))
        )
        .withColumn("prior_pv", F.zeroifnull(F.sum("pv").over(prior_week_window)))
        .withColumn(
            "lift", DAYS_PER_WEEK * F.col("pv") / (F.col("prior_pv") + DAYS_PER_WEEK)
        )
    )
    ranked = top_n(daily_lift, ["event_date"], desc_with_tiebreak("lift"), length)
    return ranked.select("event_date", "rank", "video_id", "pv", "prior_pv", "lift")


def without_floods(
    detail: DataFrame, max_clicks_per_minute: int = 30, length: int = HOT_LIST_LENGTH
) -> DataFrame:
    """Return the daily hot list with click spam excluded.

    If a user exceeds `max_clicks_per_minute` on any video, none of their clicks that day count.
    Flagged users are materialized first, so Spark knows the table is small and can avoid
    shuffling the clicks for the join.
    """
    minute = floor_to_multiple(F.unix_seconds("event_time"), MINUTE).alias("minute")
    exceeds_limit = F.col("minute").isNotNull() & (
        F.col("clicks") > max_clicks_per_minute
    )
    clicks = detail.filter(is_video_click())
    flagged_users = materialize(
        clicks.groupBy("event_date", "user_id", "video_id", minute)
        .agg(F.count("*").alias("clicks"))
        .filter(exceeds_limit)
        .select("event_date", "user_id", F.lit(True).alias("flooded"))
        .distinct()
    )
    user_pv = clicks.groupBy("event_date", "user_id", "video_id").agg(
        F.count("*").alias("clicks")
    )
    valid_clicks = F.when(F.col("flooded").isNull(), F.col("clicks")).otherwise(0)
    counts = (
        lookup_join(user_pv, flagged_users, ["event_date", "user_id"], "left")
        .groupBy("event_date", "video_id")
        .agg(F.sum(valid_clicks).alias("pv"), F.sum("clicks").alias("all_pv"))
    )
    ranked = top_n(counts, ["event_date"], desc_with_tiebreak("pv"), length)
    return ranked.select("event_date", "rank", "video_id", "pv", "all_pv")
