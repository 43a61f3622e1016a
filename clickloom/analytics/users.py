"""User activity, retention, profile and session reports built from the detail layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import sum_counters, count_actions, is_action
from clickloom.functions.times import (
    DAYS_PER_WEEK,
    SESSION_GAP_SECONDS,
    with_parsed_date,
)
from clickloom.operators.joins import lookup_join
from clickloom.operators.sequences import session_block, find_session_starts
from clickloom.operators.trailing import (
    count_distinct_in_window,
    explode_trailing_window,
    with_days_until_return,
)

DAYS_PER_MONTH = 30


def active_users(detail: DataFrame) -> DataFrame:
    """Count exact 1-, 7- and 30-day active users (DAU, WAU, MAU) and new users per load date."""
    counts = (
        with_days_until_return(_get_active_days(detail), ["user_id"])
        .groupBy("day", "days_until_return")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        )
    )
    return (
        explode_trailing_window(counts, DAYS_PER_MONTH)
        .groupBy(F.col("day").cast("string").alias("event_date"))
        .agg(
            count_distinct_in_window("users", 1).alias("dau"),
            count_distinct_in_window("users", DAYS_PER_WEEK).alias("wau"),
            count_distinct_in_window("users", DAYS_PER_MONTH).alias("mau"),
            F.sum(F.when(F.col("age") == 0, F.col("new_users"))).alias("new_users"),
        )
        .filter(F.col("dau") > 0)
    )


def retention_cohorts(detail: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active day."""
    retained = (
        _get_active_days(detail)
        .groupBy(
            F.col("first_day").alias("cohort_date"),
            F.datediff("day", "first_day").alias("day_offset"),
        )
        .agg(F.count("*").alias("retained_users"))
    )
    # The whole cohort is active on day 0, so the maximum equals the cohort size.
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_date"))
    return retained.select(
        "cohort_date",
        "day_offset",
        cohort_users.alias("cohort_users"),
        "retained_users",
        (F.col("retained_users") / cohort_users).alias("retention"),
    )


def profiles(detail: DataFrame) -> DataFrame:
    """Return each user's active date range, action counts, distinct video count and top video."""
    activity = (
        detail.select("user_id", "event_date")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("active_days"),
        )
    )
    is_clicked = (F.col("pv") > 0) & F.col("video_id").isNotNull()
    top_video = F.min(F.when(is_clicked, F.struct(-F.col("pv"), "video_id")))[
        "video_id"
    ]
    engagement = (
        detail.groupBy("user_id", "video_id")
        .agg(*count_actions())
        .groupBy("user_id")
        .agg(
            *sum_counters(),
            F.count("video_id").alias("video_count"),
            top_video.alias("top_video_id"),
        )
    )
    return activity.join(engagement.withColumnRenamed("pv", "click_count"), "user_id")


def sessions(detail: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than `gap_seconds`."""
    events = detail.filter(F.col("event_time").isNotNull())
    counts = events.groupBy(
        "user_id", session_block("event_time", gap_seconds), "video_id"
    ).agg(
        F.max("event_time").alias("last_time"),
        F.count("*").alias("events"),
        F.count_if(is_action("click")).alias("clicks"),
    )
    session_starts = find_session_starts(events, "user_id", "event_time", gap_seconds)
    return (
        lookup_join(counts, session_starts, ["user_id", "block"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("clicks").alias("click_count"),
            F.count_distinct("video_id").alias("video_count"),
        )
    )


def _get_active_days(detail: DataFrame) -> DataFrame:
    """Return one row per user and active day, with the user's `first_day`."""
    user_days = with_parsed_date(detail).select("user_id", "day").distinct()
    return user_days.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("user_id"))
    )
