"""Per-video reports from the detail layer. Each pre-aggregates to avoid skew from hot videos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import is_action, is_video_click
from clickloom.functions.times import DAYS_PER_WEEK, explode_periods, with_parsed_date
from clickloom.operators.ranking import desc_with_tiebreak
from clickloom.operators.running import with_running_aggregates
from clickloom.operators.trailing import (
    count_distinct_in_window,
    explode_trailing_window,
    with_days_until_return,
)
from clickloom.plans.layers import summarize
from clickloom.scratch import cached, materialize


def period_summary(detail: DataFrame) -> DataFrame:
    """Summarize every video by week and month, ranked by clicks within each period."""
    period_cols = ["period_kind", "period_start"]
    period_events = with_parsed_date(detail).select(
        "*", explode_periods(F.col("day"), ("week", "month"))
    )
    summary = summarize(period_events, [*period_cols, "video_id"])
    ranked = with_running_aggregates(
        summary, desc_with_tiebreak("pv"), period_cols, totals={"rank": F.lit(1)}
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rolling_week(detail: DataFrame) -> DataFrame:
    """Count rolling 7-day clicks, exact distinct users and active days per video and load date."""
    events = with_parsed_date(detail)
    daily_user_pv = (
        events.filter(F.col("video_id").isNotNull())
        .groupBy("video_id", "user_id", "day")
        .agg(F.count_if(is_action("click")).alias("pv"))
    )
    counts = (
        with_days_until_return(daily_user_pv, ["video_id", "user_id"])
        .groupBy("video_id", "day", "days_until_return")
        .agg(F.sum("pv").alias("pv"), F.count("*").alias("users"))
    )
    rolling = (
        explode_trailing_window(counts, DAYS_PER_WEEK)
        .groupBy("day", "video_id")
        .agg(
            F.sum("pv").alias("pv_7d"),
            count_distinct_in_window("users", DAYS_PER_WEEK).alias("uv_7d"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, age)")))
            .cast("bigint")
            .alias("active_days"),
        )
    )
    # Safe to broadcast: at most one row per calendar day.
    load_dates = F.broadcast(events.select("day", "event_date").distinct())
    return rolling.join(load_dates, "day").select(
        "event_date", *rolling.drop("day").columns
    )


def age_curve(detail: DataFrame) -> DataFrame:
    """Compute mean daily clicks by age (days since first seen), over videos at least that old."""
    daily_pv = (
        with_parsed_date(detail)
        .filter(F.col("video_id").isNotNull())
        .groupBy("video_id", "day")
        .agg(F.count_if(is_action("click")).alias("pv"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("video_id")))
    )
    # This leaves one row per (first_day, age_days), regardless of the number of videos.
    cohorts = materialize(
        daily_pv.groupBy(
            "first_day", F.datediff("day", "first_day").alias("age_days")
        ).agg(F.count("*").alias("videos"), F.sum("pv").alias("pv"))
    )
    (last_day,) = cohorts.agg(
        F.max(F.unix_date("first_day") + F.col("age_days"))
    ).first()
    age_range = F.sequence(F.lit(0), F.lit(last_day) - F.unix_date("first_day"))
    eligible_counts = (
        cohorts.filter(F.col("age_days") == 0)
        .select(F.explode(age_range).alias("age_days"), "videos")
        .groupBy("age_days")
        .agg(F.sum("videos").alias("eligible_videos"))
    )
    return (
        cohorts.groupBy("age_days")
        .agg(F.sum("videos").alias("active_videos"), F.sum("pv").alias("pv"))
        .join(eligible_counts, "age_days")
        .select("age_days", "active_videos", "eligible_videos", "pv")
        .withColumn("mean_pv", F.col("pv") / F.col("eligible_videos"))
    )


def click_concentration(detail: DataFrame) -> DataFrame:
    """Rank all videos by clicks and compute the cumulative share of total clicks."""
    clicks = (
        detail.filter(is_video_click())
        .groupBy("video_id")
        .agg(F.count("*").alias("pv"))
    )
    with cached(clicks):
        (total_clicks,) = clicks.agg(F.sum("pv")).first()
        running_totals = {"rank": F.lit(1), "cumulative_pv": F.col("pv")}
        ranked = with_running_aggregates(
            clicks, desc_with_tiebreak("pv"), totals=running_totals
        )
    return ranked.withColumn(
        "cumulative_share", F.col("cumulative_pv") / F.lit(total_clicks)
    )
