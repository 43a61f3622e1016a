"""Report entry points that read from a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import (
    audiences,
    charts,
    concurrency,
    dashboard,
    estimates,
    journeys,
    lateness,
    users,
    videos,
)
from clickloom.plans.layers import hot_list, summarize
from clickloom.sinks.tables import Database
from clickloom.sources.snapshot import event_history, topic


def video_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and rank every video by week and month."""
    return videos.period_summary(event_history(spark, data_dir))


def video_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's clicks and exact distinct users over a rolling 7-day window."""
    return videos.rolling_week(event_history(spark, data_dir))


def video_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily clicks by video age."""
    return videos.age_curve(event_history(spark, data_dir))


def click_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of clicks, from the top videos to the long tail."""
    return videos.click_concentration(event_history(spark, data_dir))


def hot_videos_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 videos by distinct users, likes, comments and shares."""
    return charts.by_metric(summarize(event_history(spark, data_dir)))


def hot_list_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hot list entry with its previous-day rank and consecutive days on the list."""
    return charts.movement(hot_list(summarize(event_history(spark, data_dir))))


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 videos by click lift over their own previous week."""
    return charts.trending(event_history(spark, data_dir))


def hot_videos_without_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily hot list, excluding accounts flagged for click spam."""
    return charts.without_floods(event_history(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide events, users and videos per minute, hour and day."""
    return dashboard.traffic_rollup(event_history(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users, and new users."""
    return users.active_users(event_history(spark, data_dir))


def concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent users and total time online per hour."""
    return concurrency.concurrent_users(event_history(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active date range, action counts, distinct video count and top video."""
    return users.profiles(event_history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return users.retention_cohorts(event_history(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return users.sessions(event_history(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's users at each funnel stage: click, like, then comment or share."""
    return journeys.engagement_funnel(event_history(spark, data_dir))


def reaction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like, comment and share to the click that led to it, if any."""
    return journeys.attribute_reactions(event_history(spark, data_dir))


def next_video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each video to the next video clicked."""
    return journeys.transitions(event_history(spark, data_dir))


def video_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos by PageRank on the transition graph."""
    return journeys.path_rank(event_history(spark, data_dir))


def co_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top 10 co-viewed videos by audience overlap."""
    return audiences.co_viewed(event_history(spark, data_dir))


def similar_audiences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs with similar audiences. The search has no false negatives."""
    return audiences.similar_audiences(event_history(spark, data_dir))


def video_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos by audience similarity to identify series and niches."""
    return audiences.video_groups(event_history(spark, data_dir))


def late_clicks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that arrive after their 10-second window has closed."""
    return lateness.late_clicks(topic(spark, data_dir).read())


def late_clicks_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of clicks that streaming jobs would drop at different watermark delays."""
    return lateness.losses_by_allowance(topic(spark, data_dir).read())


def live_vs_daily_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streaming and warehouse click counts per video and day."""
    return lateness.live_against_daily(topic(spark, data_dir).read())


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the delay between event time and arrival in the topic."""
    return lateness.delay_percentiles(topic(spark, data_dir).read())


def event_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many events have a load date that differs from the date they occurred."""
    return lateness.date_drift(event_history(spark, data_dir))


def frequent_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's videos with at least 1% of clicks, using a frequent-items sketch."""
    return estimates.frequent_videos(event_history(spark, data_dir))


def video_uv_mergeable_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per video by day, week and month from stored daily sketches."""
    sketch_table = Database.scratch(spark, "digests").table(estimates.USER_SKETCHES)
    sketch_table.replace(estimates.build_daily_sketches(event_history(spark, data_dir)))
    return estimates.users_per_period(sketch_table.read())
