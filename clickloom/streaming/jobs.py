"""Entry points that replay a snapshot's entire archived topic through the streaming jobs.

Each writes to its own scratch database and returns the stored rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.sinks.tables import Database
from clickloom.sinks.targets import TableTarget
from clickloom.sources import snapshot
from clickloom.streaming import behaviour, landing, monitoring, running_day, traffic
from clickloom.streaming.live_job import AppendingJob, StreamingJob


def stream_video_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct clicking users per video in each closed 10-second window."""
    return _replay_appending(spark, data_dir, traffic.VideoTraffic)


def stream_hot_videos_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos by clicks in each closed 10-second window."""
    return _replay_appending(spark, data_dir, traffic.HotVideos)


def stream_sliding_hot_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos by clicks in five-minute windows that slide every minute."""
    return _replay_appending(spark, data_dir, traffic.SlidingHotVideos)


def stream_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide actions and distinct users in each closed one-minute window."""
    return _replay_appending(spark, data_dir, traffic.SiteTraffic)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a video's clicks spiked relative to the previous minute."""
    return _replay_appending(spark, data_dir, traffic.SpikeAlerts)


def stream_message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages and timestamp anomalies per arrival minute."""
    return _replay(spark, data_dir, monitoring.MessageQuality)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events."""
    return _replay_appending(spark, data_dir, behaviour.DistinctEvents)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions closed by 30 minutes of inactivity."""
    return _replay_appending(spark, data_dir, behaviour.UserSessions)


def stream_reactions_after_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, comments and shares that follow the user's click on the same video."""
    return _replay_appending(spark, data_dir, behaviour.ReactionsAfterClick)


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message of each user who is in the topic but not in the detail layer."""
    history = snapshot.event_history(spark, data_dir)
    return _replay(
        spark, data_dir, lambda database: behaviour.NewUsers(database, history)
    )


def stream_land_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream and return the resulting detail layer."""
    return _replay(spark, data_dir, landing.LandAndClean)


def stream_video_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated daily video summary."""
    return _replay(spark, data_dir, running_day.VideoDaily)


def stream_daily_hot_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's running top ten videos by clicks."""
    return _replay(spark, data_dir, running_day.DailyHotVideos)


def stream_daily_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks and approximate distinct users per day and video, using bounded state."""
    return _replay(spark, data_dir, running_day.DailyReach)


def _replay(
    spark: SparkSession, data_dir: str, job_factory: Callable[[Database], StreamingJob]
) -> DataFrame:
    database = Database.scratch(spark, "live")
    job = job_factory(database)
    job.catch_up(snapshot.topic(spark, data_dir), (database.folder / "_progress").uri)
    return job.results()


def _replay_appending(
    spark: SparkSession, data_dir: str, kind: type[AppendingJob]
) -> DataFrame:
    return _replay(spark, data_dir, lambda database: kind(TableTarget(database)))
