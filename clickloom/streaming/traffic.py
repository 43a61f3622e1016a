"""Event-time window aggregations. Each window is written once, when the watermark passes its end.

Late events for a window that has already been written are dropped.
"""

import dataclasses
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import sum_counters, count_actions, is_video_click
from clickloom.functions.messages import is_valid
from clickloom.functions.times import MINUTE
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.sinks.tables import Layout
from clickloom.sinks.targets import Target
from clickloom.streaming.event_clock import WINDOW_SECONDS, EventClock, to_event_time
from clickloom.streaming.live_job import EventTimeJob, MicroBatch

LIVE_LIST_LENGTH = 5


class WindowJob(EventTimeJob):
    """Base class for jobs that emit one window every `step` seconds of event time.

    All state rows of a window are emitted by the micro-batch that closes it. Any further
    per-window processing is therefore a stateless batch transformation, implemented in `finish`.
    """

    waits_for_clock = True
    step = WINDOW_SECONDS

    def __init__(
        self, target: Target, clock: EventClock | None = None, step: int | None = None
    ):
        super().__init__(target, clock)
        self.step = step or self.step
        self.usual_interval = f"{self.step} seconds"

    @abstractmethod
    def finish(self, closed_df: DataFrame) -> DataFrame:
        """Compute results from the state rows of closed windows, which include `window_end`."""

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        super().store(
            self.finish(df.withColumn("window_end", self._window_end())), batch
        )

    def _windowed(
        self, messages: DataFrame, condition: Column, steps: int = 1
    ) -> DataFrame:
        """Filter events by `condition` and assign them to windows that are `steps` steps long."""
        return self.clock.in_windows(
            self._events(messages, condition), steps * self.step, self.step
        )

    def _window_end(self) -> Column:
        return to_event_time("window.end", self.step)


class VideoTraffic(WindowJob):
    """Count clicks (`pv`) and distinct users (`uv`) per video in 10-second windows.

    Unlike the daily summary, `uv` counts only users who clicked. The count is exact: state is keyed
    by window, video and user, which also distributes a hot video's users across all tasks.
    """

    name = "video_traffic"
    layout = Layout(
        "video_pv",
        "video_id string, pv bigint, uv bigint, window_end timestamp",
        sort_by=("window_end", "video_id"),
        regroup=True,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        clicks = self._windowed(messages, is_valid() & is_video_click())
        return clicks.groupBy("window", "video_id", "user_id").agg(
            F.count("*").alias("pv")
        )

    def finish(self, closed_df: DataFrame) -> DataFrame:
        by_video = closed_df.groupBy("window_end", "video_id")
        return by_video.agg(F.sum("pv").alias("pv"), F.count("*").alias("uv"))


class HotVideos(WindowJob):
    """Rank the top five videos by clicks per 10-second window, including clicks without a user."""

    name = "hot_videos"
    layout = Layout(
        "hot_videos_topn",
        "window_end timestamp, rank int, video_id string, pv bigint",
        sort_by=("window_end", "rank"),
        regroup=True,
    )
    length = LIVE_LIST_LENGTH
    steps_per_window = 1

    def transform(self, messages: DataFrame) -> DataFrame:
        clicks = self._windowed(messages, is_video_click(), self.steps_per_window)
        return clicks.groupBy("window", "video_id").agg(F.count("*").alias("pv"))

    def finish(self, closed_df: DataFrame) -> DataFrame:
        return top_n(closed_df, ["window_end"], desc_with_tiebreak("pv"), self.length)


class SlidingHotVideos(HotVideos):
    """Rank the top five videos by clicks over a five-minute window that slides every minute."""

    name = "sliding_hot_videos"
    layout = dataclasses.replace(HotVideos.layout, name="hot_videos_sliding")
    step = MINUTE
    steps_per_window = 5


class SiteTraffic(WindowJob):
    """Compute the four site-wide action counts and the exact distinct user count per minute."""

    name = "site_traffic"
    layout = Layout(
        "site_traffic",
        "window_end timestamp, pv bigint, uv bigint, like_count bigint, comment_count bigint, "
        "share_count bigint",
        sort_by=("window_end",),
        regroup=True,
    )
    step = MINUTE

    def transform(self, messages: DataFrame) -> DataFrame:
        events = self._windowed(messages, is_valid())
        return events.groupBy("window", "user_id").agg(*count_actions())

    def finish(self, closed_df: DataFrame) -> DataFrame:
        return closed_df.groupBy("window_end").agg(
            *sum_counters(), F.count("*").alias("uv")
        )


class SpikeAlerts(WindowJob):
    """Flag videos with at least 10 clicks in a minute and at least 3x the previous minute's clicks.

    Each window covers both the current and the previous minute, which avoids a stream self-join.
    """

    name = "spike_alerts"
    layout = Layout(
        "spike_alerts",
        "window_end timestamp, video_id string, pv bigint, previous_pv bigint",
        sort_by=("window_end", "video_id"),
        regroup=True,
    )
    step = MINUTE
    min_clicks = 10
    min_growth = 3

    def transform(self, messages: DataFrame) -> DataFrame:
        in_last_step = (
            F.col("event_ts") >= F.unix_seconds(self._window_end()) - self.step
        )
        clicks = self._windowed(messages, is_valid() & is_video_click(), steps=2)
        return clicks.groupBy("window", "video_id").agg(
            F.count_if(in_last_step).alias("pv"),
            F.count_if(~in_last_step).alias("previous_pv"),
        )

    def finish(self, closed_df: DataFrame) -> DataFrame:
        pv = F.col("pv")
        previous_pv = F.col("previous_pv")
        return closed_df.filter(
            (pv >= self.min_clicks) & (pv >= self.min_growth * previous_pv)
        )
