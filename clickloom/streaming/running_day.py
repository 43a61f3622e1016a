"""Running daily metrics by arrival date, updated incrementally.

These jobs keep all state in their tables and use no watermark. Their results converge to those of
the nightly batch run, however far a topic partition lags behind the others.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    SUMMARY_METRICS,
    sum_counters,
    count_actions,
    is_action,
)
from clickloom.functions.messages import is_valid, parse_messages
from clickloom.functions.sketches import user_sketch_agg
from clickloom.plans import layers
from clickloom.sinks.parts import MicroBatch
from clickloom.sinks.tables import Database, Layout
from clickloom.sources.topic import arrival_date
from clickloom.streaming.live_job import RunningTotalsJob, VisitCountingJob

_KEY = ("event_date", "video_id")


class DailyTotalsJob(RunningTotalsJob):
    """A job that maintains running totals per arrival date and video."""

    def transform(self, messages: DataFrame) -> DataFrame:
        events = parse_messages(messages, "payload", keep=[arrival_date()])
        return events.filter(is_valid()).drop("event_ts")


class VideoDaily(DailyTotalsJob, VisitCountingJob):
    """Update the daily video summary incrementally."""

    name = "video_daily"
    key = _KEY
    layout = Layout(
        "dws_video_daily_parts",
        layers.SUMMARY.columns,
        layers.BY_LOAD_DATE,
        regroup=True,
    )
    visits_layout = Layout(
        "dws_video_daily_visits",
        "visit string, event_date string",
        layers.BY_LOAD_DATE,
        bucket_by="visit",
    )

    def results(self) -> DataFrame:
        return self._totals.read().select(*_KEY, *SUMMARY_METRICS)

    def _folds(self) -> list[Column]:
        return [*sum_counters(), F.sum("uv").alias("uv")]

    def _count(self, events: DataFrame) -> DataFrame:
        # concat_ws omits the separator for nulls, so null and empty video IDs get different keys.
        visit_key = F.concat_ws(":", "event_date", "user_id", "video_id").alias("visit")
        return events.groupBy(*_KEY, visit_key).agg(*count_actions())


class DailyHotVideos(DailyTotalsJob):
    """Maintain each day's running top ten videos by clicks in the warehouse's `HOT_LIST` table."""

    name = "daily_hot_videos"
    layout = Layout(
        "dws_video_daily_click_parts",
        "video_id string, pv bigint, event_date string",
        layers.BY_LOAD_DATE,
        regroup=True,
    )

    def __init__(self, database: Database):
        super().__init__(database)
        self._lists = database.table(layers.HOT_LIST)

    def results(self) -> DataFrame:
        return self._lists.read().select(*_KEY, "pv", "rank")

    def _folds(self) -> list[Column]:
        return [F.sum("pv").alias("pv")]

    def _count(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*_KEY).agg(F.count_if(is_action("click")).alias("pv"))

    def _add(
        self, counts: DataFrame, dates: Collection[str], batch: MicroBatch
    ) -> None:
        self._totals.add(counts, dates, batch)
        self._lists.replace(layers.hot_list(self._totals.read(dates)))


class DailyReach(DailyTotalsJob):
    """Track exact clicks and approximate distinct users per day and video.

    HyperLogLog sketches keep the storage per video bounded.
    """

    name = "daily_reach"
    layout = Layout(
        "dws_video_daily_reach_parts",
        "video_id string, pv bigint, users binary, event_date string",
        layers.BY_LOAD_DATE,
        regroup=True,
    )

    def results(self) -> DataFrame:
        uv_estimate = F.hll_sketch_estimate("users").alias("uv_estimate")
        return self._totals.read().select(*_KEY, "pv", uv_estimate)

    def _folds(self) -> list[Column]:
        return [F.sum("pv").alias("pv"), F.hll_union_agg("users").alias("users")]

    def _count(self, events: DataFrame) -> DataFrame:
        click_count = F.count_if(is_action("click")).alias("pv")
        return events.groupBy(*_KEY).agg(click_count, user_sketch_agg().alias("users"))
