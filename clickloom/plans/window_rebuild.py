"""Batch rebuild of the streaming tables from stored detail, at several window sizes.

No clicks are dropped as late data.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.times import (
    DAY,
    HOUR,
    is_on_dates,
    epoch_to_utc_date,
    window_end,
)
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.session import small_tasks
from clickloom.sinks.tables import Database, Layout
from clickloom.streaming.event_clock import WINDOW_SECONDS
from clickloom.streaming.traffic import LIVE_LIST_LENGTH

DASHBOARD_WIDTHS = (WINDOW_SECONDS, HOUR, DAY)

_WINDOW_KEY = ("width_seconds", "window_end")

WINDOW_TRAFFIC = Layout(
    "video_pv_rebuilt",
    "width_seconds int, video_id string, pv bigint, uv bigint, window_end timestamp, "
    "own_date string",
    ("own_date",),
    sort_by=_WINDOW_KEY,
    regroup=True,
)
WINDOW_HOT_LISTS = Layout(
    "hot_videos_topn_rebuilt",
    "width_seconds int, window_end timestamp, rank int, video_id string, pv bigint, "
    "own_date string",
    ("own_date",),
    sort_by=(*_WINDOW_KEY, "rank"),
    regroup=True,
)


def rebuild_days(
    database: Database,
    detail: DataFrame,
    dates: Collection[str],
    widths: Sequence[int] = DASHBOARD_WIDTHS,
) -> None:
    """Overwrite the windows for `dates` in both tables, using clicks from any load date."""
    events_df = detail.filter(is_on_dates(F.col("event_time"), dates))
    with small_tasks(events_df):
        database.table(WINDOW_TRAFFIC).replace(window_traffic(events_df, widths), dates)
        traffic_df = database.table(WINDOW_TRAFFIC).read(dates)
        database.table(WINDOW_HOT_LISTS).replace(
            _top_videos_per_window(traffic_df, LIVE_LIST_LENGTH), dates
        )


def window_traffic(
    detail: DataFrame, widths: Sequence[int] = DASHBOARD_WIDTHS
) -> DataFrame:
    """Count clicks (`pv`) and distinct users (`uv`) per window size, window and video."""
    return _aggregate_by_window_and_video(
        detail, widths, F.count_distinct("user_id").alias("uv")
    )


def window_hot_lists(
    detail: DataFrame,
    widths: Sequence[int] = DASHBOARD_WIDTHS,
    length: int = LIVE_LIST_LENGTH,
) -> DataFrame:
    """Return the top `length` videos by click count for each window size and window."""
    return _top_videos_per_window(
        _aggregate_by_window_and_video(detail, widths), length
    )


def validate_window_widths(widths: Sequence[int]) -> None:
    """Require positive widths that divide a day evenly, so no window spans two date partitions."""
    for width in widths:
        if width <= 0 or DAY % width:
            raise ValueError(
                f"a day is not a whole number of windows of {width} seconds"
            )


def _top_videos_per_window(counts_df: DataFrame, length: int) -> DataFrame:
    return top_n(counts_df, _WINDOW_KEY, desc_with_tiebreak("pv"), length)


def _aggregate_by_window_and_video(
    detail: DataFrame, widths: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Aggregate clicks by window and video, exploding by width so one scan covers all widths."""
    validate_window_widths(widths)
    end_epoch = window_end(F.unix_seconds("event_time"), F.col("width_seconds"))
    return (
        detail.filter(is_video_click() & F.col("event_time").isNotNull())
        .withColumn("width_seconds", F.explode(F.lit(sorted(set(widths)))))
        .withColumn("window_end", F.timestamp_seconds(end_epoch))
        .groupBy(*_WINDOW_KEY, "video_id")
        .agg(F.count("*").alias("pv"), *extra_aggs)
        .withColumn(
            "own_date",
            epoch_to_utc_date(F.unix_seconds("window_end") - 1).cast("string"),
        )
    )
