"""The four warehouse layers and the transformations between them.

    raw (ODS) -> detail (DWD) -> summary (DWS) -> hot list (ADS)

Every layer is partitioned by `event_date`. This is the load date (the day a message arrived),
which can differ from the day its event occurred.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import SUMMARY_METRICS, count_actions
from clickloom.functions.messages import EVENT_COLUMNS, is_valid, parse_messages
from clickloom.functions.times import epoch_to_timestamp
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.sinks.tables import Layout

HOT_LIST_LENGTH = 10
BY_LOAD_DATE = ("event_date",)

RAW = Layout(
    "ods_user_behavior",
    "raw_json string, event_date string",
    BY_LOAD_DATE,
    direct_write=True,
)
DETAIL = Layout(
    "dwd_event_detail",
    "user_id int, video_id string, action string, event_ts bigint, event_time timestamp, "
    "event_date string",
    BY_LOAD_DATE,
    direct_write=True,
)
SUMMARY = Layout(
    "dws_video_daily",
    "video_id string, pv bigint, uv bigint, like_count bigint, comment_count bigint, "
    "share_count bigint, event_date string",
    BY_LOAD_DATE,
    regroup=True,
)
HOT_LIST = Layout(
    "ads_hot_videos",
    "video_id string, pv bigint, rank int, event_date string",
    BY_LOAD_DATE,
    sort_by=("rank",),
    regroup=True,
)


def land(messages: DataFrame) -> DataFrame:
    """Return each unmodified payload and its load date as a raw row, without parsing or filtering."""
    return messages.select(F.col("payload").alias("raw_json"), "event_date")


def clean(raw: DataFrame) -> DataFrame:
    """Return a detail row for each raw row with a user ID and a known action, keeping duplicates."""
    return to_detail_rows(parse_messages(raw, "raw_json", keep=["event_date"]))


def to_detail_rows(events: DataFrame) -> DataFrame:
    """Convert parsed messages to detail rows, dropping invalid events."""
    event_time = epoch_to_timestamp(F.col("event_ts")).alias("event_time")
    return events.filter(is_valid()).select(*EVENT_COLUMNS, event_time, "event_date")


def summarize(
    detail: DataFrame, keys: Sequence[str] = ("event_date", "video_id")
) -> DataFrame:
    """Aggregate by `keys` into the four action counts and exact distinct users across all actions.

    Spark computes the distinct count in two stages, and the first also groups by user. This
    spreads a hot video's rows across all tasks and avoids skew.
    """
    metrics = detail.groupBy(*keys).agg(
        *count_actions(), F.count_distinct("user_id").alias("uv")
    )
    return metrics.select(*keys, *SUMMARY_METRICS)


def hot_list(summary: DataFrame, limit: int = HOT_LIST_LENGTH) -> DataFrame:
    """Return the summary rows for each date's most clicked videos, with their `rank`."""
    return top_n(summary, ["event_date"], desc_with_tiebreak("pv"), limit)
