"""Streaming jobs that accept arbitrarily late messages and keep all state in their tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.messages import has_valid_timestamp, is_valid, parse_messages
from clickloom.functions.times import epoch_to_timestamp, epoch_to_utc_date, window_end
from clickloom.plans import layers
from clickloom.sinks.parts import MicroBatch
from clickloom.sinks.tables import Database, Layout
from clickloom.sinks.targets import TableTarget
from clickloom.sources.topic import TOPIC_ORDER
from clickloom.streaming.event_clock import WINDOW_SECONDS
from clickloom.streaming.live_job import StreamingJob, VisitCountingJob

# The warehouse layers, extended with each message's topic partition and offset to detect replays.
LIVE_RAW = Layout(
    layers.RAW.name,
    "partition_id bigint, msg_offset bigint, raw_json string, arrived_at timestamp",
    sort_by=TOPIC_ORDER,
)
LIVE_DETAIL = Layout(
    layers.DETAIL.name,
    "partition_id bigint, msg_offset bigint, user_id int, video_id string, action string, "
    "event_ts bigint, event_time timestamp, arrived_at timestamp",
    sort_by=TOPIC_ORDER,
)


class LandAndClean(StreamingJob):
    """Load the warehouse's raw and detail layers continuously instead of in a nightly batch.

    `Warehouse.publish` builds a day's summary and top videos from them, during or after that day.
    """

    name = "land_and_clean"

    def __init__(self, database: Database):
        target = TableTarget(database)
        self.raw = target.open(LIVE_RAW)
        self.detail = target.open(LIVE_DETAIL)

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.withColumnRenamed("payload", "raw_json")

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        self.raw.add(df, batch.may_repeat)
        events = parse_messages(df, "raw_json", keep=TOPIC_ORDER).filter(is_valid())
        event_time = epoch_to_timestamp(F.col("event_ts"))
        self.detail.add(events.withColumn("event_time", event_time), batch.may_repeat)

    def results(self) -> DataFrame:
        return self.detail.read().drop("arrived_at")


class CorrectedTraffic(VisitCountingJob):
    """Aggregate traffic in 10-second windows, updating stored windows when clicks arrive late.

    Each batch writes click and first-seen user counts for the affected windows and videos,
    partitioned by the window's date. A late click adds one row, regardless of partition size.
    """

    name = "corrected_traffic"
    key = ("own_date", "window_end", "video_id")
    layout = Layout(
        "video_pv_corrected_parts",
        "window_end timestamp, video_id string, pv bigint, uv bigint, own_date string",
        ("own_date",),
        sort_by=("window_end",),
        regroup=True,
    )
    visits_layout = Layout(
        "video_pv_corrected_visits",
        "visit string, own_date string",
        ("own_date",),
        bucket_by="visit",
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        window_end_epoch = window_end(F.col("event_ts"), WINDOW_SECONDS)
        return (
            parse_messages(messages, "payload")
            .filter(is_valid() & is_video_click() & has_valid_timestamp())
            .select(
                epoch_to_utc_date(F.col("event_ts")).cast("string").alias("own_date"),
                F.timestamp_seconds(window_end_epoch).alias("window_end"),
                "video_id",
                F.concat_ws(":", window_end_epoch, "user_id", "video_id").alias(
                    "visit"
                ),
            )
        )

    def results(self) -> DataFrame:
        return self._totals.read().select("video_id", "pv", "uv", "window_end")

    def _count(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.key, "visit").agg(F.count("*").alias("pv"))

    def _folds(self) -> list[Column]:
        return [F.sum("pv").alias("pv"), F.sum("uv").alias("uv")]
