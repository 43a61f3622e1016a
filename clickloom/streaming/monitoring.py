"""Data quality monitoring for the topic. Other streaming jobs silently drop invalid messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.messages import (
    REJECTION_REASONS,
    has_valid_timestamp,
    is_valid,
    parse_messages,
    rejection_reason,
)
from clickloom.functions.times import MINUTE, valid_epoch_or_null, window_end
from clickloom.plans.layers import BY_LOAD_DATE
from clickloom.sinks.tables import Layout
from clickloom.sources.topic import arrival_date
from clickloom.streaming.event_clock import WATERMARK_DELAY_SECONDS
from clickloom.streaming.live_job import RunningTotalsJob

_COUNTS = ("messages", *REJECTION_REASONS, "no_time", "behind", "ahead")


class MessageQuality(RunningTotalsJob):
    """Count rejected messages and timestamp anomalies per arrival minute.

    Among valid events, `no_time` counts those with no valid timestamp. `behind` and `ahead` count
    those whose event and arrival times differ by more than the watermark delay: the former may be
    dropped as late, and the latter close windows early. This job has no watermark, so it counts
    every message.
    """

    name = "message_quality"
    layout = Layout(
        "message_quality_parts",
        "window_end timestamp, messages bigint, unreadable bigint, no_user bigint, "
        "bad_action bigint, no_time bigint, behind bigint, ahead bigint, event_date string",
        BY_LOAD_DATE,
        sort_by=("window_end",),
        regroup=True,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, "payload", keep=["arrived_at"])

    def results(self) -> DataFrame:
        return self._totals.read().drop("event_date")

    def _folds(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in _COUNTS]

    def _count(self, events: DataFrame) -> DataFrame:
        arrival_epoch = F.unix_seconds("arrived_at")
        minute_end = F.timestamp_seconds(window_end(arrival_epoch, MINUTE)).alias(
            "window_end"
        )
        delay = arrival_epoch - valid_epoch_or_null(F.col("event_ts"))
        return events.groupBy(arrival_date(), minute_end).agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(rejection_reason() == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            F.count_if(is_valid() & ~has_valid_timestamp()).alias("no_time"),
            F.count_if(is_valid() & (delay > WATERMARK_DELAY_SECONDS)).alias("behind"),
            F.count_if(is_valid() & (delay < -WATERMARK_DELAY_SECONDS)).alias("ahead"),
        )
