"""Event time, watermarks and windows for event streams."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.messages import has_valid_timestamp
from clickloom.functions.times import DAY, MIN_EPOCH_SECONDS, valid_epoch_or_null

# The streaming tables count clicks in 10-second windows and allow 5 seconds for late events.
WINDOW_SECONDS = 10
WATERMARK_DELAY_SECONDS = 5


@dataclass(frozen=True)
class EventClock:
    """A watermark policy based on client-assigned event timestamps.

    The watermark is the maximum timestamp seen minus `allowance` seconds, so one client whose
    clock is a year ahead would close a year of windows. Set `max_lead` to ignore events
    timestamped more than that many seconds after their arrival.
    """

    allowance: int = WATERMARK_DELAY_SECONDS
    max_lead: int | None = None

    def trusts(self) -> Column:
        """Return whether the event timestamp is valid and within `max_lead`, if set."""
        if self.max_lead is None:
            return has_valid_timestamp()
        return has_valid_timestamp() & (
            F.col("event_ts") <= F.unix_seconds("arrived_at") + self.max_lead
        )

    def attach(self, events: DataFrame, alignment: int = 1) -> DataFrame:
        """Add the watermarked `clock` column.

        Filter `events` with `trusts` first, so that no other events advance the watermark.
        """
        shifted_time = F.timestamp_seconds(
            valid_epoch_or_null(F.col("event_ts")) + _clock_offset(alignment)
        )
        return events.withColumn("clock", shifted_time).withWatermark(
            "clock", f"{self.allowance} seconds"
        )

    def in_windows(
        self, events: DataFrame, duration: int, slide: int | None = None
    ) -> DataFrame:
        """Apply the watermark and return one row per event and epoch-aligned `window`."""
        slide = slide or duration
        window = F.window("clock", f"{duration} seconds", f"{slide} seconds")
        return self.attach(events, slide).withColumn("window", window).drop("clock")


def to_event_time(shifted_time: Column | str, alignment: int = 1) -> Column:
    """Convert a `clock` value or window bound to event time. `alignment` is the window's slide."""
    return F.timestamp_seconds(F.unix_seconds(shifted_time) - _clock_offset(alignment))


def _clock_offset(alignment: int) -> int:
    """Return the number of seconds by which `clock` is shifted ahead of event time.

    Spark's watermark starts at 1970 and would drop earlier events as late, even in the first
    micro-batch. Shifting by a multiple of `alignment` moves every valid timestamp past 1970 while
    keeping windows aligned.
    """
    return math.ceil((DAY - MIN_EPOCH_SECONDS) / alignment) * alignment
