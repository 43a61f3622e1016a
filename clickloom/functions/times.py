"""UTC date and time helpers.

Everything is computed from epoch seconds, so no result depends on the session's time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000

# A user session ends when inactivity exceeds this gap.
SESSION_GAP_SECONDS = 30 * MINUTE

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Matches yyyy-MM-dd, the format of run dates and partition values.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return `seconds`, or null if outside the timestamp range (e.g. sent as milliseconds)."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(valid_epoch_or_null(seconds))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def window_end(seconds: Column, width: Column | int) -> Column:
    """Return the end, in epoch seconds, of the epoch-aligned window containing `seconds`."""
    return floor_to_multiple(seconds, width) + width


def epoch_to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(
        F.floor(valid_epoch_or_null(seconds) / DAY).cast("int")
    )


def format_utc_date(timestamp: Column) -> Column:
    """Format the UTC date of a timestamp as yyyy-MM-dd."""
    return epoch_to_utc_date(F.unix_seconds(timestamp)).cast("string")


def get_epoch_bounds(dates: Collection[str]) -> tuple[int, int]:
    """Return the [start, end) range in epoch seconds that covers the given yyyy-MM-dd dates."""
    epoch_days = [(date.fromisoformat(day) - date(1970, 1, 1)).days for day in dates]
    return min(epoch_days) * DAY, (max(epoch_days) + 1) * DAY


def is_on_dates(timestamp: Column, dates: Collection[str]) -> Column:
    """Check whether a timestamp is on one of the UTC dates. The range bounds allow pushdown."""
    start, end = (
        F.timestamp_seconds(F.lit(bound)) for bound in get_epoch_bounds(dates)
    )
    return (
        (timestamp >= start)
        & (timestamp < end)
        & format_utc_date(timestamp).isin(*dates)
    )


def parse_date_strict(text: Column) -> Column:
    """Parse `text` strictly as a yyyy-MM-dd date, returning null for anything else."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Parse `event_date` into a `day` column, dropping rows without a valid yyyy-MM-dd date."""
    return df.withColumn("day", parse_date_strict(F.col("event_date"))).filter(
        F.col("day").isNotNull()
    )


def explode_periods(day: Column, granularities: tuple[str, ...]) -> Column:
    """Explode a date into one (period_kind, period_start) row per granularity (day, week, month).

    Weeks start on Monday.
    """
    periods = [
        F.struct(
            F.lit(granularity).alias("period_kind"),
            (day if granularity == "day" else F.trunc(day, granularity)).alias(
                "period_start"
            ),
        )
        for granularity in granularities
    ]
    return F.inline(F.array(*periods))
