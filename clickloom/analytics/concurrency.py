"""Concurrent user metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, MAX_EPOCH_SECONDS, MINUTE, floor_to_multiple

ONLINE_TIMEOUT_SECONDS = 5 * MINUTE


def concurrent_users(
    detail: DataFrame, online_seconds: int = ONLINE_TIMEOUT_SECONDS
) -> DataFrame:
    """Return hourly peak concurrent users, the first second at that peak and total user-seconds.

    A user counts as online for `online_seconds` after each event; this must divide an hour evenly.
    Only the deltas of the user count are sorted, and each hour has at most one per second.
    """
    if online_seconds <= 0 or HOUR % online_seconds:
        raise ValueError(
            f"an hour is not a whole number of spans of {online_seconds} seconds"
        )
    hour_window = Window.partitionBy("hour").orderBy("second")
    concurrency_cols = {
        "users": F.sum("change").over(hour_window),
        "seconds": F.lead("second").over(hour_window) - F.col("second"),
    }
    first_peak = F.min(F.struct(-F.col("users"), "second"))["second"]
    return (
        _get_concurrency_deltas(detail, online_seconds)
        .filter(F.col("hour") <= MAX_EPOCH_SECONDS)
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
        .withColumns(concurrency_cols)
        .groupBy("hour")
        .agg(
            F.timestamp_seconds("hour").alias("hour_start"),
            F.max("users").alias("peak_users"),
            F.timestamp_seconds(first_peak).alias("peak_at"),
            F.sum(F.col("users") * F.col("seconds")).alias("user_seconds"),
        )
        .filter(F.col("peak_users") > 0)
        .drop("hour")
    )


def _get_concurrency_deltas(detail: DataFrame, timeout: int) -> DataFrame:
    """Return (hour, second, change) rows: +1 when an online interval starts, -1 when it ends.

    Time is split into blocks of `timeout` seconds. Within a block, a user is online from their
    first event to the block's end, and from the block's start until their last event in the
    previous block times out. This avoids sorting each user's events, however active the account.
    """
    second = F.unix_seconds("event_time")
    block = F.col("block")
    current_and_next_block = F.stack(
        F.lit(2),
        *(block, F.col("first"), block),
        *(block + timeout, block + 2 * timeout, F.col("last") + timeout),
    )
    deltas = F.stack(
        F.lit(4),
        *(block, F.lit(1), F.least("until", "since"), F.lit(-1)),
        *(F.col("since"), F.lit(1), block + timeout, F.lit(-1)),
    )
    return (
        detail.filter(F.col("event_time").isNotNull())
        .groupBy("user_id", floor_to_multiple(second, timeout).alias("block"))
        .agg(F.min(second).alias("first"), F.max(second).alias("last"))
        .select("user_id", current_and_next_block.alias("block", "since", "until"))
        .groupBy("user_id", "block")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .select(
            floor_to_multiple(block, HOUR).alias("hour"),
            deltas.alias("second", "change"),
        )
    )
