"""Reports on late-arriving events and their effect on streaming and daily batch counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.messages import has_valid_timestamp, is_valid, parse_messages
from clickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to_multiple,
    valid_epoch_or_null,
    epoch_to_utc_date,
    window_end,
    with_parsed_date,
)
from clickloom.operators.running import FRAME_BEFORE_CURRENT_ROW
from clickloom.scratch import materialize
from clickloom.sources.topic import POSITION_COLUMNS, arrival_date
from clickloom.streaming.event_clock import WATERMARK_DELAY_SECONDS, WINDOW_SECONDS

# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
CANDIDATE_WATERMARK_DELAYS = (
    0,
    WATERMARK_DELAY_SECONDS,
    15,
    MINUTE,
    5 * MINUTE,
    HOUR,
    DAY,
)


def late_clicks(messages: DataFrame) -> DataFrame:
    """Return the clicks that would miss their window if the watermark advanced on every message."""
    return (
        _get_clicks_with_latest_ts(messages)
        .filter(_is_late())
        .select(
            *POSITION_COLUMNS,
            "user_id",
            "video_id",
            "event_ts",
            F.timestamp_seconds(_window_end()).alias("window_end"),
            (F.col("latest_ts") - F.col("event_ts")).alias("seconds_behind"),
        )
    )


def losses_by_allowance(
    messages: DataFrame, watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the clicks a streaming job could drop per arrival date, for each watermark delay.

    This is an upper bound: the watermark advances per message here, but per micro-batch in a job.
    It shows the trade-off between dropping fewer clicks and emitting windows later.
    """
    late_counts = F.array(*(F.count_if(_is_late(delay)) for delay in watermark_delays))
    return (
        _get_clicks_with_latest_ts(messages)
        .filter(F.col("event_ts").isNotNull())
        .groupBy(arrival_date())
        .agg(
            F.lit(list(watermark_delays)).alias("allowance_seconds"),
            F.count("*").alias("clicks"),
            late_counts.alias("late_clicks"),
        )
        .select(
            "event_date",
            "clicks",
            F.inline(F.arrays_zip("allowance_seconds", "late_clicks")),
        )
        .select("event_date", "allowance_seconds", "clicks", "late_clicks")
        .withColumn("late_share", F.col("late_clicks") / F.col("clicks"))
    )


def live_against_daily(messages: DataFrame) -> DataFrame:
    """Reconcile warehouse clicks with those a streaming job keeps or drops, per day and video.

    The warehouse counts by arrival date, while the streaming job counts by event time.
    """
    date_metric_pairs = F.stack(
        F.lit(2),
        *(epoch_to_utc_date(F.unix_seconds("arrived_at")), F.lit("daily_pv")),
        *(
            epoch_to_utc_date(F.col("event_ts")),
            F.when(_is_late(), "late_pv").otherwise("live_pv"),
        ),
    )
    metric_names = ("daily_pv", "live_pv", "late_pv")
    return (
        _get_clicks_with_latest_ts(messages)
        .select("video_id", date_metric_pairs.alias("day", "count"))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "video_id")
        .agg(*(F.count_if(F.col("count") == name).alias(name) for name in metric_names))
        .withColumn("difference", F.col("daily_pv") - F.col("live_pv"))
    )


def delay_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of arrival delay, in milliseconds, per arrival hour."""
    events = parse_messages(messages, "payload", keep=["arrived_at"]).filter(
        is_valid() & has_valid_timestamp()
    )
    delay_ms = F.unix_millis("arrived_at") - 1000 * F.col("event_ts")
    quantiles = [percentile / 100 for percentile in percentiles]
    hour_start = F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds("arrived_at"), HOUR)
    )
    return (
        events.groupBy(hour_start.alias("hour_start"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(delay_ms, quantiles, PERCENTILE_ACCURACY).alias(
                "delay_ms"
            ),
            F.count("*").alias("event_count"),
        )
        .select(
            "hour_start",
            F.inline(F.arrays_zip("percentile", "delay_ms")),
            "event_count",
        )
    )


def date_drift(detail: DataFrame) -> DataFrame:
    """Break down each load date's rows by the date their events occurred."""
    counts = detail.groupBy(
        "event_date", epoch_to_utc_date(F.col("event_ts")).alias("own_date")
    ).agg(F.count("*").alias("row_count"))
    load_date_total = F.sum("row_count").over(Window.partitionBy("event_date"))
    return with_parsed_date(counts).select(
        "event_date",
        "own_date",
        F.datediff("day", "own_date").alias("days_late"),
        "row_count",
        (F.col("row_count") / load_date_total).alias("share_of_day"),
    )


def _get_clicks_with_latest_ts(messages: DataFrame) -> DataFrame:
    """Return clicks with `latest_ts`, the running maximum of valid timestamps in arrival order.

    Clicks are sorted only within their arrival second, and one maximum per second is carried
    forward. Clicks that arrive at the same instant must not make each other late, so ties are
    broken by ascending event timestamp.
    """
    clicks = materialize(
        parse_messages(messages, "payload", keep=[*POSITION_COLUMNS, "arrived_at"])
        .filter(is_valid() & is_video_click())
        .withColumn("event_ts", valid_epoch_or_null(F.col("event_ts")))
        .drop("action")
    ).withColumn("second", F.unix_seconds("arrived_at"))
    arrival_window = Window.partitionBy("second").orderBy("arrived_at", "event_ts")
    latest_ts = F.greatest(F.max("event_ts").over(arrival_window), "before")
    with_prior_max = clicks.join(_get_prior_max_ts_per_second(clicks), "second")
    return with_prior_max.withColumn("latest_ts", latest_ts).drop("second", "before")


def _get_prior_max_ts_per_second(clicks: DataFrame) -> DataFrame:
    """Return the maximum event timestamp seen before each arrival second.

    One window covers the seconds within a day and another covers the days, so both stay small.
    """
    max_ts = F.max("event_ts")
    day = floor_to_multiple(F.col("second"), DAY).alias("day")
    per_second = clicks.groupBy(day, "second").agg(max_ts.alias("event_ts"))
    prior_days = Window.orderBy("day").rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    per_day = per_second.groupBy("day").agg(
        F.max(max_ts).over(prior_days).alias("overnight")
    )
    prior_seconds = (
        Window.partitionBy("day")
        .orderBy("second")
        .rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    prior_max_ts = F.greatest(max_ts.over(prior_seconds), "overnight")
    return per_second.join(per_day, "day").select(
        "second", prior_max_ts.alias("before")
    )


def _window_end() -> Column:
    return window_end(F.col("event_ts"), WINDOW_SECONDS)


def _is_late(watermark_delay: int = WATERMARK_DELAY_SECONDS) -> Column:
    return F.col("latest_ts") >= _window_end() + watermark_delay
