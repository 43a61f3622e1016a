"""Approximate metrics from mergeable sketches, where exact counts would shuffle every key."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.sketches import user_sketch_agg
from clickloom.functions.times import explode_periods, with_parsed_date
from clickloom.plans.layers import BY_LOAD_DATE
from clickloom.sinks.tables import Layout

USER_SKETCHES = Layout(
    "dws_video_user_digest",
    "video_id string, digest binary, event_date string",
    BY_LOAD_DATE,
    regroup=True,
)


def build_daily_sketches(detail: DataFrame) -> DataFrame:
    """Build one bounded-size HLL sketch of users per date and video, across all actions."""
    video_events = with_parsed_date(detail).filter(F.col("video_id").isNotNull())
    return video_events.groupBy("event_date", "video_id").agg(
        user_sketch_agg().alias("digest")
    )


def users_per_period(digests: DataFrame) -> DataFrame:
    """Estimate each video's distinct users per day, week and month by merging daily sketches."""
    return (
        with_parsed_date(digests)
        .select(
            explode_periods(F.col("day"), ("day", "week", "month")),
            "video_id",
            "digest",
        )
        .groupBy("period_kind", "period_start", "video_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("digest")).alias("uv_estimate"))
    )


def frequent_videos(detail: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each day's videos with at least `min_share` of clicks, and none with under half that.

    A frequent-items sketch tracking m videos has an error of at most 3.5 / m of the day's clicks.
    It is sized to keep the error below a quarter of `min_share`, and the cutoff is three quarters
    of `min_share`. Each task shuffles one sketch per day, regardless of catalogue size.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", "video_id", F.lit(top_k), F.lit(max_tracked)
    )
    return (
        detail.filter(is_video_click())
        .groupBy("event_date")
        .agg(sketch.alias("leaders"), F.count("*").alias("day_pv"))
        .select(
            "event_date", F.inline("leaders").alias("video_id", "pv_estimate"), "day_pv"
        )
        .filter(F.col("pv_estimate") >= 0.75 * min_share * F.col("day_pv"))
    )
