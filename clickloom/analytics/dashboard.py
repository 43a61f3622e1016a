"""Time series for the site-wide dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, HOUR, MINUTE, floor_to_multiple

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def traffic_rollup(detail: DataFrame) -> DataFrame:
    """Count events and exact distinct users and videos per minute, hour and day of event time.

    Each bucket has one row per action, plus a total row with a null action.

    A user or video is counted only in the first minute it appears in a bucket. This makes distinct
    counts additive, so all six series roll up from the same small minute-level aggregate.
    """
    grains = F.stack(
        F.lit(len(GRAINS)), *(F.lit(part) for pair in GRAINS.items() for part in pair)
    )
    series = F.stack(F.lit(2), "action", "opens_for_action", F.lit(None), "opens")
    bucket_start = F.timestamp_seconds(
        floor_to_multiple(F.col("minute"), F.col("width"))
    ).alias("bucket_start")

    def sum_first_occurrences(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("opens") >= F.col("width"), F.col(count_col)).otherwise(0)
        )

    return (
        _count_first_occurrences(detail.filter(F.col("event_time").isNotNull()))
        .select("minute", "events", "users", "videos", series.alias("action", "opens"))
        .select("*", grains.alias("grain", "width"))
        .groupBy("grain", bucket_start, "action")
        .agg(
            F.sum("events").alias("event_count"),
            sum_first_occurrences("users").alias("user_count"),
            sum_first_occurrences("videos").alias("video_count"),
        )
    )


def _count_first_occurrences(events: DataFrame) -> DataFrame:
    """Count events, users and videos by minute, action and coarsest first-occurrence grain.

    Each window partition covers one user or video for one day, so it has at most one row per
    minute and action.
    """
    # Split each event into a user row and a video row, with the other ID set to null.
    entity_ids = F.stack(F.lit(2), "user_id", F.lit(None), F.lit(None), "video_id")
    minute = floor_to_multiple(F.unix_seconds("event_time"), MINUTE).alias("minute")
    partition_cols = ["day", "user_id", "video_id"]
    return (
        events.select(minute, "action", entity_ids.alias("user_id", "video_id"))
        .groupBy("minute", "action", "user_id", "video_id")
        .agg(F.count("user_id").alias("events"))
        .withColumn("day", floor_to_multiple(F.col("minute"), DAY))
        .withColumn("opens", _first_occurrence_grain(partition_cols))
        .withColumn(
            "opens_for_action", _first_occurrence_grain([*partition_cols, "action"])
        )
        .groupBy("minute", "action", "opens", "opens_for_action")
        .agg(
            F.sum("events").alias("events"),
            F.count("user_id").alias("users"),
            F.count("video_id").alias("videos"),
        )
    )


def _first_occurrence_grain(partition_cols: list[str]) -> Column:
    """Return the coarsest grain, in seconds, at which a row is its partition's first, or null."""
    previous_minute = F.lag("minute").over(
        Window.partitionBy(*partition_cols).orderBy("minute")
    )
    return (
        F.when(previous_minute.isNull(), DAY)
        .when(previous_minute < floor_to_multiple(F.col("minute"), HOUR), HOUR)
        .when(previous_minute < F.col("minute"), MINUTE)
    )
