"""Exact distinct counts over trailing windows of days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_days_until_return(
    activity: DataFrame, member_cols: Sequence[str]
) -> DataFrame:
    """Add `days_until_return`, the days until a member's next active day, or null if there is none.

    Rows must be unique by `member_cols` and `day`, so a window partition holds at most one row per
    calendar day, however active the member is.
    """
    next_day = F.lead("day").over(Window.partitionBy(*member_cols).orderBy("day"))
    return activity.withColumn("days_until_return", F.datediff(next_day, "day"))


def explode_trailing_window(df: DataFrame, window_days: int) -> DataFrame:
    """Explode each row over its day and the next `window_days - 1` days, with the offset as `age`.

    Aggregate by `day` and `days_until_return` first, to replicate counts rather than member rows.
    """
    exploded = df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn("day", F.date_add("day", F.col("age")))


def count_distinct_in_window(count_col: str, window_days: int) -> Column:
    """Aggregate exploded rows into the distinct member count for the last `window_days` days.

    Each member is counted once, through their most recent active day in the window.
    """
    age = F.col("age")
    days_until_return = F.col("days_until_return")
    is_latest = (age < window_days) & (
        days_until_return.isNull() | (age < days_until_return)
    )
    return F.sum(F.when(is_latest, F.col(count_col)).otherwise(0))
