"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_with_tiebreak(metric_col: str, tiebreak_col: str = "video_id") -> list[Column]:
    """Return the standard ranking order: metric descending, then id ascending with nulls last."""
    return [F.desc(metric_col), F.asc_nulls_last(tiebreak_col)]


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark plans this as a window group limit on both sides of the shuffle. Each task shuffles at
    most `n` rows per group, so groups of any size can be ranked.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= n)
