"""The four user actions on a video, with their predicates and count aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each valid action to its counter column in the summary table.
ACTION_TO_COUNTER = {
    "click": "pv",
    "like": "like_count",
    "comment": "comment_count",
    "share": "share_count",
}
ACTIONS = tuple(ACTION_TO_COUNTER)
COUNTERS = tuple(ACTION_TO_COUNTER.values())
REACTIONS = ("like", "comment", "share")

# Metric columns of the summary table, in schema order.
SUMMARY_METRICS = ("pv", "uv", "like_count", "comment_count", "share_count")


def is_action(*actions: str) -> Column:
    """Check whether the row's action exactly matches one of `actions`."""
    return F.col("action").isin(*actions)


def is_video_click() -> Column:
    """Check whether the row is a click with a non-null `video_id`."""
    return is_action("click") & F.col("video_id").isNotNull()


def count_actions() -> list[Column]:
    """Return aggregate expressions that count events for each of the four actions."""
    return [
        F.count_if(is_action(action)).alias(counter)
        for action, counter in ACTION_TO_COUNTER.items()
    ]


def sum_counters() -> list[Column]:
    """Return aggregate expressions that sum the four counters over pre-aggregated rows."""
    return [F.sum(counter).alias(counter) for counter in COUNTERS]
