"""Export warehouse data for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import SUMMARY_METRICS
from clickloom.functions.messages import serialize_message
from clickloom.plans import layers
from clickloom.sinks.day_folders import write_csv, write_json_lines
from clickloom.sources.day_folders import read_csv

REPORT_COLUMNS = (
    "rank int, video_id string, pv bigint, uv bigint, like_count bigint, comment_count bigint, "
    "share_count bigint, engagement_rate double"
)


def export_messages(detail: DataFrame, path: str) -> None:
    """Write detail rows as JSON lines in the source message format so they can be replayed."""
    write_json_lines(
        detail.select(serialize_message().alias("raw_json"), "event_date"), path
    )


def export_report(summary: DataFrame, path: str) -> None:
    """Write each day's hot list as CSV, with metrics and engagement rate (engagements per click)."""
    engagements = F.col("like_count") + F.col("comment_count") + F.col("share_count")
    report = layers.hot_list(summary).select(
        "rank",
        "video_id",
        *SUMMARY_METRICS,
        F.try_divide(engagements, "pv").alias("engagement_rate"),
        "event_date",
    )
    write_csv(report, path, order_by="rank")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, preserving the distinction between null and empty video IDs."""
    report = read_csv(spark, path, REPORT_COLUMNS)
    return report.select("event_date", *report.drop("event_date").columns)
