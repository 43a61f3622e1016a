"""Readers for a snapshot of the site's data: a directory with one `<name>.parquet` per table.

Schemas are declared, never inferred. Times are stored as timezone-naive UTC; declaring them as
timestamps reads them as instants regardless of the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.topic import TopicFiles

RAW_EVENTS_SCHEMA = "raw_json string, event_date string"
EVENT_HISTORY_SCHEMA = (
    "user_id bigint, video_id string, action string, event_ts bigint, event_time timestamp, "
    "event_date string"
)
LOAD_REQUESTS_SCHEMA = (
    "request_id bigint, run_date string, request_kind string, requested_at timestamp"
)


def topic(spark: SparkSession, data_dir: str) -> TopicFiles:
    """Return a source for the archived topic messages."""
    return TopicFiles(spark, f"{data_dir}/topic_messages.parquet")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer written by previous loads."""
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
        f"{data_dir}/raw_events.parquet"
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical events from the detail layer."""
    return spark.read.schema(EVENT_HISTORY_SCHEMA).parquet(
        f"{data_dir}/event_history.parquet"
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily job's run requests, each with its unparsed date argument."""
    return spark.read.schema(LOAD_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/load_requests.parquet"
    )
