"""Helpers for building small test inputs. All ids, timestamps and texts are synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.snapshot import EVENT_HISTORY_SCHEMA, RAW_EVENTS_SCHEMA
from clickloom.sources.topic import TopicFiles

TIME = pa.timestamp("us")
TEXT = pa.string()
NUMBER = pa.int64()
COLUMNS = {
    "topic_messages": dict(
        partition_id=NUMBER, msg_offset=NUMBER, arrived_at=TIME, payload=TEXT
    ),
    "raw_events": dict(raw_json=TEXT, event_date=TEXT),
    "event_history": dict(
        user_id=NUMBER,
        video_id=TEXT,
        action=TEXT,
        event_ts=NUMBER,
        event_time=TIME,
        event_date=TEXT,
    ),
    "load_requests": dict(
        request_id=NUMBER, run_date=TEXT, request_kind=TEXT, requested_at=TIME
    ),
}


def to_epoch_seconds(text: str) -> int:
    """Convert an ISO date or datetime string in UTC to epoch seconds."""
    return int((datetime.fromisoformat(text) - datetime(1970, 1, 1)).total_seconds())


NOON = to_epoch_seconds("2026-03-30 12:00")


def make_message(user=1, video="a", action="click", second=NOON) -> str:
    """Build the JSON payload for an event."""
    return json.dumps(
        {"user_id": user, "video_id": video, "action": action, "timestamp": second}
    )


def make_event(
    user=1, video="a", action="click", second=NOON, date="2026-03-30"
) -> tuple:
    """Build an event row for the detail layer."""
    micros = None if second is None else int(second * 1_000_000)
    return user, video, action, None if second is None else int(second), micros, date


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build the named snapshot table in Arrow from rows with timestamps in epoch microseconds."""
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a snapshot folder. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_detail_df(spark: SparkSession, events: list[tuple]) -> DataFrame:
    """Create a DataFrame from `make_event` rows."""
    schema = EVENT_HISTORY_SCHEMA.replace("timestamp", "bigint")
    return make_df(spark, events, schema).withColumn(
        "event_time", F.timestamp_micros("event_time")
    )


def make_raw_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (raw_json, event_date) rows."""
    return make_df(spark, rows, RAW_EVENTS_SCHEMA)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    arrow_types = {
        "string": TEXT,
        "bigint": NUMBER,
        "int": pa.int32(),
        "double": pa.float64(),
    }
    columns = {
        name: arrow_types[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def collect_sorted_rows(df: DataFrame, since: int = 0) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to epoch seconds minus `since`."""
    columns = [
        F.unix_seconds(name) - since if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return sort_nulls_last(map(tuple, df.select(*columns).collect()))


def sort_nulls_last(rows) -> list[tuple]:
    """Sort tuples, ordering None values last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


class FakeTopic:
    """A file-backed topic that tests publish messages to, one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder / "topic"
        self.folder.mkdir()
        self.topic = TopicFiles(spark, str(self.folder))
        self.progress = str(folder / "progress")
        self._next_offset = 0

    def deliver(self, *payloads: str | None, arrived: int = NOON) -> Path:
        """Write one file of messages with the given arrival time in epoch seconds."""
        offsets = range(self._next_offset, self._next_offset + len(payloads))
        self._next_offset = offsets.stop
        rows = [
            (0, offset, arrived * 1_000_000, text)
            for offset, text in zip(offsets, payloads)
        ]
        path = self.folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table("topic_messages", rows), path)
        return path

    def forget_last_commit(self, job_name: str) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
        commits_dir = Path(self.progress, job_name, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
