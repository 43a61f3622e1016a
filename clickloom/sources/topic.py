"""Batch and streaming readers for the event topic, backed by Kafka or Parquet files."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import Folder
from clickloom.functions.times import format_utc_date, is_on_dates, get_epoch_bounds

TOPIC_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload string"
)
POSITION_COLUMNS = ("partition_id", "msg_offset")
TOPIC_ORDER = ("arrived_at", *POSITION_COLUMNS)


def arrival_date() -> Column:
    """Return the `event_date` partition column: the UTC date the broker received the message."""
    return format_utc_date(F.col("arrived_at")).alias("event_date")


class Topic(ABC):
    """A source of messages with schema `TOPIC_SCHEMA`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages in the topic."""

    @abstractmethod
    def stream(self, checkpoint_dir: str, from_newest: bool = False) -> DataFrame:
        """Read the topic as a stream for the job that checkpoints under `checkpoint_dir`.

        With `from_newest`, skip messages that arrived before the job first started.
        """

    def read_days(self, dates: Collection[str]) -> DataFrame:
        """Read messages that arrived on the given UTC dates, adding the date as `event_date`."""
        messages = self._read_span(*get_epoch_bounds(dates))
        return messages.filter(is_on_dates(F.col("arrived_at"), dates)).select(
            "*", arrival_date()
        )

    def _read_span(self, start_epoch: int, end_epoch: int) -> DataFrame:
        """Read a superset of the messages that arrived in the given range of epoch seconds."""
        return self.read()


class TopicFiles(Topic):
    """A topic archived as Parquet, either a single file or a directory that receives new files."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        """`options` are passed to the file stream reader, for example `maxBytesPerTrigger`."""
        self._spark = spark
        self._path = path.rstrip("/")
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        return self._spark.read.schema(TOPIC_SCHEMA).parquet(self._path)

    def stream(self, checkpoint_dir: str, from_newest: bool = False) -> DataFrame:
        # A file stream accepts a single file only as a glob, so wrap the basename in braces.
        path_glob = re.sub(r"[^/]+$", r"{\g<0>}", self._path)
        reader = self._spark.readStream.schema(TOPIC_SCHEMA).options(**self._options)
        messages = reader.parquet(path_glob)
        if not from_newest:
            return messages
        initial_offsets = F.broadcast(self._offsets_at_first_start(checkpoint_dir))
        return (
            messages.join(initial_offsets, "partition_id", "left")
            .filter(
                F.col("last_offset").isNull()
                | (F.col("msg_offset") > F.col("last_offset"))
            )
            .drop("last_offset")
        )

    def _offsets_at_first_start(self, checkpoint_dir: str) -> DataFrame:
        """Return each partition's latest offset at first start, saved for reuse on restart."""
        offsets_dir = Folder(self._spark, checkpoint_dir) / "first_start"
        last_offset = F.max("msg_offset")
        if not offsets_dir.is_marked("complete"):
            offsets = (
                self.read().groupBy("partition_id").agg(last_offset.alias("msg_offset"))
            )
            offsets.write.mode("append").parquet(offsets_dir.uri)
            offsets_dir.mark("complete")
        # Deduplicate: a run that failed before writing the marker may also have appended offsets.
        offsets = self._spark.read.schema(
            "partition_id bigint, msg_offset bigint"
        ).parquet(offsets_dir.uri)
        return offsets.groupBy("partition_id").agg(last_offset.alias("last_offset"))


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    The topic should use `LogAppendTime` so that arrival timestamps come from the broker.
    """

    # By default, Spark reads each topic partition in a single task regardless of its size.
    MESSAGES_PER_TASK = 2_000_000
    MESSAGES_PER_LIVE_TASK = 100_000

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        """`options` configure the source: credentials, `minPartitions`, `maxOffsetsPerTrigger`."""
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        return self._load(self._spark.read, self.MESSAGES_PER_TASK)

    def stream(self, checkpoint_dir: str, from_newest: bool = False) -> DataFrame:
        return self._load(
            self._spark.readStream,
            self.MESSAGES_PER_LIVE_TASK,
            startingOffsets="latest" if from_newest else "earliest",
        )

    def _read_span(self, start_epoch: int, end_epoch: int) -> DataFrame:
        return self._load(
            self._spark.read,
            self.MESSAGES_PER_TASK,
            startingTimestamp=str(max(start_epoch, 0) * 1000),
            endingTimestamp=str(max(end_epoch, 0) * 1000),
            startingOffsetsByTimestampStrategy="latest",
        )

    def _load(self, reader, messages_per_task: int, **offset_options: str) -> DataFrame:
        options = (
            {"maxRecordsPerPartition": str(messages_per_task)}
            | self._options
            | offset_options
        )
        records = reader.format("kafka").options(**options).load()
        return records.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )
