"""Base classes for streaming jobs: checkpointing, state store settings and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import replace
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.folders import Folder
from clickloom.functions.messages import parse_messages
from clickloom.scratch import cached
from clickloom.session import (
    SHARED_CLASS_LOADER_SETTINGS,
    scoped_settings,
    get_shuffle_partitions,
    filter_unset_settings,
)
from clickloom.sinks.parts import MicroBatch, PartsTable
from clickloom.sinks.tables import Database, Layout, collect_partition_values
from clickloom.sinks.targets import Target
from clickloom.sources.topic import TOPIC_ORDER, Topic
from clickloom.streaming.event_clock import EventClock

STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **SHARED_CLASS_LOADER_SETTINGS,
}

# Opt-in settings for sessions that checkpoint to local disk, where Hadoop already checksums each
# file and Spark's default checkpoint file manager spawns shell commands on rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session's settings at startup, and must not pick up another job's.
_start_lock = Lock()


class StreamingJob(ABC):
    """A streaming query that reads the topic and stores its results.

    Checkpoints are saved under the job's `name`, so every job tracks its own offsets.
    """

    name: ClassVar[str]
    usual_interval: str = "1 minute"
    # Whether output waits for the watermark, and so may need a no-data micro-batch to be emitted.
    waits_for_clock: ClassVar[bool] = False
    settings: ClassVar[dict[str, str]] = {}

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch's output. Must be idempotent when `batch` is replayed."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the rows stored so far."""

    def start(
        self,
        topic: Topic,
        checkpoint_root: str,
        from_newest: bool = False,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint under `checkpoint_root`.

        `every` is the trigger interval, for example "10 seconds". Without it, the query processes
        all available messages and stops.
        """
        checkpoint_dir = f"{checkpoint_root}/{self.name}"
        output_df = self.transform(topic.stream(checkpoint_dir, from_newest))
        spark = output_df.sparkSession
        checkpoint = Folder(spark, f"{checkpoint_dir}/checkpoint")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            output_df.writeStream.option("checkpointLocation", checkpoint.uri)
            .foreachBatch(self._batch_writer(resumed=checkpoint.exists()))
            .trigger(**trigger)
        )
        with _start_lock, scoped_settings(spark, self._settings(spark)):
            return writer.start()

    def catch_up(
        self, topic: Topic, checkpoint_root: str, from_newest: bool = False
    ) -> None:
        """Process all available messages and block until the results are stored."""
        query = self.start(topic, checkpoint_root, from_newest)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _batch_writer(self, resumed: bool) -> Callable[[DataFrame, int], None]:
        may_be_replay = resumed

        def write_batch(df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store(df, MicroBatch(query_id, batch_id, may_be_replay))
            may_be_replay = False

        return write_batch

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults = STREAM_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
        }
        no_data_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(self.waits_for_clock)
        }
        return filter_unset_settings(spark, defaults) | no_data_settings | self.settings


class RunningTotalsJob(StreamingJob):
    """A streaming job that aggregates each micro-batch and adds the counts to stored totals."""

    layout: ClassVar[Layout]

    def __init__(self, database: Database):
        self._totals = PartsTable(database, self.layout, self._folds())

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        """Aggregate the micro-batch and add it to the totals.

        The totals are written before any other table, so a batch missing from them is new.
        Treating it as a replay would refresh each table and invalidate data cached from it.
        """
        with cached(self._count(df)) as counts:
            if dates := collect_partition_values(counts, self.layout.partition_by[0]):
                is_replay = batch.may_repeat and self._totals.holds(batch, dates)
                self._add(counts, dates, replace(batch, may_repeat=is_replay))

    @abstractmethod
    def _count(self, events: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def _folds(self) -> list[Column]:
        """Return the expressions that merge partial aggregates across micro-batches."""

    def _add(
        self, counts: DataFrame, dates: Collection[str], batch: MicroBatch
    ) -> None:
        self._totals.add(counts, dates, batch)


class VisitCountingJob(RunningTotalsJob):
    """A running totals job with an exact `uv`, counting a user only in their first batch per key.

    Batches are aggregated by `key` and `visit`, a string combining the key and the user ID. Visits
    from earlier batches are stored bucketed by that column, so the join never shuffles them.
    """

    key: ClassVar[tuple[str, ...]]
    visits_layout: ClassVar[Layout]

    def __init__(self, database: Database):
        super().__init__(database)
        self._visits = PartsTable(database, self.visits_layout)

    def _add(
        self, counts: DataFrame, dates: Collection[str], batch: MicroBatch
    ) -> None:
        seen_visits = self._visits.parts_before(batch, dates).select(
            "visit", F.lit(0).alias("uv")
        )
        with cached(
            counts.join(seen_visits, "visit", "left").fillna({"uv": 1})
        ) as visits:
            self._totals.add(
                visits.groupBy(*self.key).agg(*self._folds()), dates, batch
            )
            self._visits.add(visits.filter(F.col("uv") == 1), dates, batch)


class AppendingJob(StreamingJob):
    """A streaming job that appends to a single target table. Rows are final once emitted."""

    layout: ClassVar[Layout]

    def __init__(self, target: Target):
        self._table = target.open(self.layout)

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        self._table.add(df, batch.may_repeat)

    def results(self) -> DataFrame:
        return self._table.read().drop("event_date")


class EventTimeJob(AppendingJob):
    """An append-only job that uses event time."""

    clock = EventClock()

    def __init__(self, target: Target, clock: EventClock | None = None):
        super().__init__(target)
        self.clock = clock or self.clock

    def _events(self, messages: DataFrame, condition: Column) -> DataFrame:
        """Return parsed events that match `condition` and pass the clock's timestamp checks."""
        events = parse_messages(messages, "payload", keep=TOPIC_ORDER)
        return events.filter(condition & self.clock.trusts())
