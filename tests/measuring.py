"""Collect Spark task memory and shuffle metrics for a block of test code from an event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class TaskUsage:
    """Task and stage metrics aggregated from a Spark event log.

    `task_bytes` is the highest peak execution memory (for aggregation or sorting) of any task.
    `task_rows` is the most shuffle records written by any task that used execution memory.
    """

    task_bytes: int = 0
    task_rows: int = 0
    broadcasts: int = 0
    hashed_joins: int = 0
    rows_read: int = 0
    shuffled_bytes: int = 0
    shuffled_rows_by_stage: Counter = field(default_factory=Counter)

    def add(self, event: dict) -> None:
        """Update the metrics from one event log entry."""
        if event["Event"] == "SparkListenerStageCompleted":
            scopes = (rdd.get("Scope", "") for rdd in event["Stage Info"]["RDD Info"])
            self.broadcasts += any("BroadcastExchange" in scope for scope in scopes)
            metric_names = (
                metric.get("Name") for metric in event["Stage Info"]["Accumulables"]
            )
            self.hashed_joins += "data size of build side" in metric_names
        if task_metrics := event.get("Task Metrics"):
            self.rows_read += task_metrics["Input Metrics"]["Records Read"]
            shuffled_rows = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.shuffled_rows_by_stage[event["Stage ID"]] += shuffled_rows
            self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            if peak_memory := task_metrics["Peak Execution Memory"]:
                self.task_bytes = max(self.task_bytes, peak_memory)
                self.task_rows = max(self.task_rows, shuffled_rows)


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskUsage]:
    """Yield a `TaskUsage` for the jobs run in a `with` block, populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    usage = TaskUsage()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield usage
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            usage.add(json.loads(line))
