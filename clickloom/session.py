"""Spark session setup and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Each streaming query has its own session. With artifact isolation, each would recompile its code.
SHARED_CLASS_LOADER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_DEFAULTS = {
    # Results never depend on the session time zone; UTC just makes printed times match stored ones.
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding carries the statistics that let readers skip row groups by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **SHARED_CLASS_LOADER_SETTINGS,
}

# Opening files and listing directories is cheap locally, so small inputs can use all cores.
LOCAL_MODE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# Compressed events expand 10-20x in a task's hash tables and sort buffers.
TASK_BYTES = 16 << 20
TASK_ROWS = 500_000
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per session and config key: the active overrides, newest first, followed by the original value.
_scoped_values: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_scopes_lock = Lock()


def build_session(
    app_name: str,
    master: str | None = None,
    enable_hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Values from `settings` or `spark-submit` override the defaults.

    With `enable_hive`, tables are registered in the cluster's configured Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()

    defaults = SESSION_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    if is_local_mode(spark):
        defaults |= LOCAL_MODE_DEFAULTS
    for key, value in filter_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or, if unset, enough to use all cores."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return num_partitions
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local_mode(spark) else max(num_partitions, 2 * num_cores)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore the previous values on exit.

    Scopes may overlap across threads. A setting's original value is restored only when the last
    scope that overrides it exits.
    """
    applied = {}
    try:
        with _scopes_lock:
            value_stacks = _scoped_values.setdefault(spark, {})
            for key, value in settings.items():
                value_stacks.setdefault(key, [spark.conf.get(key, None)]).insert(
                    0, value
                )
                applied[key] = value
                _set_or_unset_conf(spark, key, value)
        yield
    finally:
        with _scopes_lock:
            for key, value in applied.items():
                value_stacks[key].remove(value)
                _set_or_unset_conf(spark, key, value_stacks[key][0])
                if len(value_stacks[key]) == 1:
                    del value_stacks[key]


def small_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partitions at about `TASK_BYTES`, keeping lower session limits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
        for key in _PARTITION_SIZE_KEYS
    }


@contextmanager
def small_tasks(source_df: DataFrame, row_count: int | None = None) -> Iterator[None]:
    """Bound task size inside a `with` block by scaling the partition count with `source_df`.

    Intended for steps that hold most of a partition in memory. Triggers a count of `source_df`
    unless `row_count` is given. Session settings that yield even smaller tasks are preserved.
    """
    spark = source_df.sparkSession
    min_partitions = int(
        spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        or get_shuffle_partitions(spark)
    )
    settings = small_partition_settings(spark)
    row_count = source_df.count() if row_count is None else row_count
    settings[_INITIAL_PARTITION_NUM_KEY] = str(
        max(min_partitions, row_count // TASK_ROWS)
    )
    with scoped_settings(spark, settings):
        yield


def _set_or_unset_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
