"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import ScratchDirectory
from clickloom.session import is_local_mode, scoped_settings

# Without this, a cached DataFrame keeps every shuffle partition, no matter how small it is.
_CACHE_REPARTITION_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# A checkpoint is never recomputed, so its shuffle files need not wait for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchDirectory:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = ScratchDirectory(spark, get_checkpoint_root(spark), label)
    scratch_dir.remove_on_exit()
    return scratch_dir


class IterationCheckpoint:
    """A DataFrame materialized to shared storage that a loop can release between iterations."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "step")
        with scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.mode("append").parquet(self._folder.uri)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.uri)

    def release(self) -> None:
        """Delete the checkpoint files. `self.rows` must not be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame backed by those files.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return IterationCheckpoint(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors for the duration of a `with` block.

    Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    with scoped_settings(rows.sparkSession, _CACHE_REPARTITION_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
