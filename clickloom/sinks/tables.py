"""Partitioned Parquet tables in the Spark catalog, with retry-safe writes."""

import re
import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.folders import Folder, ScratchDirectory
from clickloom.operators.joins import lookup_join
from clickloom.scratch import cached, create_scratch_folder
from clickloom.session import (
    scoped_settings,
    get_shuffle_partitions,
    small_partition_settings,
)

PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming disables adaptive query execution (AQE), but micro-batch writes are batch jobs.
    "spark.sql.adaptive.enabled": "true",
    # Write cost depends more on file count than size, so don't coalesce small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
# An open Parquet writer buffers rows compressed, whereas a sort holds them uncompressed. Each
# writer has its own buffers, so past this limit Spark falls back to sorting the remaining rows.
MAX_OPEN_PARTITIONS = 16
# Spark writes empty strings to the null partition. Partition keys are never null, so it means "".
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    `columns` is a DDL schema that ends with the `partition_by` columns. `regroup` rebalances rows
    by partition before a write, producing a few evenly sized files per partition. Tables whose
    input is already clustered by partition can skip that shuffle. `bucket_by` buckets the table by
    a column, so it can be joined on that column without being shuffled. With `direct_write`, each
    task keeps one writer open per partition instead of sorting its rows by partition.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    regroup: bool = False
    bucket_by: str | None = None
    direct_write: bool = False


class Database:
    """A catalog database whose tables are stored under one directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        """Create the database if missing, at `location` or in Spark's warehouse directory."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        if location:
            self.folder = Folder(spark, location)
            statement = f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :folder"
            spark.sql(statement, {"folder": self.folder.uri})
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
            self.folder = Folder(spark, spark.catalog.getDatabase(name).locationUri)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Database":
        """Create an empty database in shared storage whose files are deleted on application exit."""
        scratch_dir = create_scratch_folder(spark, label)
        return cls(spark, scratch_dir.name, scratch_dir.uri)

    def table(self, layout: Layout) -> "Table":
        """Open a table, creating it if missing. Existing tables and files are preserved."""
        return Table(self, layout)

    def existing_table(self, name: str) -> "Table":
        """Open an existing table using the schema and partitioning recorded in the catalog."""
        columns = self.spark.catalog.listColumns(f"`{self.name}`.`{name}`")
        schema_ddl = ", ".join(
            f"`{column.name}` {column.dataType}" for column in columns
        )
        partition_by = tuple(column.name for column in columns if column.isPartition)
        return self.table(Layout(name, schema_ddl, partition_by))


class Table:
    """A single-writer table. Partitions are selected by their first partition column's value.

    Jobs may open the same table with different layouts. The schema then evolves to the union of
    their columns, and columns that a writer does not know about are filled with nulls.
    """

    def __init__(self, database: Database, layout: Layout):
        self._spark = database.spark
        self._folder = database.folder / layout.name
        self._staging = database.folder / f"_staged/{layout.name}"
        self._declared = StructType.fromDDL(layout.columns)
        self.layout = layout
        self.name = f"`{database.name}`.`{layout.name}`"
        if self._spark.catalog.tableExists(self.name):
            self._add_missing_columns()
        else:
            self._create(self._folder)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the columns declared in the layout, optionally filtered to `partitions`."""
        return self._stored_rows(partitions).select(*self._declared.names)

    def read_for_update(self, partitions: Collection | None = None) -> DataFrame:
        """Recover any interrupted rewrite, then read all columns. For use by the table's writer."""
        self._finish_interrupted_rewrite()
        return self._stored_rows(partitions)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of every partition registered in the catalog, including empty ones."""
        paths = (
            row[0] for row in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        encoded = (
            [segment.split("=", 1)[1] for segment in path.split("/")] for path in paths
        )
        return [
            tuple(unquote(v.replace(_NULL_PARTITION, "")) for v in values)
            for values in encoded
        ]

    def append(self, rows: DataFrame) -> int:
        """Append `rows` and return the number of rows written."""
        self._finish_interrupted_rewrite()
        return self._write(rows, overwrite=False)

    def replace(self, rows: DataFrame, partitions: Collection = ()) -> int:
        """Overwrite the partitions present in `rows` and return the number of rows written.

        Any listed `partitions` that receive no rows are truncated. All others are left unchanged.
        """
        self._finish_interrupted_rewrite()
        return self._write(rows, overwrite=True, partitions=partitions)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection = (),
        arrange: DataFrameTransform | None = None,
    ) -> int:
        """Like `replace`, but for rows derived from the partitions being overwritten.

        A failure mid-overwrite would lose the source data, so the rows are first written to a
        staging directory that the next writer can recover from. Derive `rows` from
        `read_for_update`. `arrange` repartitions the staged rows for the final write.
        """
        staging_dir = self._stage(rows)
        row_count = self._publish(staging_dir, partitions, arrange)
        staging_dir.remove()
        return row_count

    def rewrite_and_keep(self, rows: DataFrame) -> DataFrame:
        """Like `rewrite`, but return the staged rows, which are retained until application exit."""
        staging_dir = self._stage(rows)
        self._publish(staging_dir)
        staging_dir.mark("published")
        staging_dir.remove_on_exit()
        return self._spark.read.schema(rows.schema).parquet(staging_dir.uri)

    def clear(self, partitions: Iterable[Sequence[str]]) -> None:
        """Truncate `partitions`, each specified by the values of all partition columns."""
        partition_cols = self.layout.partition_by
        partition_spec = ", ".join(f"{key} = :{key}" for key in partition_cols)
        statement = (
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) TABLE {{rows}}"
        )
        for values in partitions:
            empty_df = (
                self._spark.createDataFrame([], self._schema)
                .drop(*partition_cols)
                .limit(0)
            )
            params = {
                key: None if value == "" else value
                for key, value in zip(partition_cols, values)
            }
            self._spark.sql(statement, params, rows=empty_df)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or update rows by `keys`, rewriting only the partitions in `updates_df`."""
        with cached(updates_df):
            affected_partitions = collect_partition_values(
                updates_df, self.layout.partition_by[0]
            )
            if affected_partitions:
                existing_df = self.read_for_update(affected_partitions)
                unchanged_df = lookup_join(
                    existing_df, updates_df.select(*keys), keys, "left_anti"
                )
                self.rewrite(updates_df.unionByName(unchanged_df))

    def register_partitions(self) -> None:
        """Register partitions that exist in storage but are missing from the catalog."""
        self._spark.catalog.recoverPartitions(self.name)

    def _create(self, table_dir: Folder) -> None:
        partition_by = ", ".join(self.layout.partition_by)
        needs_partition_recovery = partition_by and table_dir.exists()
        bucket_by = self.layout.bucket_by
        table_dir.make()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layout.columns}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            + (f"PARTITIONED BY ({partition_by}) " if partition_by else "")
            + (
                f"CLUSTERED BY ({bucket_by}) INTO {_buckets(table_dir)} BUCKETS "
                if bucket_by
                else ""
            )
            + "LOCATION :folder",
            {"folder": table_dir.uri},
        )
        if needs_partition_recovery:
            self.register_partitions()

    def _add_missing_columns(self) -> None:
        existing_cols = self._schema.names
        missing = StructType(
            [column for column in self._declared if column.name not in existing_cols]
        )
        if missing.fields:
            self._spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})")

    @property
    def _schema(self) -> StructType:
        return self._spark.table(self.name).schema

    def _stored_rows(self, partitions: Collection | None) -> DataFrame:
        rows = self._spark.table(self.name)
        partition_cols = self.layout.partition_by
        fill_cols = (
            partition_cols
            if partitions is None or "" in partitions
            else partition_cols[1:]
        )
        if fill_cols:
            rows = rows.fillna("", list(fill_cols))
        return (
            rows
            if partitions is None
            else rows.filter(F.col(partition_cols[0]).isin(list(partitions)))
        )

    def _write(
        self,
        rows: DataFrame,
        overwrite: bool,
        partitions: Collection = (),
        arrange: DataFrameTransform | None = None,
    ) -> int:
        layout, observation = self.layout, Observation()
        metrics = [F.count("*").alias("rows")]
        if partitions:
            metrics.append(F.collect_set(layout.partition_by[0]).alias("partitions"))
        # Spark drops the rebalance hint unless AQE is enabled at the time the hint is added.
        with scoped_settings(rows.sparkSession, self._write_settings(partitions)):
            rows = self._in_stored_columns((arrange or self._arrange)(rows))
            rows = rows.observe(observation, *metrics)
            if layout.sort_by:
                rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
            rows.write.insertInto(self.name, overwrite=overwrite)
        self._spark.catalog.refreshTable(self.name)
        self._empty(set(partitions) - set(observation.get.get("partitions", ())))
        return observation.get.get("rows", 0)

    def _in_stored_columns(self, rows: DataFrame) -> DataFrame:
        known_cols = {*self._declared.names, *rows.columns}
        table_cols = self._schema.names
        return rows.select(
            *(
                name if name in known_cols else F.lit(None).alias(name)
                for name in table_cols
            )
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        if self.layout.bucket_by:
            return rows.repartition(_buckets(self._folder), self.layout.bucket_by)
        return (
            rows.hint("rebalance", *self.layout.partition_by)
            if self.layout.regroup
            else rows
        )

    def _write_settings(self, partitions: Collection) -> dict[str, str]:
        settings = dict(PARTITIONED_WRITE_SETTINGS)
        if self.layout.direct_write:
            settings["spark.sql.maxConcurrentOutputFileWriters"] = str(
                MAX_OPEN_PARTITIONS
            )
            # Keep tasks small if they could hit the writer limit and fall back to sorting.
            if not partitions or len(partitions) >= MAX_OPEN_PARTITIONS:
                settings |= small_partition_settings(self._spark)
        # With Hadoop's fixed attempt ID, a commit would also publish files left by a killed write.
        settings["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        if self._spark.conf.get("spark.sql.catalogImplementation") == "hive":
            settings["hive.exec.dynamic.partition.mode"] = "nonstrict"
        return settings

    def _empty(self, partitions: Collection) -> None:
        """Truncate any of `partitions` that contain rows."""
        if partitions:
            self.clear(
                self.read(partitions)
                .select(*self.layout.partition_by)
                .distinct()
                .collect()
            )

    def _stage(self, rows: DataFrame) -> ScratchDirectory:
        self._finish_interrupted_rewrite()
        staging_dir = ScratchDirectory(self._spark, self._staging.uri, "rows")
        with scoped_settings(rows.sparkSession, PARTITIONED_WRITE_SETTINGS):
            rows.write.mode("append").parquet(staging_dir.uri)
        staging_dir.mark("complete")
        return staging_dir

    def _publish(
        self,
        staging_dir: Folder,
        partitions: Collection = (),
        arrange: DataFrameTransform | None = None,
    ) -> int:
        return self._write(
            self._spark.read.parquet(staging_dir.uri), True, partitions, arrange
        )

    def _finish_interrupted_rewrite(self) -> None:
        """Publish rows staged by an interrupted run. Its directory is marked, not deleted."""
        for staging_dir in self._staging.children():
            if staging_dir.is_marked("complete") and not staging_dir.is_marked(
                "published"
            ):
                self._publish(staging_dir)
                staging_dir.mark("published")


def collect_partition_values(rows: DataFrame, column: str = "event_date") -> list:
    """Collect the sorted distinct values of a date column (at most one per calendar day)."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _buckets(table_dir: Folder) -> int:
    """Get or initialize the bucket count, stored with the data since it may outlive the catalog."""
    metadata_dir = table_dir / "_buckets"
    if not metadata_dir.children():
        (metadata_dir / str(get_shuffle_partitions(table_dir.spark))).make()
    return int(metadata_dir.children()[0].name)
