"""Append-only result tables for streaming jobs, in the catalog or in a SQL database.

A result table's `sort_by` columns form its key. The first is a time column, stored either as a
timestamp or as epoch seconds.
"""

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from clickloom.functions.times import epoch_to_utc_date
from clickloom.operators.joins import lookup_join
from clickloom.scratch import cached
from clickloom.session import scoped_settings
from clickloom.sinks.tables import Database, Layout

# A micro-batch must be written within seconds, so it uses smaller partitions than a nightly load.
_SMALL_PARTITION_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"
}


class DaySpan(NamedTuple):
    """The inclusive range of epoch seconds that a set of rows covers on one UTC date."""

    day: str
    first: int
    last: int


class ResultTable(ABC):
    """An append-only table that deduplicates replayed micro-batches by key."""

    def __init__(self, layout: Layout):
        self._key = layout.sort_by
        self._second = F.col(self._key[0]).cast("bigint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows in the table."""

    def add(self, df: DataFrame, may_repeat: bool | Column = True) -> None:
        """Append `df`, skipping rows flagged by `may_repeat` whose keys already exist.

        Only the time ranges of the flagged rows are read for this check. Retrying a partial write
        likewise appends only the missing rows.
        """
        if may_repeat is False:
            self._append(df)
            return
        with cached(df):
            by_date = df.filter(F.lit(may_repeat)).groupBy(
                epoch_to_utc_date(self._second).cast("string")
            )
            spans = by_date.agg(F.min(self._second), F.max(self._second)).collect()
            new_df = df
            if spans:
                existing_df = self._read_spans([DaySpan(*span) for span in spans])
                new_df = lookup_join(
                    df, existing_df.select(*self._key), self._key, "left_anti"
                )
            self._append(new_df)

    @abstractmethod
    def _append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""

    def _read_spans(self, spans: Sequence[DaySpan]) -> DataFrame:
        existing_df = self.read()
        return existing_df.filter(_within(existing_df.schema[self._key[0]], spans))


class Target(Protocol):
    """A storage backend for result tables."""

    def open(self, layout: Layout) -> ResultTable:
        """Open a table, creating it if missing."""


@dataclasses.dataclass(frozen=True)
class TableTarget:
    """Parquet tables partitioned by a derived `event_date`, the UTC date of the time column."""

    database: Database

    def open(self, layout: Layout) -> ResultTable:
        return _CatalogTable(self.database, layout)


def with_date_partition(layout: Layout) -> Layout:
    """Return `layout` with the `event_date` partition column that `TableTarget` uses."""
    schema_ddl = f"{layout.columns}, event_date string"
    return dataclasses.replace(layout, columns=schema_ddl, partition_by=("event_date",))


class _CatalogTable(ResultTable):
    def __init__(self, database: Database, layout: Layout):
        super().__init__(layout)
        self._table = database.table(with_date_partition(layout))

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, df: DataFrame) -> None:
        with scoped_settings(df.sparkSession, _SMALL_PARTITION_WRITE_SETTINGS):
            self._table.append(
                df.withColumn(
                    "event_date", epoch_to_utc_date(self._second).cast("string")
                )
            )

    def _read_spans(self, spans: Sequence[DaySpan]) -> DataFrame:
        # A previous write may have failed between committing a new partition and registering it.
        self._table.register_partitions()
        existing_df = self._table.read_for_update([span.day for span in spans])
        return existing_df.filter(_within(existing_df.schema[self._key[0]], spans))


def _within(time_field: StructField, spans: Sequence[DaySpan]) -> Column:
    """Build a predicate that checks whether `time_field` falls within any of `spans`.

    Splitting the spans in half recursively keeps the expression tree shallow.
    """
    if len(spans) > 1:
        return _within(time_field, spans[::2]) | _within(time_field, spans[1::2])
    ((_, min_epoch, max_epoch),) = spans
    start, end = (
        F.lit(epoch).cast(time_field.dataType) for epoch in (min_epoch, max_epoch + 1)
    )
    return (F.col(time_field.name) >= start) & (F.col(time_field.name) < end)
