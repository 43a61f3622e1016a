"""Running totals that a streaming job maintains by appending partial aggregates per micro-batch."""

import dataclasses
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup_join
from clickloom.sinks.tables import Database, Layout

# Number of micro-batches between compactions of a date's partial aggregates to one row per key.
FOLD_EVERY = 30


@dataclasses.dataclass(frozen=True)
class MicroBatch:
    """Metadata for the micro-batch being written.

    After a restart, Spark replays the uncommitted batch under the same `name`. `may_repeat` is set
    only for the first batch of a resumed job, which may already be fully or partially written.
    """

    query_id: str
    number: int
    may_repeat: bool

    @property
    def name(self) -> str:
        """Unique batch name. A new checkpoint resets batch numbers but also gets a new query ID."""
        return f"{self.query_id}-{self.number}"


class PartsTable:
    """A date-partitioned table of partial aggregates, with one row per key and micro-batch.

    A batch writes only its own keys regardless of partition size, and may arrive arbitrarily late.
    `merge_aggs` combine the partial aggregates for a key; the remaining columns form the key.
    """

    def __init__(
        self, database: Database, layout: Layout, merge_aggs: Sequence[Column] = ()
    ):
        schema_ddl = f"delivery string, {layout.columns}"
        self._table = database.table(dataclasses.replace(layout, columns=schema_ddl))
        self._folds = merge_aggs
        metric_cols = self._table.read().agg(*merge_aggs).columns if merge_aggs else []
        self._keys = self._table.read().drop("delivery", *metric_cols).columns

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the merged totals, one row per key."""
        return self._fold(self._table.read(dates), self._keys)

    def parts_before(self, batch: MicroBatch, dates: Collection[str]) -> DataFrame:
        """Return partial aggregates for `dates` from earlier batches only, even during a replay."""
        return (
            self._table.read_for_update(dates)
            .filter(~_is_from_batch(batch))
            .drop("delivery")
        )

    def holds(self, batch: MicroBatch, dates: Collection[str]) -> bool:
        """Return whether a previous attempt of `batch` wrote any rows for `dates`."""
        return not self._parts_of(batch, dates).isEmpty()

    def add(
        self, partials_df: DataFrame, dates: Collection[str], batch: MicroBatch
    ) -> None:
        """Append a batch's partial aggregates. A replay appends only the missing keys.

        `partials_df` must have one row per key, all within `dates`.
        """
        if not dates:
            return
        if (batch.number + 1) % FOLD_EVERY == 0:
            self._fold_earlier_parts(batch, dates)
        if batch.may_repeat:
            existing_df = self._parts_of(batch, dates)
            partials_df = lookup_join(
                partials_df, existing_df.select(*self._keys), self._keys, "left_anti"
            )
        self._table.append(partials_df.withColumn("delivery", F.lit(batch.name)))

    def _parts_of(self, batch: MicroBatch, dates: Collection[str]) -> DataFrame:
        self._table.register_partitions()
        return self._table.read_for_update(dates).filter(_is_from_batch(batch))

    def _fold_earlier_parts(self, batch: MicroBatch, dates: Collection[str]) -> None:
        """Compact earlier batches. Only the latest can be replayed, so only it keeps its name."""
        current_batch_name = F.when(_is_from_batch(batch), F.col("delivery"))
        existing_df = self._table.read_for_update(dates).withColumn(
            "delivery", current_batch_name
        )
        self._table.rewrite(self._fold(existing_df, [*self._keys, "delivery"]))

    def _fold(self, partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self._folds:
            return partials_df.select(*keys).distinct()
        return partials_df.groupBy(*keys).agg(*self._folds)


def _is_from_batch(batch: MicroBatch) -> Column:
    return F.col("delivery").eqNullSafe(batch.name)
