"""Summaries by event date that stay exact with late-arriving data."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import cached
from clickloom.sinks.tables import Table


@dataclass(frozen=True)
class LedgerSummary:
    """A summary table, partitioned by `own_date`, and the ledger that it can be rebuilt from.

    Distinct user counts are not additive, so the ledger stores each load's contribution per user.
    It is partitioned by `own_date` and then by load, so a merge reads only the affected dates and
    rerunning a load overwrites its entries.
    """

    ledger: Table
    summary: Table
    summarize: Callable[[DataFrame], DataFrame]

    def merge(self, entries_df: DataFrame, loads: Collection[str]) -> list[str]:
        """Replace the entries for `loads`, refresh the summary and return the affected dates."""
        date_col, load_col = self.ledger.layout.partition_by
        old_partitions = {
            partition for partition in self.ledger.partitions() if partition[1] in loads
        }
        with cached(entries_df):
            new_partitions = set(
                map(tuple, entries_df.select(date_col, load_col).distinct().collect())
            )
            affected_dates = sorted(
                {own_date for own_date, _ in new_partitions | old_partitions}
            )
            if affected_dates:
                other_loads_df = self.ledger.read(affected_dates).filter(
                    ~F.col(load_col).isin(*loads)
                )
                self.summary.replace(
                    self.summarize(entries_df.unionByName(other_loads_df)),
                    affected_dates,
                )
                self.ledger.replace(entries_df)
                self.ledger.clear(old_partitions - new_partitions)
        return affected_dates
