"""Commit log that tracks which dates have been merged into a table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sinks.tables import Database, Layout


class MergedTable:
    """An incrementally merged table, with a log of the merged dates and their checksums.

    Each merge gets a sequential `merge_number`, written first to the log and then to the table. If
    a merge fails between the two writes, its log entries are ignored and the next merge overwrites
    them.
    """

    def __init__(self, database: Database, layout: Layout):
        self.table = database.table(layout)
        log_ddl = "event_date string, checksum bigint, merge_number int"
        self._log = database.table(
            Layout(f"{layout.name}_merges", log_ddl, ("merge_number",))
        )

    def merged_dates(self, current_df: DataFrame) -> dict[str, int]:
        """Return the latest checksum for each date merged into the table state `current_df`."""
        committed_df = self._log.read().filter(
            F.col("merge_number") <= _max_merge_number(current_df)
        )
        latest_df = committed_df.groupBy("event_date").agg(
            F.max_by("checksum", "merge_number")
        )
        return dict(latest_df.collect())

    def commit(
        self, current_df: DataFrame, merged_df: DataFrame, source_df: DataFrame
    ) -> None:
        """Log the daily checksums of `source_df`, then replace `current_df` with `merged_df`."""
        merge_number = F.lit(_max_merge_number(current_df) + 1)
        self._log.replace(
            _compute_daily_checksums(source_df).withColumn("merge_number", merge_number)
        )
        self.table.rewrite(merged_df.withColumn("merge_number", merge_number))

    def differs(
        self, current_df: DataFrame, source_df: DataFrame, dates: Collection[str]
    ) -> bool:
        """Return whether the source checksum differs from the logged one for any of `dates`."""
        merged_checksums = self.merged_dates(current_df)
        source_checksums = dict(
            _compute_daily_checksums(
                source_df.filter(F.col("event_date").isin(list(dates)))
            ).collect()
        )
        return any(
            merged_checksums.get(date) != source_checksums.get(date) for date in dates
        )


def _max_merge_number(df: DataFrame) -> int:
    return df.agg(F.max("merge_number")).first()[0] or 0


def _compute_daily_checksums(distinct_df: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*sorted(distinct_df.columns))
    return distinct_df.groupBy("event_date").agg(F.bit_xor(row_hash).alias("checksum"))
