"""Compact the small files that appends leave in a table's date partitions."""

from collections.abc import Collection
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sinks.tables import Table

TARGET_FILE_BYTES = 128 << 20
# Assign rows to files in contiguous blocks, because adjacent rows compress better together.
_BLOCK_ROWS = 256


class PartitionFileStats(NamedTuple):
    """File statistics for one date partition."""

    files: int
    rows: int
    size: int
    largest: int


class CompactionReport(NamedTuple):
    """File and row counts for one date partition, before and after compaction."""

    date: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_finished_days(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionReport]:
    """Compact every date partition except the latest, which may still be receiving writes."""
    return compact_days(
        table, sorted(date for (date,) in table.partitions())[:-1], target_bytes
    )


def compact_days(
    table: Table, dates: Collection[str], target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionReport]:
    """Rewrite the `dates` partitions into files of about `target_bytes` and return a report for each.

    A partition is skipped if its files average at least half the target size and none exceeds
    twice the target. An interrupted run is completed by the table's next writer.
    """
    stats_before = _collect_file_stats(table, dates)
    target_file_counts = {
        date: ceil(stats.size / target_bytes)
        for date, stats in stats_before.items()
        if stats.files > ceil(2 * stats.size / target_bytes)
        or stats.largest > 2 * target_bytes
    }
    stats_after = stats_before
    if target_file_counts:
        total_files = sum(target_file_counts.values())
        assigned_df = _with_file_number(table, target_file_counts)
        table.rewrite(
            assigned_df, arrange=lambda df: df.repartitionById(total_files, "_file")
        )
        stats_after = stats_before | _collect_file_stats(table, target_file_counts)
    return [
        CompactionReport(date, *stats_before[date][:2], *stats_after[date][:2])
        for date in sorted(stats_before)
    ]


def _collect_file_stats(
    table: Table, dates: Collection[str]
) -> dict[str, PartitionFileStats]:
    date = F.col(table.layout.partition_by[0]).cast("string").alias("date")
    file_size = F.col("_metadata.file_size").alias("size")
    metadata_df = table.read_for_update(dates).select(
        date, "_metadata.file_name", file_size
    )
    file_stats = metadata_df.groupBy(*metadata_df.columns).count()
    partition_stats = file_stats.groupBy("date").agg(
        F.count("*"), F.sum("count"), F.sum("size"), F.max("size")
    )
    return {
        date: PartitionFileStats(*stats) for date, *stats in partition_stats.collect()
    }


def _with_file_number(table: Table, target_file_counts: dict[str, int]) -> DataFrame:
    """Read the given dates and add `_file`, an output file index that is unique across dates."""
    date = F.col(table.layout.partition_by[0]).cast("string")
    date_index = F.array_position(F.lit(list(target_file_counts)), date) - 1
    file_offset = F.lit([0, *accumulate(target_file_counts.values())])[date_index]
    file_count = F.lit(list(target_file_counts.values()))[date_index]
    block_hash = F.hash(
        "_metadata.file_name", F.floor(F.col("_metadata.row_index") / _BLOCK_ROWS)
    )
    return table.read_for_update(target_file_counts).withColumn(
        "_file", file_offset + F.pmod(block_hash, file_count)
    )
