"""Date-partitioned file exports for consumers outside the warehouse.

Exports use dynamic partition overwrite, so only the dates present in the data are replaced.
"""

from pyspark.sql import DataFrame

from clickloom.session import scoped_settings, small_partition_settings
from clickloom.sinks.tables import PARTITIONED_WRITE_SETTINGS
from clickloom.sources.day_folders import CSV_DIALECT

# An open text writer only costs a buffer. Past this limit, Spark sorts the remaining rows by date.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


def write_json_lines(raw_df: DataFrame, path: str) -> None:
    """Write the single-line `raw_json` strings as UTF-8 text files, without a shuffle.

    Each task keeps one writer open per date, so it need not buffer rows for a sort. A task that
    hits the writer limit falls back to sorting, so task size is capped regardless of input size.
    """
    with scoped_settings(
        raw_df.sparkSession,
        _CONCURRENT_WRITER_SETTINGS | small_partition_settings(raw_df.sparkSession),
    ):
        _write_day_folders(raw_df.select("raw_json", "event_date"), path, "text", {})


def write_csv(report_df: DataFrame, path: str, order_by: str) -> None:
    """Write a report with few rows per date as one CSV file per date, sorted by `order_by`."""
    sorted_df = report_df.repartition("event_date").sortWithinPartitions(
        "event_date", order_by
    )
    _write_day_folders(sorted_df, path, "csv", CSV_DIALECT)


def _write_day_folders(
    df: DataFrame, path: str, file_format: str, options: dict[str, str]
) -> None:
    writer = df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    with scoped_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        writer.partitionBy("event_date").mode("overwrite").save(path)
