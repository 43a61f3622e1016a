"""Readers for JSON Lines dumps and CSV reports partitioned as `event_date=<date>`."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 CSV with whitespace preserved. An empty field is null and "" is an empty string.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under `path` as raw (raw_json, event_date) rows.

    Lines are not parsed here, so a malformed line cannot affect others, and they go through the
    same cleaning as topic messages. Compression is detected from the file extension.
    """
    lines_df = spark.read.schema("raw_json string, event_date string").text(path)
    # With no partition directories, Spark would treat `event_date` as a data column and fail.
    return _restore_empty_event_date(
        lines_df if lines_df.inputFiles() else lines_df.limit(0)
    )


def read_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the CSV files under `path` using `schema_ddl` plus the `event_date` partition column."""
    # By default Spark reads both an empty field and "" as null. Setting `nullValue` to a sentinel
    # that no file contains means only empty fields become null.
    options = CSV_DIALECT | {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(f"{schema_ddl}, event_date string").options(**options)
    return _restore_empty_event_date(reader.csv(path))


def _restore_empty_event_date(df: DataFrame) -> DataFrame:
    """Convert null `event_date` values back to empty strings.

    Spark writes empty strings to the null partition, and the original dates are never null.
    """
    return df.withColumn("event_date", F.coalesce("event_date", F.lit("")))
