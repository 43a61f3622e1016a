"""Data quality checks and repairs for the raw layer."""

import logging
from string import whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.messages import (
    EVENT_COLUMNS,
    MESSAGE_FIELDS,
    infer_field_types,
    has_valid_timestamp,
    is_valid,
    parse_user_id_lenient,
    parse_messages,
    rejection_reason,
)
from clickloom.plans import layers
from clickloom.scratch import cached
from clickloom.sinks.tables import Database, Layout, Table, collect_partition_values

log = logging.getLogger(__name__)

QUALITY_REPORT = Layout(
    "dq_daily_report",
    "raw_rows bigint, valid_rows bigint, rejected_rows bigint, no_video_rows bigint, "
    "no_time_rows bigint, repeated_rows bigint, passed boolean, event_date string",
    layers.BY_LOAD_DATE,
)
QUARANTINE = Layout(
    "dq_quarantine",
    "raw_json string, reason string, event_date string",
    layers.BY_LOAD_DATE,
    regroup=True,
)


def count_raw_copies(raw: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct payload per date, using exact string comparison."""
    return raw.groupBy("event_date", "raw_json").agg(F.count("*").alias("copies"))


class QualityThresholds(NamedTuple):
    """Maximum allowed percentages of rejected and duplicate rows per day."""

    rejected_rows: int = 5
    repeated_rows: int = 10

    def exceeded(self) -> Column:
        """Return an array column naming the thresholds that a quality report row exceeds."""
        failed_checks = (
            F.when(F.col(name) * 100 > F.col("raw_rows") * percent, name)
            for name, percent in self._asdict().items()
        )
        return F.array_compact(F.array(*failed_checks))


def build_quality_report(
    raw: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return rejected, incomplete and duplicate row counts per date, with a `passed` flag.

    A high duplicate count indicates that a load ran twice. Each distinct payload is parsed once.
    """

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    report = (
        parse_messages(count_raw_copies(raw), "raw_json", keep=["event_date", "copies"])
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_rows_where(is_valid()).alias("valid_rows"),
            count_rows_where(~is_valid()).alias("rejected_rows"),
            count_rows_where(is_valid() & F.col("video_id").isNull()).alias(
                "no_video_rows"
            ),
            count_rows_where(is_valid() & ~has_valid_timestamp()).alias("no_time_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )
    return report.withColumn("passed", F.size(thresholds.exceeded()) == 0)


def clean_with_quarantine(database: Database, raw: DataFrame) -> Table:
    """Overwrite the detail and quarantine partitions for the dates in `raw`.

    Returns the quarantine table. Every raw row goes to exactly one of the two tables. Payloads are
    parsed once, and `raw_json` is cached between the two writes only for rejected rows.
    """
    dates = collect_partition_values(raw)
    parsed = parse_messages(
        raw, "raw_json", keep=["event_date", "raw_json"]
    ).withColumns(
        {
            "reason": rejection_reason(),
            "raw_json": F.when(~is_valid(), F.col("raw_json")),
        }
    )
    quarantine = database.table(QUARANTINE)
    with cached(parsed):
        rejected_count = quarantine.replace(
            parsed.filter(F.col("reason").isNotNull()), dates
        )
        valid_count = database.table(layers.DETAIL).replace(
            layers.to_detail_rows(parsed), dates
        )
    log.info(
        "stored %d valid events and quarantined %d rows", valid_count, rejected_count
    )
    return quarantine


def repair_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected rows that can be repaired unambiguously, with their recovered events.

    Handles quoted user IDs, the field name `userId`, and actions with surrounding whitespace or
    incorrect case. Exporting the result produces well-formed messages that can be replayed.
    """
    action = F.lower(F.btrim("action", F.lit(whitespace)))
    repaired_columns = {
        "user_id": parse_user_id_lenient(F.col("raw_json")),
        "action": action,
    }
    return (
        parse_messages(raw, "raw_json", keep=["event_date", "raw_json"])
        .filter(~is_valid())
        .withColumns(repaired_columns)
        .filter(is_valid())
        .select("event_date", "raw_json", *EVENT_COLUMNS)
    )


def schema_drift(raw: DataFrame) -> DataFrame:
    """Count rows by date, top-level field and JSON type.

    Payloads that are not JSON objects are counted as `unreadable` with a null field name.
    """
    unreadable = F.struct(
        F.lit(None).cast("string").alias("field_name"),
        F.lit("unreadable").alias("json_type"),
    )
    fields = F.coalesce(infer_field_types(F.col("raw_json")), F.array(unreadable))
    is_declared = F.coalesce(F.col("field_name").isin(*MESSAGE_FIELDS), F.lit(False))
    return (
        raw.select("event_date", F.inline(fields))
        .groupBy("event_date", "field_name", "json_type")
        .agg(is_declared.alias("declared"), F.count("*").alias("row_count"))
    )


def remove_repeats(raw_table: Table, dates: list[str] | None = None) -> DataFrame:
    """Deduplicate payloads within each of `dates` and return them with their original `copies`.

    Events have no ID, so legitimately identical events are collapsed along with resent ones.
    Prefer rerunning the day while the topic still retains its messages.
    """
    payload_counts = raw_table.rewrite_and_keep(
        count_raw_copies(raw_table.read_for_update(dates))
    )
    removed_counts = payload_counts.groupBy("event_date").agg(
        F.sum(F.col("copies") - 1)
    )
    for event_date, row_count in sorted(removed_counts.collect()):
        log.info("removed %d repeated rows of %s", row_count, event_date)
    return payload_counts
