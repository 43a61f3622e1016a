"""Data quality and table maintenance commands. A failed check exits with status 1."""

from argparse import Namespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.cli.live import LIVE_JOBS
from clickloom.cli.options import (
    add_command,
    add_database,
    add_day_folders,
    add_range,
    add_topic,
    get_database,
    dates_of,
    read_date_range,
    get_topic,
)
from clickloom.plans import audits, compaction, erasure, exports, gate, quality
from clickloom.plans.layers import DETAIL, RAW
from clickloom.plans.warehouse import Warehouse
from clickloom.scratch import cached
from clickloom.sinks.targets import with_date_partition
from clickloom.streaming.landing import LIVE_DETAIL, LIVE_RAW
from clickloom.streaming.live_job import AppendingJob

_LIVE_RESULT_LAYOUTS = [
    job.layout for job in LIVE_JOBS.values() if issubclass(job, AppendingJob)
]
APPENDED_TABLES = {
    layout.name: with_date_partition(layout)
    for layout in (LIVE_RAW, LIVE_DETAIL, *_LIVE_RESULT_LAYOUTS)
}


def add_commands(subparsers) -> None:
    """Register the data quality and maintenance subcommands."""
    for command in (check, calendar, reconcile_detail, quarantine, remove_repeats):
        add_command(subparsers, command, add_range, add_database)
    add_command(subparsers, reconcile, add_range, add_topic, add_database)
    for command in (mend, publish_checked):
        add_command(subparsers, command, add_range, add_database, add_day_folders)
    add_command(subparsers, erase, add_database).add_argument(
        "--users", required=True, metavar="PATH", help="Parquet with a column user_id"
    )
    parser = add_command(subparsers, compact, add_range, add_database)
    parser.add_argument("table", help="a table that is partitioned by date")
    parser.add_argument(
        "--file-mb", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Write and print the data quality report for the raw partitions in a date range."""
    dates = dates_of(args)
    report_table = get_database(spark, args).table(quality.QUALITY_REPORT)
    report_table.replace(
        quality.build_quality_report(read_date_range(spark, args, RAW)), dates
    )
    return _show_daily_report(
        report_table.read(dates), "event_date", is_fault=~F.col("passed")
    )


def publish_checked(spark: SparkSession, args: Namespace) -> int:
    """Run quality checks on raw partitions, then publish and export only the dates that pass."""
    database = get_database(spark, args)
    status_df = gate.publish_checked_days(database, dates_of(args), args.path)
    return _show_daily_report(
        status_df, "event_date", is_fault=F.col("status") == "held"
    )


def calendar(spark: SparkSession, args: Namespace) -> int:
    """Report missing, duplicated or incomplete daily loads in the detail layer."""
    audit_df = audits.audit_daily_loads(
        read_date_range(spark, args, DETAIL), dates_of(args)
    )
    return _show_daily_report(audit_df, "day", is_fault=F.col("status") != "ok")


def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the raw layer with the topic and report missing and surplus rows per date."""
    messages_df = get_topic(spark, args).read_days(dates_of(args))
    audit_df = audits.reconcile_raw_with_topic(
        messages_df, read_date_range(spark, args, RAW)
    )
    return _show_daily_report(audit_df, "event_date", is_fault=_has_row_mismatch())


def reconcile_detail(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the detail layer with raw and report missing and surplus rows per ingested date."""
    raw_df, detail_df = (read_date_range(spark, args, layer) for layer in (RAW, DETAIL))
    return _show_daily_report(
        audits.reconcile_detail_with_raw(raw_df, detail_df),
        "event_date",
        is_fault=_has_row_mismatch(),
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Rerun cleaning on raw partitions and quarantine invalid rows with their rejection reasons."""
    quality.clean_with_quarantine(
        get_database(spark, args), read_date_range(spark, args, RAW)
    )


def mend(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable rejected rows and export them as well-formed messages for replay."""
    repaired_df = quality.repair_rejected_rows(read_date_range(spark, args, RAW))
    exports.export_messages(repaired_df, args.path)


def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate raw messages in a date range and rebuild the downstream layers."""
    warehouse = Warehouse(get_database(spark, args))
    quality.remove_repeats(warehouse.raw, dates_of(args))
    warehouse.backfill(args.first, args.last)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by appends. The job writing to the table must be stopped."""
    database = get_database(spark, args)
    layout = APPENDED_TABLES.get(args.table)
    table = database.table(layout) if layout else database.existing_table(args.table)
    for day in compaction.compact_days(table, dates_of(args), args.file_mb << 20):
        print(day)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the raw and detail layers, and update the summaries and hot lists."""
    warehouse = Warehouse(get_database(spark, args))
    report_df = erasure.erase_users(warehouse, spark.read.parquet(args.users))
    _show_daily_report(report_df, "event_date", is_fault=F.lit(False))


def _has_row_mismatch() -> Column:
    return F.col("missing_rows") + F.col("surplus_rows") > 0


def _show_daily_report(report_df: DataFrame, day: str, is_fault: Column) -> int:
    with cached(report_df):
        row_count, failure_count = report_df.agg(
            F.count("*"), F.count_if(is_fault)
        ).first()
        report_df.orderBy(day).show(row_count)
    return 1 if failure_count else 0
