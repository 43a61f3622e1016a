"""Commands that load and export the warehouse."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clickloom.analytics import estimates
from clickloom.cli.options import (
    add_command,
    add_database,
    add_date,
    add_day_folders,
    add_range,
    add_topic,
    get_database,
    dates_of,
    read_date_range,
    get_topic,
)
from clickloom.plans import exports, layers, window_rebuild
from clickloom.plans.incremental import EventDaySummary, VideoTotals
from clickloom.plans.user_status import UserStatusHistory
from clickloom.plans.warehouse import Warehouse
from clickloom.sources.day_folders import read_json_lines


def add_commands(subparsers) -> None:
    """Register the warehouse subcommands."""
    add_command(subparsers, daily, add_date, add_topic, add_database).add_argument(
        "--append-raw",
        action="store_true",
        help="keep the raw rows that the date already has",
    )
    add_command(subparsers, land, add_date, add_topic, add_database)
    add_command(subparsers, merge, add_date, add_database)
    add_command(subparsers, backfill, add_range, add_database)
    add_command(subparsers, publish, add_range, add_database)
    add_command(subparsers, load_files, add_database, add_day_folders)
    for command in (export_messages, export_report):
        add_command(subparsers, command, add_range, add_database, add_day_folders)
    parser = add_command(subparsers, rebuild_windows, add_range, add_database)
    parser.add_argument(
        "--widths",
        type=int,
        nargs="+",
        default=window_rebuild.DASHBOARD_WIDTHS,
        metavar="SECONDS",
    )
    parser.set_defaults(check=_validate_window_widths)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Process one day of messages through all four layers and print its hot list."""
    warehouse = Warehouse(get_database(spark, args))
    warehouse.run_day(get_topic(spark, args), args.date, args.append_raw)
    warehouse.hot_videos([args.date]).show(truncate=False)


def land(spark: SparkSession, args: Namespace) -> None:
    """Append one day of messages to the raw layer."""
    Warehouse(get_database(spark, args)).append_day(get_topic(spark, args), args.date)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the downstream layers from the raw partitions in a date range."""
    Warehouse(get_database(spark, args)).backfill(args.first, args.last)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build summaries and hot lists from detail partitions written by a streaming job."""
    Warehouse(get_database(spark, args)).publish(dates_of(args))


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Process date-partitioned JSON Lines files through all four layers."""
    Warehouse(get_database(spark, args)).load_raw(read_json_lines(spark, args.path))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a daily load into the event-day summary, totals, user sketches and status history."""
    database = get_database(spark, args)
    dates = [args.date]
    detail_df = database.table(layers.DETAIL).read(dates)
    EventDaySummary(database).merge(detail_df, dates)
    database.table(estimates.USER_SKETCHES).replace(
        estimates.build_daily_sketches(detail_df), dates
    )
    totals = VideoTotals(database)
    summary_df = database.table(layers.SUMMARY).read()
    if not totals.merge(summary_df, dates) and totals.is_outdated(summary_df, dates):
        totals.rebuild(summary_df)
    status_history = UserStatusHistory(database)
    if status_history.is_outdated(detail_df, dates):
        status_history.rebuild(database.table(layers.DETAIL).read())
    status_history.merge(detail_df, dates)


def rebuild_windows(spark: SparkSession, args: Namespace) -> None:
    """Rebuild traffic and top-five windows for a date range from the loads with its events."""
    database = get_database(spark, args)
    dates = dates_of(args)
    detail_table = database.table(layers.DETAIL)
    load_dates = EventDaySummary(database).loads_for(
        dates, [day for (day,) in detail_table.partitions()]
    )
    window_rebuild.rebuild_days(
        database, detail_table.read(load_dates), dates, args.widths
    )


def export_messages(spark: SparkSession, args: Namespace) -> None:
    """Export the detail layer for a date range as JSON Lines."""
    exports.export_messages(read_date_range(spark, args, layers.DETAIL), args.path)


def export_report(spark: SparkSession, args: Namespace) -> None:
    """Export the hot lists and their metrics for a date range as CSV."""
    exports.export_report(read_date_range(spark, args, layers.SUMMARY), args.path)


def _validate_window_widths(args: Namespace) -> None:
    dates_of(args)
    window_rebuild.validate_window_widths(args.widths)
