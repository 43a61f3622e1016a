"""Command-line arguments shared by multiple subcommands."""

import argparse
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.run_dates import InvalidRunDate, dates_between, parse_run_date
from clickloom.sinks.tables import Database, Layout
from clickloom.sources.topic import KafkaTopic, Topic, TopicFiles

Command = Callable[[SparkSession, Namespace], int | None]
ArgumentGroup = Callable[[ArgumentParser], None]


def add_command(subparsers, handler: Command, *groups: ArgumentGroup) -> ArgumentParser:
    """Register a subcommand named after `handler`, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler, check=lambda args: None)
    for add_group in groups:
        add_group(parser)
    return parser


def run_date(text: str) -> str:
    """Validate a yyyy-MM-dd date argument, for use as an argparse `type`."""
    try:
        return str(parse_run_date(text))
    except InvalidRunDate as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def add_date(parser: ArgumentParser) -> None:
    """Add the `--date` argument for the run date."""
    parser.add_argument(
        "--date", type=run_date, required=True, help="run date, yyyy-MM-dd"
    )


def add_range(parser: ArgumentParser) -> None:
    """Add the `--first` and `--last` date range arguments used by `dates_of`."""
    parser.add_argument(
        "--first", type=run_date, required=True, help="first date, yyyy-MM-dd"
    )
    parser.add_argument(
        "--last", type=run_date, required=True, help="last date, included"
    )
    parser.set_defaults(check=dates_of)


def dates_of(args: Namespace) -> list[str]:
    """Return the dates from `--first` to `--last`, inclusive."""
    return dates_between(args.first, args.last)


def add_database(parser: ArgumentParser) -> None:
    """Add the `--database` and `--location` arguments used by `get_database`."""
    parser.add_argument(
        "--database", default="default", help="catalog database of the tables"
    )
    parser.add_argument(
        "--location", help="folder of the tables, if not the database's own"
    )


def get_database(spark: SparkSession, args: Namespace) -> Database:
    """Return the database specified on the command line."""
    return Database(spark, args.database, args.location)


def read_date_range(spark: SparkSession, args: Namespace, layout: Layout) -> DataFrame:
    """Read a table using the database and date range specified on the command line."""
    return get_database(spark, args).table(layout).read(dates_of(args))


def add_day_folders(parser: ArgumentParser) -> None:
    """Add the `--path` argument for the root of date-partitioned input or output files."""
    parser.add_argument(
        "--path", required=True, help="folder of the event_date=<day> folders"
    )


def add_topic(parser: ArgumentParser) -> None:
    """Add the message source arguments used by `get_topic`."""
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--topic-files", metavar="PATH", help="the topic as Parquet files"
    )
    source.add_argument(
        "--kafka-servers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--topic", default="user-behavior", help="name of the Kafka topic"
    )
    add_options_file(parser, "--source-options", "reader options and credentials")


def get_topic(spark: SparkSession, args: Namespace) -> Topic:
    """Return the file-backed or Kafka topic specified on the command line."""
    if args.topic_files:
        return TopicFiles(spark, args.topic_files, args.source_options)
    return KafkaTopic(spark, args.kafka_servers, args.topic, args.source_options)


def add_options_file(parser: ArgumentParser, flag: str, description: str) -> None:
    """Add an argument that loads options from a file, keeping passwords out of the process list."""
    help_text = f"file of key=value lines with {description}"
    parser.add_argument(
        flag, type=_read_options, default={}, metavar="FILE", help=help_text
    )


def _read_options(path: str) -> dict[str, str]:
    try:
        lines = [
            line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
        ]
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    pairs = (line.split("=", 1) for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, value in pairs}
