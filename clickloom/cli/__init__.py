"""Command-line interface. A scheduler invokes one command per run and checks its exit status."""

import argparse
import logging
from collections.abc import Sequence

from clickloom.cli import live, reports, upkeep, warehouse
from clickloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to a handler taking (spark, args)."""
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Video behaviour analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the run"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (warehouse, upkeep, live, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Invalid arguments exit with status 2 before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.check(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    app_name = f"clickloom {args.command}"
    spark_conf = {"spark.ui.enabled": str(args.ui)}
    spark = build_session(app_name, args.master, args.hive, spark_conf)
    return args.run(spark, args) or 0
