"""The `stream` subcommand, which runs a streaming job by name."""

import dataclasses
from argparse import Namespace

from pyspark.sql import SparkSession

from clickloom.cli.options import (
    add_command,
    add_database,
    add_options_file,
    add_topic,
    get_database,
    get_topic,
)
from clickloom.plans import layers
from clickloom.sinks.jdbc import JdbcTarget
from clickloom.sinks.targets import TableTarget
from clickloom.streaming import behaviour, landing, monitoring, running_day, traffic
from clickloom.streaming.live_job import AppendingJob, EventTimeJob, StreamingJob

LIVE_JOBS = {
    job.name: job
    for job in (
        traffic.VideoTraffic,
        traffic.HotVideos,
        traffic.SlidingHotVideos,
        traffic.SiteTraffic,
        traffic.SpikeAlerts,
        monitoring.MessageQuality,
        behaviour.DistinctEvents,
        behaviour.UserSessions,
        behaviour.ReactionsAfterClick,
        behaviour.NewUsers,
        running_day.VideoDaily,
        running_day.DailyHotVideos,
        running_day.DailyReach,
        landing.LandAndClean,
        landing.CorrectedTraffic,
    )
}


def add_commands(subparsers) -> None:
    """Register the `stream` subcommand."""
    parser = add_command(subparsers, stream, add_topic, add_database)
    parser.add_argument("job", choices=LIVE_JOBS)
    parser.add_argument(
        "--progress", required=True, help="shared folder for the jobs' progress"
    )
    parser.add_argument(
        "--start",
        choices=("newest", "oldest"),
        default="newest",
        help="where a job without saved progress begins",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help='interval between batches, such as "10 seconds"'
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is there and end"
    )
    parser.add_argument(
        "--step", type=int, help="seconds from one window's end to the next"
    )
    parser.add_argument(
        "--allowance", type=int, help="seconds to wait for events out of order"
    )
    parser.add_argument(
        "--max-lead", type=int, help="ignore clocks more seconds ahead than this"
    )
    parser.add_argument(
        "--jdbc-url", help="append to this database instead of a catalog table"
    )
    add_options_file(parser, "--jdbc-options", "JDBC options and credentials")
    parser.set_defaults(check=_validate_arguments)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint if one exists."""
    job = _build_job(spark, args)
    topic = get_topic(spark, args)
    trigger_interval = None if args.once else args.every or job.usual_interval
    job.start(
        topic, args.progress, args.start == "newest", trigger_interval
    ).awaitTermination()


def _validate_arguments(args: Namespace) -> None:
    job_cls = LIVE_JOBS[args.job]
    if args.jdbc_url and not issubclass(job_cls, AppendingJob):
        raise ValueError(f"{job_cls.name} writes to catalog tables only")
    if _get_clock_overrides(args) and not issubclass(job_cls, EventTimeJob):
        raise ValueError(f"{job_cls.name} does not go by the events' clock")
    if args.step and not issubclass(job_cls, traffic.WindowJob):
        raise ValueError(f"{job_cls.name} has no windows")


def _get_clock_overrides(args: Namespace) -> dict[str, int]:
    overrides = {"allowance": args.allowance, "max_lead": args.max_lead}
    return {name: seconds for name, seconds in overrides.items() if seconds is not None}


def _build_job(spark: SparkSession, args: Namespace) -> StreamingJob:
    job_cls = LIVE_JOBS[args.job]
    if not issubclass(job_cls, AppendingJob):
        database = get_database(spark, args)
        if job_cls is behaviour.NewUsers:
            return job_cls(database, database.table(layers.DETAIL).read())
        return job_cls(database)

    if args.jdbc_url:
        target = JdbcTarget(spark, args.jdbc_url, args.jdbc_options)
    else:
        target = TableTarget(get_database(spark, args))
    if not issubclass(job_cls, EventTimeJob):
        return job_cls(target)
    clock = dataclasses.replace(job_cls.clock, **_get_clock_overrides(args))
    return (
        job_cls(target, clock, step=args.step) if args.step else job_cls(target, clock)
    )
