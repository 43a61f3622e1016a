"""Commands that run reports and models on the warehouse, the topic or a snapshot directory."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import (
    audiences,
    charts,
    concurrency,
    dashboard,
    estimates,
    journeys,
    lateness,
    users,
    videos,
)
from clickloom.analytics import jobs as analytics_jobs
from clickloom.cli.options import (
    add_command,
    add_database,
    add_range,
    add_topic,
    dates_of,
    run_date,
    read_date_range,
    get_topic,
)
from clickloom.models import (
    anomalies,
    churn,
    embeddings,
    forecast,
    likes,
    recommend,
    segments,
)
from clickloom.models import jobs as model_jobs
from clickloom.plans import jobs as warehouse_jobs
from clickloom.plans import quality
from clickloom.plans.layers import DETAIL, HOT_LIST, RAW, SUMMARY
from clickloom.streaming import jobs as streaming_jobs

# Report name -> (report function, source table layout).
WAREHOUSE_REPORTS = {
    "raw_schema_drift": (quality.schema_drift, RAW),
    "event_date_drift": (lateness.date_drift, DETAIL),
    "traffic_rollup": (dashboard.traffic_rollup, DETAIL),
    "video_period_summary": (videos.period_summary, DETAIL),
    "video_rolling_7d": (videos.rolling_week, DETAIL),
    "video_age_curve": (videos.age_curve, DETAIL),
    "click_concentration": (videos.click_concentration, DETAIL),
    "hot_videos_by_metric": (charts.by_metric, SUMMARY),
    "hot_list_movement": (charts.movement, HOT_LIST),
    "trending_videos": (charts.trending, DETAIL),
    "hot_videos_without_floods": (charts.without_floods, DETAIL),
    "frequent_videos_approx": (estimates.frequent_videos, DETAIL),
    "video_uv_mergeable_approx": (estimates.users_per_period, estimates.USER_SKETCHES),
    "active_users": (users.active_users, DETAIL),
    "concurrent_users": (concurrency.concurrent_users, DETAIL),
    "user_profiles": (users.profiles, DETAIL),
    "retention_cohorts": (users.retention_cohorts, DETAIL),
    "user_sessions": (users.sessions, DETAIL),
    "engagement_funnel": (journeys.engagement_funnel, DETAIL),
    "reaction_attribution": (journeys.attribute_reactions, DETAIL),
    "next_video_transitions": (journeys.transitions, DETAIL),
    "video_pagerank": (journeys.path_rank, DETAIL),
    "co_viewed_videos": (audiences.co_viewed, DETAIL),
    "similar_audiences_approx": (audiences.similar_audiences, DETAIL),
    "video_groups": (audiences.video_groups, DETAIL),
    "user_segments": (segments.segment_users, DETAIL),
    "video_embeddings": (embeddings.embed_videos, DETAIL),
    "abnormal_user_scores": (anomalies.score_users, DETAIL),
}
TOPIC_REPORTS = {
    "late_clicks_audit": lateness.late_clicks,
    "late_clicks_by_allowance": lateness.losses_by_allowance,
    "live_vs_daily_pv": lateness.live_against_daily,
    "arrival_delay_quantiles": lateness.delay_percentiles,
}
PREDICTIONS = {
    "recommend_videos": recommend.recommend,
    "video_pv_forecast": forecast.forecast_next_day,
    "user_churn_scores": churn.churn_scores,
    "like_probability": likes.like_probabilities,
}
SNAPSHOT_JOBS = {
    name: job
    for module in (warehouse_jobs, streaming_jobs, analytics_jobs, model_jobs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def add_commands(subparsers) -> None:
    """Register the reporting subcommands."""
    reports = {name: report_fn for name, (report_fn, _) in WAREHOUSE_REPORTS.items()}
    _add_job_arguments(
        add_command(subparsers, analyze, add_range, add_database), reports
    )
    _add_job_arguments(
        add_command(subparsers, analyze_topic, add_range, add_topic), TOPIC_REPORTS
    )

    parser = add_command(subparsers, predict, add_range, add_database)
    _add_job_arguments(parser, PREDICTIONS)
    parser.add_argument(
        "--as-of", type=run_date, help="last day to learn from; default: --last"
    )

    parser = add_command(subparsers, report)
    _add_job_arguments(parser, SNAPSHOT_JOBS)
    parser.add_argument(
        "--snapshot", required=True, help="folder with the Parquet tables"
    )
    parser.set_defaults(check=_refuse_metastore)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a warehouse report over a date range."""
    report_fn, layout = WAREHOUSE_REPORTS[args.job]
    _write_or_show(report_fn(read_date_range(spark, args, layout)), args)


def analyze_topic(spark: SparkSession, args: Namespace) -> None:
    """Run a late-data report on the messages that arrived in a date range."""
    messages_df = get_topic(spark, args).read_days(dates_of(args))
    _write_or_show(TOPIC_REPORTS[args.job](messages_df), args)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a date range of the detail layer and predict beyond the as-of date."""
    as_of = date.fromisoformat(args.as_of or args.last)
    _write_or_show(
        PREDICTIONS[args.job](read_date_range(spark, args, DETAIL), as_of), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run any job on a snapshot directory without accessing the warehouse."""
    _write_or_show(SNAPSHOT_JOBS[args.job](spark, args.snapshot), args)


def _add_job_arguments(parser: ArgumentParser, jobs: Mapping[str, Callable]) -> None:
    summaries = (
        f"{name:28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(summaries)
    parser.add_argument("job", choices=jobs, metavar="JOB", help="one of those below")
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )


def _refuse_metastore(args: Namespace) -> None:
    if args.hive:
        raise ValueError(
            "snapshot runs make scratch tables, which do not belong in the metastore"
        )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()
