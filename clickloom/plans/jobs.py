"""Warehouse jobs that run against a snapshot directory, each in its own scratch database.

The jobs return the rows that a run would write, without modifying a real warehouse.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup_join
from clickloom.plans import audits, exports, gate, layers, quality, window_rebuild
from clickloom.plans.incremental import EventDaySummary, VideoTotals
from clickloom.plans.user_status import UserStatusHistory
from clickloom.plans.warehouse import Warehouse, clean_into_detail, sort_hot_lists
from clickloom.scratch import create_scratch_folder
from clickloom.session import small_tasks
from clickloom.sinks.tables import Database, Layout, collect_partition_values
from clickloom.sources import snapshot
from clickloom.sources.day_folders import read_json_lines

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised deliberately to abort a run and exercise failure recovery."""


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, run_date: str = "2026-03-30"
) -> DataFrame:
    """Process one day of topic messages through all four layers and return its top 10 videos."""
    warehouse = Warehouse(Database.scratch(spark, "daily"))
    warehouse.run_day(snapshot.topic(spark, data_dir), run_date)
    return warehouse.hot_videos([run_date])


def ods_append_day(
    spark: SparkSession, data_dir: str, run_date: str = "2026-03-29"
) -> DataFrame:
    """Append one day of topic messages to the raw layer and return the whole layer."""
    warehouse = Warehouse(Database.scratch(spark, "append"))
    warehouse.raw.append(snapshot.raw_events(spark, data_dir))
    warehouse.append_day(snapshot.topic(spark, data_dir), run_date)
    return warehouse.raw.read()


def dwd_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean every date partition of the raw layer into the detail layer."""
    raw_df = snapshot.raw_events(spark, data_dir)
    return clean_into_detail(Database.scratch(spark, "clean"), raw_df).read()


def dws_video_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the detail layer by day and video."""
    summary_df = layers.summarize(snapshot.event_history(spark, data_dir))
    return _move_column_first("event_date", _stored(summary_df, layers.SUMMARY))


def ads_hot_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 10 videos by clicks from the summary table."""
    summary_df = _stored(
        layers.summarize(snapshot.event_history(spark, data_dir)), layers.SUMMARY
    )
    return sort_hot_lists(_stored(layers.hot_list(summary_df), layers.HOT_LIST))


def warehouse_rerun_day(
    spark: SparkSession, data_dir: str, run_date: str = "2026-03-29"
) -> DataFrame:
    """Rerun a partially loaded day twice and return the summary for all dates."""
    warehouse = Warehouse(Database.scratch(spark, "rerun"))
    warehouse.load_raw(snapshot.raw_events(spark, data_dir))
    topic = snapshot.topic(spark, data_dir)
    warehouse.run_day(topic, run_date)
    warehouse.run_day(topic, run_date)
    return _move_column_first("event_date", warehouse.summary.read())


def warehouse_retry_after_stop(
    spark: SparkSession, data_dir: str, run_date: str = "2026-03-31"
) -> DataFrame:
    """Fail a daily run after the detail layer, retry it, and return the summary with ranks."""

    def fail_after_detail(layer: Layout, rows: int) -> None:
        if layer == layers.DETAIL:
            raise SimulatedFailure(f"stopped after {rows} detail rows")

    database = Database.scratch(spark, "retry")
    topic = snapshot.topic(spark, data_dir)
    try:
        Warehouse(database, fail_after_detail).run_day(topic, run_date)
    except SimulatedFailure as exc:
        log.warning("the run of %s failed and is retried: %s", run_date, exc)

    warehouse = Warehouse(database)
    warehouse.run_day(topic, run_date)
    summary_df = warehouse.summary.read().select("event_date", "video_id", "pv", "uv")
    ranks_df = warehouse.hot_list.read().drop("pv")
    return lookup_join(summary_df, ranks_df, ["event_date", "video_id"], "left")


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2026-03-22",
    last_date: str = "2026-03-29",
) -> DataFrame:
    """Backfill a range of ingested dates in a populated warehouse and return all video rankings."""
    warehouse = _build_warehouse_with_history(
        Database.scratch(spark, "backfill"), data_dir
    )
    warehouse.backfill(first_date, last_date)
    return warehouse.hot_videos()


def warehouse_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ingested dates that pass quality checks and report on every warehouse date."""
    database = Database.scratch(spark, "gate")
    warehouse = _build_warehouse_with_history(database, data_dir)
    raw_dates = collect_partition_values(warehouse.raw.read())
    export_path = create_scratch_folder(spark, "report").uri
    publish_status_df = gate.publish_checked_days(database, raw_dates, export_path)
    report_df = warehouse.contents().join(publish_status_df, "event_date", "left")
    status = F.coalesce("status", F.lit("untouched")).alias("status")
    return report_df.select(
        "event_date", status, "detail_rows", "summary_rows", "hot_pv"
    )


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded daily load requests and report per-layer row counts for each."""
    warehouse = Warehouse(Database.scratch(spark, "requests"))
    return warehouse.serve(
        snapshot.topic(spark, data_dir), snapshot.load_requests(spark, data_dir)
    )


def video_pv_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the real-time traffic table from the detail layer in 10s, 1h and 1d windows."""
    detail_df = snapshot.event_history(spark, data_dir)
    with small_tasks(detail_df):
        traffic_df = window_rebuild.window_traffic(detail_df)
        return _stored(traffic_df, window_rebuild.WINDOW_TRAFFIC).drop("own_date")


def hot_videos_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the real-time top 5 table from the detail layer in 10s, 1h and 1d windows."""
    detail_df = snapshot.event_history(spark, data_dir)
    with small_tasks(detail_df):
        rankings_df = window_rebuild.window_hot_lists(detail_df)
        return _stored(rankings_df, window_rebuild.WINDOW_HOT_LISTS).drop("own_date")


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail layer as JSON Lines and return each line with its parsed fields."""
    path = create_scratch_folder(spark, "messages").uri
    exports.export_messages(snapshot.event_history(spark, data_dir), path)
    schema = "user_id bigint, video_id string, action string, timestamp bigint"
    return (
        read_json_lines(spark, path)
        .select(
            "event_date", "raw_json", F.inline(F.array(F.from_json("raw_json", schema)))
        )
        .withColumnRenamed("timestamp", "event_ts")
    )


def export_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's top videos and their metrics as CSV and return the exported rows."""
    path = create_scratch_folder(spark, "report").uri
    exports.export_report(
        layers.summarize(snapshot.event_history(spark, data_dir)), path
    )
    return exports.read_report(spark, path)


def daily_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ingested date for rejected, incomplete and duplicate rows."""
    report_df = quality.build_quality_report(snapshot.raw_events(spark, data_dir))
    return _move_column_first("event_date", _stored(report_df, quality.QUALITY_REPORT))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw layer and return the quarantined rows with their rejection reasons."""
    database = Database.scratch(spark, "quarantine")
    quarantine = quality.clean_with_quarantine(
        database, snapshot.raw_events(spark, data_dir)
    )
    return _move_column_first("event_date", quarantine.read())


def mend_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from rows rejected only for a malformed user ID or action."""
    return quality.repair_rejected_rows(snapshot.raw_events(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in each day's raw messages."""
    return quality.schema_drift(snapshot.raw_events(spark, data_dir))


def ods_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw layer after retries and return each payload with its original count."""
    raw_table = Database.scratch(spark, "repair").table(layers.RAW)
    raw_table.append(snapshot.raw_events(spark, data_dir))
    return quality.remove_repeats(raw_table)


def ods_reconcile_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the raw layer has missing or extra messages compared with the topic."""
    messages_df = snapshot.topic(spark, data_dir).read()
    return audits.reconcile_raw_with_topic(
        messages_df, snapshot.raw_events(spark, data_dir)
    )


def dwd_reconcile_with_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested dates whose detail partition is stale or missing."""
    raw_df = snapshot.raw_events(spark, data_dir)
    return audits.reconcile_detail_with_raw(
        raw_df, snapshot.event_history(spark, data_dir)
    )


def dwd_load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with missing, duplicate or partial loads in the detail layer."""
    return audits.audit_daily_loads(snapshot.event_history(spark, data_dir))


def dws_merge_late_events(
    spark: SparkSession, data_dir: str, merge_from: str = "2026-03-20"
) -> DataFrame:
    """Build the daily summary by event time, merging one load at a time from `merge_from`."""
    history_df = snapshot.event_history(spark, data_dir)
    summary = EventDaySummary(Database.scratch(spark, "own_day"))
    for load_dates in _merge_schedule(history_df, merge_from):
        summary.merge(history_df, load_dates)
    return summary.read()


def video_totals_upsert(
    spark: SparkSession, data_dir: str, merge_from: str = "2026-03-20"
) -> DataFrame:
    """Build lifetime totals per video, upserting one date at a time from `merge_from`."""
    history_df = snapshot.event_history(spark, data_dir)
    totals = VideoTotals(Database.scratch(spark, "totals"))
    for load_dates in _merge_schedule(history_df, merge_from):
        totals.merge(layers.summarize(history_df), load_dates)
    return totals.read()


def user_status_history(
    spark: SparkSession, data_dir: str, merge_from: str = "2026-03-20"
) -> DataFrame:
    """Build each user's active, idle and lost intervals, merging day by day from `merge_from`."""
    history_df = snapshot.event_history(spark, data_dir)
    status_history = UserStatusHistory(Database.scratch(spark, "status"))
    for load_dates in _merge_schedule(history_df, merge_from):
        status_history.merge(history_df, load_dates)
    return status_history.read()


def _build_warehouse_with_history(database: Database, data_dir: str) -> Warehouse:
    raw_df = snapshot.raw_events(database.spark, data_dir)
    return Warehouse.holding(
        database, raw_df, snapshot.event_history(database.spark, data_dir)
    )


def _merge_schedule(history_df: DataFrame, merge_from: str) -> list[list[str]]:
    """Return one batch of all dates before `merge_from`, then one batch per remaining date.

    The last incremental batch is repeated to simulate a retry.
    """
    dates = collect_partition_values(history_df)
    daily_batches = [[date] for date in dates if date >= merge_from]
    return [
        [date for date in dates if date < merge_from],
        *daily_batches,
        *daily_batches[-1:],
    ]


def _stored(rows: DataFrame, layout: Layout) -> DataFrame:
    table = Database.scratch(rows.sparkSession, layout.name).table(layout)
    table.replace(rows)
    return table.read()


def _move_column_first(column: str, rows: DataFrame) -> DataFrame:
    return rows.select(column, *rows.drop(column).columns)
