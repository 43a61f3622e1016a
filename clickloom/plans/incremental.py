"""Incremental tables that merge each new load instead of being rebuilt from the full history."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    COUNTERS,
    SUMMARY_METRICS,
    sum_counters,
    count_actions,
)
from clickloom.functions.times import format_utc_date
from clickloom.plans.layers import BY_LOAD_DATE
from clickloom.scratch import cached
from clickloom.sinks.ledger import LedgerSummary
from clickloom.sinks.merge_log import MergedTable
from clickloom.sinks.tables import Database, Layout

EVENT_DAY_LEDGER = Layout(
    "dws_video_user_own_day",
    "video_id string, user_id bigint, pv bigint, like_count bigint, comment_count bigint, "
    "share_count bigint, own_date string, event_date string",
    ("own_date", *BY_LOAD_DATE),
    regroup=True,
)
EVENT_DAY_SUMMARY = Layout(
    "dws_video_own_day",
    "video_id string, pv bigint, uv bigint, like_count bigint, comment_count bigint, "
    "share_count bigint, own_date string",
    ("own_date",),
    regroup=True,
)
VIDEO_TOTALS = Layout(
    "dws_video_totals",
    "video_id string, first_date string, last_date string, active_days bigint, pv bigint, "
    "like_count bigint, comment_count bigint, share_count bigint, peak_pv bigint, "
    "peak_date string, merge_number int",
)


class EventDaySummary:
    """Daily summary aggregated by event-time date (`own_date`) rather than load date."""

    def __init__(self, database: Database):
        self._tables = LedgerSummary(
            database.table(EVENT_DAY_LEDGER),
            database.table(EVENT_DAY_SUMMARY),
            _aggregate_event_day_metrics,
        )

    def merge(self, detail: DataFrame, load_dates: Collection[str]) -> list[str]:
        """Merge the `detail` rows for `load_dates` and return the affected event days.

        Loads may arrive in any order. Merging a load again replaces its previous version.
        """
        event_day = format_utc_date(F.col("event_time")).alias("own_date")
        entries = (
            detail.filter(F.col("event_date").isin(*load_dates) & event_day.isNotNull())
            .groupBy("event_date", event_day, "video_id", "user_id")
            .agg(*count_actions())
        )
        return self._tables.merge(entries, load_dates)

    def loads_for(
        self, event_days: Collection[str], load_dates: Collection[str]
    ) -> list[str]:
        """Return the `load_dates` that are unmerged or had events on `event_days` at last merge."""
        partitions = self._tables.ledger.partitions()
        matching_loads = {
            load for event_day, load in partitions if event_day in event_days
        }
        pruned_loads = {load for _, load in partitions} - matching_loads
        return [load for load in load_dates if load not in pruned_loads]

    def read(self) -> DataFrame:
        """Read the stored summary."""
        summary = self._tables.summary.read()
        return summary.select(
            F.col("own_date").cast("date"), "video_id", *SUMMARY_METRICS
        )


def _aggregate_event_day_metrics(entries: DataFrame) -> DataFrame:
    distinct_users = F.count_distinct("user_id").alias("uv")
    return entries.groupBy("own_date", "video_id").agg(*sum_counters(), distinct_users)


class VideoTotals:
    """Lifetime totals per video, aggregated from the daily summary."""

    def __init__(self, database: Database):
        self._stored = MergedTable(database, VIDEO_TOTALS)

    def merge(self, summary: DataFrame, load_dates: Collection[str]) -> list[str]:
        """Merge any unmerged `load_dates` and return them. Dates may arrive in any order."""
        totals = self._stored.table.read_for_update()
        merged_dates = self._stored.merged_dates(totals)
        new_dates = [date for date in load_dates if date not in merged_dates]
        if new_dates:
            with cached(
                summary.filter(F.col("event_date").isin(new_dates))
            ) as new_summary:
                combined = totals.drop("merge_number").unionByName(
                    _single_day_totals(new_summary)
                )
                self._stored.commit(totals, _aggregate_totals(combined), new_summary)
        return new_dates

    def is_outdated(self, summary: DataFrame, load_dates: Collection[str]) -> bool:
        """Return whether any of `load_dates` changed after being merged, requiring a `rebuild`."""
        totals = self._stored.table.read_for_update()
        return self._stored.differs(totals, summary, load_dates)

    def rebuild(self, summary: DataFrame) -> None:
        """Recompute and overwrite the totals from all dates in `summary`."""
        totals = self._stored.table.read_for_update()
        self._stored.commit(
            totals, _aggregate_totals(_single_day_totals(summary)), summary
        )

    def read(self) -> DataFrame:
        """Read the stored totals."""
        return self._stored.table.read().drop("merge_number")


def _single_day_totals(summary: DataFrame) -> DataFrame:
    event_date = F.col("event_date")
    return summary.filter(F.col("video_id").isNotNull()).select(
        "video_id",
        event_date.alias("first_date"),
        event_date.alias("last_date"),
        F.lit(1).alias("active_days"),
        *COUNTERS,
        F.col("pv").alias("peak_pv"),
        event_date.alias("peak_date"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("video_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("active_days").alias("active_days"),
        *sum_counters(),
        F.max("peak_pv").alias("peak_pv"),
        F.min_by("peak_date", F.struct(-F.col("peak_pv"), "peak_date")).alias(
            "peak_date"
        ),
    )
