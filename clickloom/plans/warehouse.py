"""Orchestrate daily loads into the warehouse layers."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import parse_date_strict
from clickloom.plans import layers
from clickloom.plans.run_dates import dates_between, parse_run_date
from clickloom.session import small_tasks
from clickloom.sinks.tables import Database, Layout, Table, collect_partition_values
from clickloom.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Number of rows that a run wrote to each layer."""

    raw_rows: int = 0
    detail_rows: int = 0
    summary_rows: int = 0
    hot_rows: int = 0


class Warehouse:
    """The four layer tables of one database, created if they do not exist.

    Each layer is built from the persisted upstream layer by overwriting whole date partitions. A
    run stops at the first failure, and a retry gives the same result as an uninterrupted run.
    """

    def __init__(
        self,
        database: Database,
        after_layer: Callable[[Layout, int], None] | None = None,
    ):
        """`after_layer` receives each written layer and its row count. Raising aborts the run."""
        self.raw = database.table(layers.RAW)
        self.detail = database.table(layers.DETAIL)
        self.summary = database.table(layers.SUMMARY)
        self.hot_list = database.table(layers.HOT_LIST)
        self._after_layer = after_layer

    @classmethod
    def holding(
        cls, database: Database, raw: DataFrame, detail: DataFrame
    ) -> "Warehouse":
        """Create a warehouse from existing rows. The detail table uses the schema of `detail`."""
        columns = ", ".join(f"{name} {dtype}" for name, dtype in detail.dtypes)
        database.table(replace(layers.DETAIL, columns=columns))
        warehouse = cls(database)
        warehouse.raw.append(raw)
        warehouse.load_detail(detail)
        return warehouse

    def run_day(
        self, topic: Topic, run_date: str, append_raw: bool = False
    ) -> LoadReport:
        """Run the daily job: load the messages that arrived on `run_date` through all four layers.

        With `append_raw`, the raw partition is appended to instead of overwritten, so a rerun
        double-counts every message.
        """
        if append_raw:
            return LoadReport(
                self.append_day(topic, run_date), *self._rebuild([run_date])
            )
        return self.run_days(topic, [run_date])

    def run_days(self, topic: Topic, run_dates: Collection[str]) -> LoadReport:
        """Run the daily job for multiple dates in a single pass over each layer."""
        for run_date in run_dates:
            parse_run_date(run_date)
        if not run_dates:
            return LoadReport()
        return self.load_raw(layers.land(topic.read_days(run_dates)), run_dates)

    def append_day(self, topic: Topic, run_date: str) -> int:
        """Append one day of messages to the raw layer only and return the number of rows added."""
        parse_run_date(run_date)
        row_count = self.raw.append(layers.land(topic.read_days([run_date])))
        return self._stored(self.raw, row_count)

    def load_raw(
        self, raw: DataFrame, dates: Collection[str] | None = None
    ) -> LoadReport:
        """Overwrite the partitions for `dates` (default: those in `raw`) in all four layers."""
        dates = collect_partition_values(raw) if dates is None else dates
        return LoadReport(self._replace(self.raw, raw, dates), *self._rebuild(dates))

    def load_detail(
        self, detail: DataFrame, dates: Collection[str] | None = None
    ) -> LoadReport:
        """Like `load_raw`, but for cleaned events whose raw payloads are no longer available."""
        dates = collect_partition_values(detail) if dates is None else dates
        detail_rows = self._replace(self.detail, detail, dates)
        return LoadReport(0, detail_rows, *self._publish(dates, detail_rows))

    def backfill(self, first_date: str, last_date: str) -> LoadReport:
        """Rebuild a date range from the raw layer. Dates without raw rows are left unchanged."""
        raw_dates = collect_partition_values(
            self.raw.read_for_update(dates_between(first_date, last_date))
        )
        return LoadReport(0, *self._rebuild(raw_dates))

    def publish(self, dates: Collection[str]) -> LoadReport:
        """Build the summary and hot list for `dates` from batch-loaded or streamed detail rows."""
        return LoadReport(0, 0, *self._publish(dates))

    def serve(self, topic: Topic, requests: DataFrame) -> DataFrame:
        """Load each requested `run_date` once and return the status and row counts per request.

        Requests with a malformed date are refused without writing data or blocking other requests.
        """
        is_valid = parse_date_strict(F.col("run_date")).isNotNull()
        dates = collect_partition_values(requests.filter(is_valid), "run_date")
        self.run_days(topic, dates)
        counts = self.row_counts(dates).withColumnRenamed("event_date", "run_date")
        return requests.join(counts, "run_date", "left").select(
            "request_id",
            "run_date",
            F.when(is_valid, "loaded").otherwise("refused").alias("status"),
            *(
                F.when(is_valid, F.zeroifnull(name)).alias(name)
                for name in counts.columns[1:]
            ),
        )

    def row_counts(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return each layer's row count per `event_date`."""
        tables = {
            "raw_rows": self.raw,
            "detail_rows": self.detail,
            "summary_rows": self.summary,
            "hot_rows": self.hot_list,
        }
        layer_dfs = [
            table.read(dates).select("event_date", F.lit(name).alias("layer"))
            for name, table in tables.items()
        ]
        counts = (F.count_if(F.col("layer") == name).alias(name) for name in tables)
        return reduce(DataFrame.union, layer_dfs).groupBy("event_date").agg(*counts)

    def contents(self) -> DataFrame:
        """Return `row_counts` with each date's `uv` summed over videos and total hot list `pv`."""
        uv_totals = (
            self.summary.read().groupBy("event_date").agg(F.sum("uv").alias("uv_total"))
        )
        pv_totals = (
            self.hot_list.read().groupBy("event_date").agg(F.sum("pv").alias("hot_pv"))
        )
        metrics = uv_totals.join(pv_totals, "event_date")
        return self.row_counts().join(metrics, "event_date", "left").fillna(0)

    def hot_videos(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the stored hot lists, sorted by date and rank."""
        return sort_hot_lists(self.hot_list.read(dates))

    def _rebuild(self, dates: Collection[str]) -> tuple[int, int, int]:
        detail_rows = self._replace(
            self.detail, layers.clean(self.raw.read(dates)), dates
        )
        return detail_rows, *self._publish(dates, detail_rows)

    def _publish(
        self, dates: Collection[str], detail_rows: int | None = None
    ) -> tuple[int, int]:
        detail = self.detail.read(dates)
        with small_tasks(detail, detail_rows):
            summary_rows = self._replace(self.summary, layers.summarize(detail), dates)
            hot_list = layers.hot_list(self.summary.read(dates))
            return summary_rows, self._replace(self.hot_list, hot_list, dates)

    def _replace(self, table: Table, df: DataFrame, dates: Collection[str]) -> int:
        return self._stored(table, table.replace(df, dates))

    def _stored(self, table: Table, row_count: int) -> int:
        log.info("stored %d rows in %s", row_count, table.layout.name)
        if self._after_layer:
            self._after_layer(table.layout, row_count)
        return row_count


def clean_into_detail(database: Database, raw: DataFrame) -> Table:
    """Overwrite the detail partitions for the dates in `raw` with their valid events.

    Returns the detail table. Other layers are not modified.
    """
    detail = database.table(layers.DETAIL)
    log.info(
        "stored %d valid events",
        detail.replace(layers.clean(raw), collect_partition_values(raw)),
    )
    return detail


def sort_hot_lists(hot_lists: DataFrame) -> DataFrame:
    """Select the hot list output columns and sort by date and rank."""
    return hot_lists.select("event_date", "video_id", "pv", "rank").orderBy(
        "event_date", "rank"
    )
