"""SCD Type 2 user dimension tracking the date spans in which each user was active, idle or lost."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import with_parsed_date
from clickloom.scratch import cached
from clickloom.sinks.merge_log import MergedTable
from clickloom.sinks.tables import Database, Layout, collect_partition_values

STATUS_HISTORY = Layout(
    "dim_user_status",
    "user_id bigint, status string, valid_from date, valid_to date, last_seen date, "
    "merge_number int, closed_by string",
    ("closed_by",),
    regroup=True,
)
# Closed spans are partitioned by the load date whose merge closed them and are never rewritten.
_OPEN = "open"


class UserStatusHistory:
    """Track users as `idle` after `idle_after` days of inactivity and `lost` after `lost_after`."""

    def __init__(self, database: Database, idle_after: int = 7, lost_after: int = 30):
        self._stored = MergedTable(database, STATUS_HISTORY)
        self._idle_after = idle_after
        self._lost_after = lost_after

    def merge(self, detail: DataFrame, load_dates: Collection[str]) -> list[str]:
        """Update all user statuses for any unmerged `load_dates` and return the dates merged.

        Reads only the open spans and the detail rows for the new dates.
        """
        open_spans = self._stored.table.read_for_update([_OPEN])
        merged = self._stored.merged_dates(open_spans)
        unmerged = [date for date in load_dates if date not in merged]
        with cached(
            _distinct_user_days(detail.filter(F.col("event_date").isin(unmerged)))
        ) as user_days:
            dates = collect_partition_values(user_days)
            if dates and dates[0] < max(merged, default=""):
                raise ValueError(
                    f"{dates[0]} lies before {max(merged)}; rebuild the history"
                )
            if dates:
                spans = self._spans(open_spans, user_days, dates[-1])
                self._stored.commit(open_spans, spans, user_days)
        return dates

    def is_outdated(self, detail: DataFrame, load_dates: Collection[str]) -> bool:
        """Return whether any date was corrected or arrived late, requiring a `rebuild`."""
        open_spans = self._stored.table.read_for_update([_OPEN])
        latest_merged_date = max(self._stored.merged_dates(open_spans), default="")
        past_dates = [date for date in load_dates if date <= latest_merged_date]
        return self._stored.differs(open_spans, _distinct_user_days(detail), past_dates)

    def rebuild(self, detail: DataFrame) -> None:
        """Rebuild the full history from `detail`. An interrupted rebuild must be rerun."""
        table = self._stored.table
        open_spans = table.read_for_update([_OPEN])
        with cached(_distinct_user_days(detail)) as user_days:
            if dates := collect_partition_values(user_days):
                table.clear(set(table.partitions()) - {(_OPEN,)})
                spans = self._spans(open_spans.limit(0), user_days, dates[-1])
                self._stored.commit(open_spans, spans, user_days)

    def read(self) -> DataFrame:
        """Read all status spans. `valid_to` is inclusive, and null for open spans."""
        return self._stored.table.read().select(
            "user_id", "status", "valid_from", "valid_to"
        )

    def _spans(
        self, open_spans: DataFrame, user_days: DataFrame, as_of: str
    ) -> DataFrame:
        """Return `open_spans` updated through `as_of`, plus any spans that started after them."""
        last_seen = F.col("last_seen")
        as_of_date = F.lit(as_of).cast("date")
        idle_from, lost_from = (
            F.date_add(last_seen, days) for days in (self._idle_after, self._lost_after)
        )
        candidate_spans = F.stack(
            F.lit(3),
            *(F.lit("active"), F.col("first_seen"), idle_from),
            *(F.lit("idle"), idle_from, F.least(lost_from, "returned")),
            *(F.lit("lost"), lost_from, F.col("returned")),
        )
        valid_from = F.col("valid_from")
        is_closed = F.col("ended") <= as_of_date
        return (
            self._active_runs(open_spans, user_days)
            .select("*", candidate_spans.alias("status", "valid_from", "ended"))
            .filter(
                valid_from.between(F.coalesce("open_since", "first_seen"), as_of_date)
            )
            .filter(F.col("ended").isNull() | (valid_from < F.col("ended")))
            .select(
                "user_id",
                "status",
                "valid_from",
                F.when(is_closed, F.date_sub("ended", 1)).alias("valid_to"),
                "last_seen",
                F.when(is_closed, as_of).otherwise(_OPEN).alias("closed_by"),
            )
        )

    def _active_runs(self, open_spans: DataFrame, user_days: DataFrame) -> DataFrame:
        """Sessionize each user's activity, splitting on idle gaps. Expects one row per user-day."""
        prior_days = open_spans.select(
            "user_id",
            F.col("last_seen").alias("day"),
            F.col("valid_from").alias("open_since"),
        )
        days = prior_days.unionByName(
            user_days.select("user_id", "day"), allowMissingColumns=True
        )
        user_window = Window.partitionBy("user_id")
        day_window = user_window.orderBy("day")
        gap_days = F.datediff("day", F.lag("day").over(day_window))
        return (
            days.withColumn(
                "run", F.count_if(gap_days > self._idle_after).over(day_window)
            )
            .groupBy("user_id", "run")
            .agg(
                F.min(F.least("day", "open_since")).alias("first_seen"),
                F.max("day").alias("last_seen"),
                F.max("open_since").alias("open_since"),
            )
            .withColumn(
                "returned", F.lead("first_seen").over(user_window.orderBy("run"))
            )
        )


def _distinct_user_days(detail: DataFrame) -> DataFrame:
    return with_parsed_date(detail.select("user_id", "event_date").distinct())
