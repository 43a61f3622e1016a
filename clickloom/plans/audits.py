"""Data quality audits that detect missing, stale, partial or duplicate daily loads in a layer."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.messages import EVENT_COLUMNS
from clickloom.functions.times import DAY, HOUR, epoch_to_utc_date, with_parsed_date
from clickloom.plans import layers
from clickloom.scratch import materialize
from clickloom.sinks.tables import collect_partition_values
from clickloom.sources.topic import arrival_date

# A day is truncated if its final hours normally see at least 25% of its users but have at most half
# the expected count. The z-score threshold gives a 1% false positive rate per day across all hours.
_MIN_BASELINE_SHARE = 0.25
_LOW_ACTIVITY_RATIO = 0.5
_Z_SCORE_THRESHOLD = 3.3
_HOURS_PER_DAY = DAY // HOUR


def reconcile_raw_with_topic(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the topic, raw layer, missing and surplus row counts for each date."""
    expected = layers.land(messages.withColumn("event_date", arrival_date()))
    return _compare(expected, raw).withColumnsRenamed(
        {"expected_rows": "topic_rows", "stored_rows": "raw_rows"}
    )


def reconcile_detail_with_raw(raw: DataFrame, detail: DataFrame) -> DataFrame:
    """Compare the detail layer with the cleaned raw rows for each date in the raw layer.

    A date with missing or surplus rows needs a backfill. Dates whose raw data is no longer
    available cannot be reconciled and are not read.
    """
    actual = detail.filter(F.col("event_date").isin(collect_partition_values(raw)))
    return _compare(layers.clean(raw).drop("event_time"), actual)


def audit_daily_loads(
    detail: DataFrame, expected_dates: Collection[str] = ()
) -> DataFrame:
    """Return the load `status` of `expected_dates` (default: every day from first to last load).

    A day is `missing` if it has no rows, `doubled` if most events are duplicated for most users,
    `cut_short` if far fewer users than on other days are active from `quiet_from_hour` onwards,
    and `ok` otherwise. Each user counts once, so neither an event burst nor a few incorrect clocks
    can determine the status.
    """
    daily_stats = materialize(_count_users_by_day(detail))
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(2 * F.col("repeating_users") > F.col("users"), "doubled")
        .when(F.col("quiet_from_hour").isNotNull(), "cut_short")
        .otherwise("ok")
    )
    audit_dates = (
        F.lit(list(expected_dates))
        if expected_dates
        else F.sequence(F.min("day"), F.max("day"))
    )
    dates_df = daily_stats.agg(audit_dates.cast("array<date>").alias("days"))
    calendar = dates_df.select(F.explode("days").alias("day"))
    daily_counts = calendar.join(daily_stats.drop("active_from"), "day", "left").fillna(
        0
    )
    return daily_counts.join(
        _find_truncated_days(daily_stats), "day", "left"
    ).withColumn("status", status)


def _count_users_by_day(detail: DataFrame) -> DataFrame:
    """Count rows and users per day. `active_from` counts the users active in or after each hour."""
    copies = F.col("copies")
    event_ts = F.col("event_ts")
    hour = F.when(
        epoch_to_utc_date(event_ts) == F.col("day"),
        F.floor(F.pmod(event_ts, F.lit(DAY)) / HOUR),
    )
    active_user_counts = (
        F.count_if(F.col("last_hour") >= start_hour)
        for start_hour in range(_HOURS_PER_DAY)
    )
    return (
        with_parsed_date(detail)
        .groupBy("day", *EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("day", "user_id")
        .agg(
            F.sum(copies).alias("row_count"),
            (2 * F.count_if(copies > 1) > F.count("*")).alias("repeats"),
            F.max(hour).alias("last_hour"),
        )
        .groupBy("day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("users"),
            F.count_if("repeats").alias("repeating_users"),
            F.array(*active_user_counts).alias("active_from"),
        )
    )


def _find_truncated_days(daily_stats: DataFrame) -> DataFrame:
    """Return days with abnormally low end-of-day activity, with the first hour affected."""
    hourly_stats = daily_stats.select(
        "day",
        F.col("active_from")[0].alias("timed"),
        F.posexplode("active_from").alias("since", "late"),
    )
    active_users = F.col("late")
    total_users = F.col("timed")
    hour_window = Window.partitionBy("since")
    # Add-one smoothing (one user per hour) gives a uniform baseline when there are no other days.
    baseline_active = (
        F.sum(active_users).over(hour_window)
        - active_users
        + _HOURS_PER_DAY
        - F.col("since")
    )
    baseline_total = F.sum(total_users).over(hour_window) - total_users + _HOURS_PER_DAY
    baseline_share = F.col("usual")
    expected = total_users * baseline_share
    is_significant = expected - active_users >= _Z_SCORE_THRESHOLD * F.sqrt(
        expected * (1 - baseline_share)
    )
    return (
        hourly_stats.withColumn("usual", baseline_active / baseline_total)
        .filter((total_users > 0) & (baseline_share >= _MIN_BASELINE_SHARE))
        .filter((active_users <= _LOW_ACTIVITY_RATIO * expected) & is_significant)
        .groupBy("day")
        .agg(F.min("since").alias("quiet_from_hour"))
    )


def _compare(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count each side's rows, and the missing and surplus rows in `actual`, per `event_date`.

    Both sides are counted in one aggregation, which avoids a join on heavily duplicated rows.
    """
    is_expected = F.col("is_expected")
    combined = expected.withColumn("is_expected", F.lit(True)).union(
        actual.select(*expected.columns, F.lit(False))
    )
    count_diff = F.col("expected_rows") - F.col("stored_rows")
    return (
        combined.groupBy(*expected.columns)
        .agg(
            F.count_if(is_expected).alias("expected_rows"),
            F.count_if(~is_expected).alias("stored_rows"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("expected_rows").alias("expected_rows"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
    )
