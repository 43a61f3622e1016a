"""Next-day click forecasts for each video."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.functions.times import with_parsed_date
from clickloom.models.regression import fit_linear
from clickloom.scratch import materialize

# Trailing window sizes, in days, for the moving-average click features.
LOOKBACK_DAYS = (1, 3, 7, 14)


def forecast_clicks(detail: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return previous, actual and predicted clicks per target date and previously clicked video.

    A single autoregressive model of log clicks is shared by all videos. It is trained on all days
    before `start_date`, and each forecast uses only data from before its target date.
    """
    series = materialize(_build_daily_series(detail, start_date, end_date))
    target_date = F.col("target_date")
    features = [F.log1p(F.col(f"clicks_{days}d") / days) for days in LOOKBACK_DAYS]
    train_df = series.filter(target_date < start_date)
    log_clicks = fit_linear(
        train_df,
        features,
        F.log1p("actual_pv"),
        weight=F.col("days"),
        otherwise=features[0],
    )
    return series.filter(target_date >= start_date).select(
        target_date,
        "video_id",
        F.col("clicks_1d").alias("previous_pv"),
        "actual_pv",
        F.greatest(F.expm1(log_clicks), F.lit(0.0)).alias("predicted_pv"),
    )


def forecast_next_day(detail: DataFrame, as_of: date) -> DataFrame:
    """Predict each video's clicks for the day after `as_of`."""
    target_date = as_of + timedelta(days=1)
    return forecast_clicks(detail, target_date, target_date)


def _build_daily_series(
    detail: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a zero-filled daily series with lookback features after each video's first click.

    Once a video has been inactive beyond the longest lookback, its daily examples are identical.
    Before `start_date`, they collapse into one row weighted by `days`, so inactive videos do not
    keep adding rows.
    """
    video_window = Window.partitionBy("video_id").orderBy("day")
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(video_window), 1), F.lit(end_date)
    )
    lookback_expiry = F.date_add("day", max(LOOKBACK_DAYS) + 1)
    dates_to_expiry = F.sequence("day", F.least("quiet_until", lookback_expiry))
    resume_date = F.greatest(F.date_add(lookback_expiry, 1), F.lit(start_date))
    dates_after_expiry = F.when(
        resume_date <= F.col("quiet_until"), F.sequence(resume_date, "quiet_until")
    )
    series_dates = F.coalesce(
        F.concat(dates_to_expiry, dates_after_expiry), dates_to_expiry
    )

    target_date = F.col("target_date")
    collapsed_days = F.datediff(
        F.least(F.date_add("quiet_until", 1), F.lit(start_date)), target_date
    )
    series_window = Window.partitionBy("video_id").orderBy(F.unix_date(target_date))
    rolling_sums = {
        f"clicks_{days}d": F.zeroifnull(
            F.sum("actual_pv").over(series_window.rangeBetween(-days, -1))
        )
        for days in LOOKBACK_DAYS
    }
    return (
        with_parsed_date(detail)
        .filter(is_video_click() & (F.col("day") <= end_date))
        .groupBy("video_id", "day")
        .agg(F.count("*").alias("pv"))
        .withColumns(
            {"first_day": F.min("day").over(video_window), "quiet_until": gap_end}
        )
        .withColumn("target_date", F.explode(series_dates))
        .withColumn(
            "actual_pv", F.when(target_date == F.col("day"), F.col("pv")).otherwise(0)
        )
        .withColumns(
            {
                "days": F.when(
                    target_date == lookback_expiry, collapsed_days
                ).otherwise(1),
                **rolling_sums,
            }
        )
        .filter(target_date > F.col("first_day"))
        .select(target_date, "video_id", "actual_pv", "days", *rolling_sums)
    )
