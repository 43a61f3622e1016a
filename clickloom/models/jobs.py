"""Jobs that train and apply the models on the detail layer of a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import (
    anomalies,
    churn,
    embeddings,
    forecast,
    likes,
    recommend,
    segments,
)
from clickloom.plans.run_dates import parse_run_date
from clickloom.sources.snapshot import event_history


def recommend_videos(
    spark: SparkSession, data_dir: str, trained_until: str = "2026-03-14"
) -> DataFrame:
    """Recommend ten unseen videos per user, as a personalized alternative to the hot list."""
    return recommend.recommend(
        event_history(spark, data_dir), parse_run_date(trained_until)
    )


def video_pv_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2026-03-15",
    last_date: str = "2026-03-21",
) -> DataFrame:
    """Return forecast and actual daily clicks for each video over a date range."""
    date_range = parse_run_date(first_date), parse_run_date(last_date)
    return forecast.forecast_clicks(event_history(spark, data_dir), *date_range)


def user_churn_scores(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-07"
) -> DataFrame:
    """Predict each recently active user's churn probability for the next two weeks."""
    return churn.churn_scores(event_history(spark, data_dir), parse_run_date(as_of))


def like_probability(
    spark: SparkSession, data_dir: str, trained_until: str = "2026-03-14"
) -> DataFrame:
    """Predict the probability that a user likes a video clicked after the training period."""
    return likes.like_probabilities(
        event_history(spark, data_dir), parse_run_date(trained_until)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments: mostly watching, liking, commenting or sharing."""
    return segments.segment_users(event_history(spark, data_dir))


def video_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each video, so that co-watched videos have similar vectors."""
    return embeddings.embed_videos(event_history(spark, data_dir))


def abnormal_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account's click behaviour."""
    return anomalies.score_users(event_history(spark, data_dir))
