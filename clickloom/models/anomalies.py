"""Anomaly detection for accounts with unusual click behaviour."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import REACTIONS, is_action
from clickloom.functions.times import MINUTE, floor_to_multiple
from clickloom.functions.vectors import weighted_sum
from clickloom.operators.moments import product_sums
from clickloom.scratch import materialize
from clickloom.session import small_tasks

FEATURES = (
    "clicks_per_video",
    "clicks_per_day",
    "clicks_per_reaction",
    "peak_video_day_clicks",
    "peak_minute_clicks",
)
# Fraction of users kept for each refit: those closest to the previous fit.
INLIER_FRACTION = 0.95
NUM_REFITS = 2
# Added to every variance so that a near-constant feature cannot dominate the score.
MIN_VARIANCE = 0.01


def score_users(detail: DataFrame, anomaly_threshold: float = 8.0) -> DataFrame:
    """Return each user's features, `anomaly_score` and most extreme feature (`main_signal`).

    The score is the Mahalanobis distance of the log-transformed features from the inlier users.
    It also detects combinations that per-feature thresholds would miss, such as slow, steady
    clicking on one video. Outliers are excluded from the fit, as in the concentration steps of
    Rousseeuw and Van Driessen (1999), so that accounts with inflated clicks cannot mask themselves.
    """
    with small_tasks(detail):
        users = materialize(_build_features(detail))
    log_features = [F.log1p(feature) for feature in FEATURES]
    distance, z_scores = _fit_gaussian(users, log_features)
    for _ in range(NUM_REFITS):
        (cutoff,) = users.agg(F.percentile_approx(distance, INLIER_FRACTION)).first()
        distance, z_scores = _fit_gaussian(
            users.filter(distance <= F.lit(cutoff)), log_features
        )

    feature_scores = [
        F.struct(F.abs(z_score).alias("size"), F.lit(feature).alias("signal"))
        for feature, z_score in zip(FEATURES, z_scores)
    ]
    return users.withColumns(
        {
            "anomaly_score": distance,
            "main_signal": F.greatest(*feature_scores)["signal"],
            "is_abnormal": distance >= anomaly_threshold,
        }
    )


def _build_features(detail: DataFrame) -> DataFrame:
    clicks = F.sum("clicks")
    click_stats = (
        detail.groupBy("user_id", "video_id", "event_date")
        .agg(
            F.count_if(is_action("click")).alias("clicks"),
            F.count_if(is_action(*REACTIONS)).alias("reactions"),
        )
        .groupBy("user_id")
        .agg(
            clicks.alias("click_count"),
            (clicks / F.greatest(F.count_distinct("video_id"), F.lit(1))).alias(
                "clicks_per_video"
            ),
            (clicks / F.count_distinct("event_date")).alias("clicks_per_day"),
            (clicks / (F.sum("reactions") + 1)).alias("clicks_per_reaction"),
            F.max("clicks").alias("peak_video_day_clicks"),
        )
    )
    minute_peaks = (
        detail.filter(is_action("click") & F.col("event_time").isNotNull())
        .groupBy("user_id", floor_to_multiple(F.unix_seconds("event_time"), MINUTE))
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("peak_minute_clicks"))
    )
    return click_stats.join(minute_peaks, "user_id", "left").fillna(
        0, ["peak_minute_clicks"]
    )


def _fit_gaussian(
    users: DataFrame, features: list[Column]
) -> tuple[Column, list[Column]]:
    """Fit a Gaussian and return expressions for Mahalanobis distance and per-feature z-scores."""
    moments = product_sums(users, [F.lit(1.0), *features])
    moments /= max(moments[0, 0], 1.0)
    means = moments[0, 1:]
    covariance = (
        moments[1:, 1:] - np.outer(means, means) + MIN_VARIANCE * np.eye(len(features))
    )
    centred = [feature - float(mean) for feature, mean in zip(features, means)]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    squared_distance = sum(weighted_sum(centred, row) ** 2 for row in whitening)
    stddevs = np.sqrt(np.diag(covariance))
    return F.sqrt(squared_distance), [
        value / float(std) for value, std in zip(centred, stddevs)
    ]
