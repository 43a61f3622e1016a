"""Model tests covering holdout accuracy, data leakage and edge-case input."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom.analytics.journeys import get_video_transitions
from clickloom.functions.times import DAY
from clickloom.models import jobs
from clickloom.models.anomalies import score_users
from clickloom.models.churn import churn_scores
from clickloom.models.embeddings import embed_videos
from clickloom.models.forecast import forecast_clicks
from clickloom.models.likes import like_probabilities
from clickloom.models.recommend import recommend
from clickloom.models.segments import RATE_COLUMNS, segment_users
from clickloom.sources import snapshot
from clickloom.specs import with_shared_views
from tests.building import NOON, make_detail_df, make_event, collect_sorted_rows
from tests.comparing import fetch_sql_rows

CUTOFF_DATE = "2026-03-14"


@pytest.fixture
def history(spark, sample_dir):
    return snapshot.event_history(spark, sample_dir)


def fetch_reference_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(fetch_sql_rows(with_shared_views(sql), data_dir))


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels)
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def assert_same_predictions(
    rows: list[tuple], expected_rows: list[tuple], key_length: int
) -> None:
    predictions = {row[:key_length]: row[-1] for row in rows}
    assert predictions == pytest.approx(
        {row[:key_length]: row[-1] for row in expected_rows}, rel=1e-6
    )


def videos_by_user(condition: str, data_dir: str) -> dict[int, set[str]]:
    sql = f"SELECT user_id, video_id FROM dated_history WHERE video_id IS NOT NULL AND {condition}"
    videos = defaultdict(set)
    for user, video in fetch_reference_rows(sql, data_dir):
        videos[user].add(video)
    return videos


def validate_recommendation_lists(
    rows: list[tuple], seen: dict[int, set[str]]
) -> dict[int, set[str]]:
    """Assert that recommendations are complete and ranked by score, then return the videos per user."""
    catalogue = set().union(*seen.values())
    recommendations = {
        user: list(zip(*user_rows))
        for user, user_rows in groupby(rows, key=lambda row: row[0])
    }
    assert recommendations.keys() == {user for user in seen if catalogue - seen[user]}
    for user, (_, ranks, videos, scores) in recommendations.items():
        unseen = catalogue - seen[user]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(videos) & unseen) == len(videos)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {user: set(columns[2]) for user, columns in recommendations.items()}


def test_recommendations_beat_popularity_baseline(spark, sample_dir, history):
    rows = collect_sorted_rows(jobs.recommend_videos(spark, sample_dir))
    seen = videos_by_user(f"day <= '{CUTOFF_DATE}'", sample_dir)
    holdout = videos_by_user(f"day > '{CUTOFF_DATE}' AND action = 'click'", sample_dir)
    recommendations = validate_recommendation_lists(rows, seen)

    user_counts = Counter(video for videos in seen.values() for video in videos)
    popular_videos = sorted(user_counts, key=lambda video: (-user_counts[video], video))
    baseline = {
        user: set([video for video in popular_videos if video not in seen[user]][:10])
        for user in seen
    }
    hits, baseline_hits = (
        sum(bool(recs[user] & holdout[user]) for user in seen)
        for recs in (recommendations, baseline)
    )
    assert hits > baseline_hits
    assert sum(
        len(recommendations[user] - baseline[user]) for user in seen
    ) >= 0.2 * len(rows)

    train_df = history.where(F.col("event_date") <= CUTOFF_DATE)
    assert_same_predictions(
        rows,
        collect_sorted_rows(recommend(train_df, date.fromisoformat(CUTOFF_DATE))),
        3,
    )


def test_recommends_all_unseen_videos_when_few_remain(spark):
    seen = {1: set(range(1500)), 2: set(range(3, 1500)), 3: {7}}
    seen = {user: set(map(str, videos)) for user, videos in seen.items()}
    events = [
        make_event(user, video, "like", None) for user in seen for video in seen[user]
    ]
    rows = collect_sorted_rows(
        recommend(make_detail_df(spark, events), date(2026, 3, 30))
    )
    assert validate_recommendation_lists(rows, seen)[2] == {"0", "1", "2"}


def test_recommendations_are_complete_on_edge_case_data(spark, odd_dir):
    rows = collect_sorted_rows(jobs.recommend_videos(spark, odd_dir))
    validate_recommendation_lists(
        rows, videos_by_user(f"day <= '{CUTOFF_DATE}'", odd_dir)
    )


def test_forecasts_cover_all_previously_clicked_videos(spark, data_dir):
    reference_sql = """
        SELECT target, video_id, count(*) FILTER (day = target - 1), count(*) FILTER (day = target)
        FROM dated_history, (SELECT DATE '2026-03-15' + n::INTEGER AS target FROM range(7) r(n))
        WHERE action = 'click' AND video_id IS NOT NULL
        GROUP BY target, video_id HAVING min(day) < target
    """
    rows = collect_sorted_rows(jobs.video_pv_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == fetch_reference_rows(reference_sql, data_dir)
    assert all(0 <= row[4] < np.inf for row in rows)


def test_forecast_is_trained_on_all_prior_days(spark, monkeypatch):
    monkeypatch.setattr("clickloom.models.regression.RIDGE", 0.0)
    rng = random.Random(1)
    start_date = date(2025, 1, 1)
    num_days = 400
    clicks = np.zeros((3, num_days + 1))
    clicks[:, :40] = [[1 + rng.randrange(9) for _ in range(40)] for _ in range(3)]
    clicks[0, num_days - 2] = 4
    events = [
        make_event(video=str(video), date=str(start_date + timedelta(days=int(day))))
        for video, day in np.argwhere(clicks)
        for _ in range(int(clicks[video, day]))
    ]

    def build_features(video: int, day: int) -> list[float]:
        means = (
            clicks[video, max(day - lookback, 0) : day].sum() / lookback
            for lookback in (1, 3, 7, 14)
        )
        return [1, *map(np.log1p, means)]

    feature_matrix = [
        build_features(video, day) for video in range(3) for day in range(1, num_days)
    ]
    weights = np.linalg.lstsq(feature_matrix, np.log1p(clicks[:, 1:num_days]).ravel())[
        0
    ]
    expected = [
        max(np.expm1(weights @ build_features(video, num_days)), 0)
        for video in range(3)
    ]
    target_date = start_date + timedelta(days=num_days)
    rows = collect_sorted_rows(
        forecast_clicks(make_detail_df(spark, events), target_date, target_date)
    )
    assert [row[-1] for row in rows] == pytest.approx(expected, abs=1e-9)


def test_forecasts_beat_previous_day_baseline_without_leakage(history):
    start_date = date(2026, 3, 15)
    rows = collect_sorted_rows(forecast_clicks(history, start_date, date(2026, 3, 21)))
    baseline, actual, predicted = np.log1p([row[2:] for row in rows]).T
    assert np.mean((predicted - actual) ** 2) <= 0.75 * np.mean(
        (baseline - actual) ** 2
    )

    point_in_time_df = forecast_clicks(
        history.where("event_date < '2026-03-17'"), start_date, date(2026, 3, 17)
    )
    assert_same_predictions(
        [row for row in rows if row[0].day <= 17],
        collect_sorted_rows(point_in_time_df),
        2,
    )


def test_churn_scores_cover_all_recently_active_users(spark, data_dir):
    reference_sql = """
        SELECT user_id, count(*) FILTER (day BETWEEN '2026-03-08' AND '2026-03-21') = 0
        FROM dated_history GROUP BY user_id
        HAVING count(*) FILTER (day BETWEEN '2026-02-22' AND '2026-03-07') > 0
    """
    rows = collect_sorted_rows(jobs.user_churn_scores(spark, data_dir))
    assert [row[:2] for row in rows] == fetch_reference_rows(reference_sql, data_dir)
    assert all(0 < row[2] < 1 for row in rows)


def test_churn_scores_meet_auc_and_calibration_targets_without_leakage(history):
    as_of = date(2026, 3, 7)
    rows = collect_sorted_rows(churn_scores(history, as_of))
    _, churned, probabilities = zip(*rows)
    assert area_under_roc(churned, probabilities) >= 0.75
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.05)
    point_in_time_df = churn_scores(
        history.where(F.col("event_date") <= str(as_of)), as_of
    )
    assert_same_predictions(rows, collect_sorted_rows(point_in_time_df), 1)


def test_like_probabilities_cover_all_holdout_clicks(spark, data_dir):
    reference_sql = f"""
        SELECT event_date, user_id, video_id, bool_or(action = 'like') FROM dated_history
        WHERE video_id IS NOT NULL AND day > '{CUTOFF_DATE}' GROUP BY ALL HAVING bool_or(action = 'click')
    """
    rows = collect_sorted_rows(jobs.like_probability(spark, data_dir))
    assert [row[:4] for row in rows] == fetch_reference_rows(reference_sql, data_dir)
    assert all(0 < row[4] < 1 for row in rows)


def test_like_probabilities_beat_constant_baseline_without_leakage(history):
    rows = collect_sorted_rows(
        like_probabilities(history, date.fromisoformat(CUTOFF_DATE))
    )
    *_, liked, probabilities = zip(*rows)
    assert area_under_roc(liked, probabilities) >= 0.72
    assert log_loss(liked, probabilities) < log_loss(liked, np.mean(liked))
    masked_df = history.where(f"event_date <= '{CUTOFF_DATE}' OR action = 'click'")
    assert_same_predictions(
        rows,
        collect_sorted_rows(
            like_probabilities(masked_df, date.fromisoformat(CUTOFF_DATE))
        ),
        3,
    )


@pytest.mark.parametrize(
    "known",
    [
        [],
        [make_event(date=CUTOFF_DATE)],
        [make_event(date=CUTOFF_DATE), make_event(1, "a", "like", date=CUTOFF_DATE)],
    ],
)
def test_like_model_handles_empty_or_single_class_training_data(spark, known):
    detail_df = make_detail_df(spark, [*known, make_event()])
    (row,) = like_probabilities(detail_df, date.fromisoformat(CUTOFF_DATE)).collect()
    assert 0 < row.probability < 1


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    users_pdf = jobs.user_segments(spark, data_dir).toPandas().sort_values("user_id")
    points = users_pdf[RATE_COLUMNS].to_numpy()
    segments = users_pdf["segment"].to_numpy()
    reference_sql = """
        SELECT user_id, avg((action = 'like')::INTEGER), avg((action = 'comment')::INTEGER),
               avg((action = 'share')::INTEGER)
        FROM event_history GROUP BY user_id
    """
    expected = np.array(fetch_reference_rows(reference_sql, data_dir))
    assert users_pdf[["user_id", *RATE_COLUMNS]].to_numpy() == pytest.approx(expected)

    assert set(segments) == {0, 1, 2, 3}
    centroids = users_pdf.groupby("segment")[RATE_COLUMNS].mean().to_numpy()
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * total_sum_of_squares


@pytest.mark.parametrize("actions", [["click", "like", "comment", "share"], ["click"]])
def test_segments_are_numbered_by_dominant_action(spark, actions):
    events = [make_event(user, action=action) for user, action in enumerate(actions)]
    segments_df = segment_users(make_detail_df(spark, events)).select(
        "user_id", "segment"
    )
    assert collect_sorted_rows(segments_df) == [
        (user, user) for user in range(len(actions))
    ]


def test_embeddings_distinguish_holdout_transitions_from_negative_samples(history):
    embeddings_df = embed_videos(history.where(F.col("event_date") <= CUTOFF_DATE))
    vectors = {row.video_id: np.array(row.embedding) for row in embeddings_df.collect()}
    holdout_df = get_video_transitions(
        history.where(F.col("event_date") > CUTOFF_DATE)
    ).select("video_id", "next_video_id")
    positives = [
        pair for pair in collect_sorted_rows(holdout_df) if set(pair) <= vectors.keys()
    ]
    random_targets = random.Random(0).sample(
        [target for _, target in positives], len(positives)
    )
    negatives = [
        (video, target)
        for (video, _), target in zip(positives, random_targets)
        if video != target
    ]
    similarities = [
        vectors[video] @ vectors[target] for video, target in positives + negatives
    ]
    assert (
        area_under_roc([True] * len(positives) + [False] * len(negatives), similarities)
        >= 0.75
    )


def test_all_clicked_videos_have_unit_norm_embeddings(spark, odd_dir):
    rows = collect_sorted_rows(jobs.video_embeddings(spark, odd_dir))
    clicked_videos = fetch_reference_rows(
        "SELECT DISTINCT video_id FROM history_clicks", odd_dir
    )
    assert [row[:1] for row in rows] == clicked_videos
    assert np.linalg.norm([row[2] for row in rows], axis=1) == pytest.approx(1)


def test_videos_in_same_series_are_nearest_neighbours(spark):
    rng = random.Random(4)
    events = [
        make_event(user, f"{user % 12}-{rng.randrange(6)}", second=NOON + step)
        for user in range(240)
        for step in range(6)
    ]
    videos, _, vectors = zip(
        *collect_sorted_rows(embed_videos(make_detail_df(spark, events), dimensions=12))
    )
    neighbour_indices = np.argsort(-np.array(vectors) @ np.array(vectors).T, axis=1)[
        :, :6
    ]
    series_ids = np.array([video.split("-")[0] for video in videos])
    assert np.mean(series_ids[neighbour_indices] == series_ids[:, None]) >= 0.95


def test_flags_click_floods_and_slow_click_inflation_with_few_false_positives(
    spark, sample_dir, history
):
    # This synthetic account clicks one video every five minutes, evading any per-minute rate limit.
    slow_clicks = [
        make_event(-1, "207", second=NOON + offset)
        for offset in range(0, DAY // 2, 300)
    ]
    scores_pdf = score_users(
        history.union(make_detail_df(spark, slow_clicks))
    ).toPandas()
    flooding_users_sql = """
        SELECT DISTINCT user_id FROM history_clicks WHERE event_time IS NOT NULL
        GROUP BY user_id, video_id, date_trunc('minute', event_time) HAVING count(*) > 30
    """
    flagged_users = set(scores_pdf.user_id[scores_pdf.is_abnormal])
    assert flagged_users >= {-1} | {
        user for (user,) in fetch_reference_rows(flooding_users_sql, sample_dir)
    }
    assert len(flagged_users) <= 0.02 * len(scores_pdf)


def test_all_users_have_finite_anomaly_scores_on_edge_case_data(spark, odd_dir):
    scores = collect_sorted_rows(
        jobs.abnormal_user_scores(spark, odd_dir).select("user_id", "anomaly_score")
    )
    expected_users = fetch_reference_rows(
        "SELECT DISTINCT user_id FROM event_history", odd_dir
    )
    assert [row[:1] for row in scores] == expected_users
    assert all(0 <= score < np.inf for _, score in scores)
