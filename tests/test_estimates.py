"""Validate approximate and iterative jobs against exact reference results."""

from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.analytics import estimates, jobs
from clickloom.specs import load_spec_sql, with_shared_views
from clickloom.streaming.jobs import stream_daily_uv_approx
from tests.comparing import fetch_sql_rows


def assert_users_within_allowed_error(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - user_count), user_count)
        for key, user_count in exact.items()
    ]
    assert all(error <= max(0.15 * user_count, 5) for error, user_count in errors)
    assert (
        np.mean([error <= max(0.05 * user_count, 2) for error, user_count in errors])
        >= 0.99
    )


def test_merged_sketches_estimate_distinct_users_per_period(spark, data_dir):
    reference_sql = """
        SELECT kind, date_trunc(kind, day)::DATE, video_id, count(DISTINCT user_id)
        FROM dated_history, (VALUES ('day'), ('week'), ('month')) kinds(kind)
        WHERE video_id IS NOT NULL GROUP BY ALL
    """
    assert_users_within_allowed_error(
        {
            row[:3]: row[3]
            for row in jobs.video_uv_mergeable_approx(spark, data_dir).collect()
        },
        {
            row[:3]: row[3]
            for row in fetch_sql_rows(with_shared_views(reference_sql), data_dir)
        },
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    detail_df = spark.range(400_000).select(
        (F.col("id") % 300_000).alias("user_id"),
        F.lit("hot").alias("video_id"),
        F.when(F.col("id") < 200_000, "2026-03-30")
        .otherwise("2026-03-31")
        .alias("event_date"),
    )
    sketches_df = estimates.build_daily_sketches(detail_df)
    assert all(len(row.digest) < 9000 for row in sketches_df.collect())
    weekly_row = (
        estimates.users_per_period(sketches_df).filter("period_kind = 'week'").first()
    )
    assert weekly_row.uv_estimate == pytest.approx(300_000, rel=0.05)


def test_streaming_job_reports_approximate_uv_and_exact_pv(spark, data_dir):
    exact_rows = fetch_sql_rows(
        load_spec_sql("clickloom.streaming", "stream_video_daily_upsert"), data_dir
    )
    assert_users_within_allowed_error(
        {row[:3]: row[3] for row in stream_daily_uv_approx(spark, data_dir).collect()},
        {row[:3]: row[3] for row in exact_rows},
    )


def assert_frequent_videos(
    estimated_rows: list[tuple], exact_rows: list[tuple]
) -> None:
    estimates_by_key = {row[:2]: row[2:] for row in estimated_rows}
    assert len(estimates_by_key) == len(estimated_rows)
    assert estimates_by_key.keys() <= {row[:2] for row in exact_rows}
    for day, video, clicks, day_clicks in exact_rows:
        if (day, video) in estimates_by_key:
            assert 200 * clicks >= day_clicks
            expected_clicks = pytest.approx(clicks, abs=day_clicks / 200)
            assert estimates_by_key[day, video] == (expected_clicks, day_clicks)
        else:
            assert 100 * clicks < day_clicks


def test_daily_frequent_videos_are_within_error_bounds(spark, data_dir):
    reference_sql = """
        SELECT event_date, video_id, count(*),
               (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT
        FROM history_clicks GROUP BY event_date, video_id
    """
    estimated_rows = jobs.frequent_videos_approx(spark, data_dir).collect()
    assert_frequent_videos(
        estimated_rows, fetch_sql_rows(with_shared_views(reference_sql), data_dir)
    )


def test_finds_frequent_videos_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    video_col = (
        F.when(id_col % 100 == 0, "just frequent")
        .when(id_col % 250 == 1, "too rare")
        .when(id_col % 3 == 2, "hot")
        .otherwise(id_col.cast("string"))
    )
    detail_df = spark.range(100_000).select(
        video_col.alias("video_id"),
        F.lit("click").alias("action"),
        F.lit("day").alias("event_date"),
    )
    exact_df = detail_df.groupBy("event_date", "video_id").agg(
        F.count("*"), F.lit(100_000)
    )
    assert_frequent_videos(
        estimates.frequent_videos(detail_df).collect(), exact_df.collect()
    )


def test_delay_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    reference_sql = """
        SELECT epoch(date_trunc('hour', arrived_at))::BIGINT,
               list_sort(list(epoch_us(arrived_at) // 1000 - 1000 * ts))
        FROM topic_events WHERE is_valid AND ts IS NOT NULL GROUP BY ALL
    """
    delays_by_hour = dict(fetch_sql_rows(with_shared_views(reference_sql), data_dir))
    quantiles_df = jobs.arrival_delay_quantiles(spark, data_dir)
    rows = quantiles_df.withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(delays_by_hour, (50, 90, 95, 99))
    )
    for hour, percentile, delay, count in rows:
        delays = delays_by_hour[hour]
        ranks = range(bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1)
        assert count == len(delays)
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_video_pagerank_converges_to_fixed_point(spark, data_dir):
    scores = dict(jobs.video_pagerank(spark, data_dir).collect())
    clicked_videos_sql = (
        "SELECT DISTINCT video_id FROM history_clicks WHERE event_time IS NOT NULL"
    )
    assert scores.keys() == {
        video
        for (video,) in fetch_sql_rows(with_shared_views(clicked_videos_sql), data_dir)
    }

    transitions = fetch_sql_rows(
        load_spec_sql("clickloom.analytics", "next_video_transitions"), data_dir
    )
    dangling_nodes = scores.keys() - {transition[0] for transition in transitions}
    base_score = (0.15 + 0.85 * sum(scores[video] for video in dangling_nodes)) / len(
        scores
    )
    next_scores = dict.fromkeys(scores, base_score)
    for video, next_video, _, _, probability in transitions:
        next_scores[next_video] += 0.85 * probability * scores[video]
    assert scores == pytest.approx(next_scores, rel=1e-8)
    assert sum(scores.values()) == pytest.approx(1)
