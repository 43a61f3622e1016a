"""Window backfills over a long history are distributed across many small tasks."""

import pytest

from clickloom.plans.jobs import hot_videos_window_backfill, video_pv_window_backfill
from tests.building import collect_sorted_rows
from tests.measuring import measured


@pytest.mark.parametrize(
    "rebuild", [hot_videos_window_backfill, video_pv_window_backfill]
)
def test_windows_per_task_are_bounded(spark, long_history, rebuild):
    with measured(spark) as metrics:
        windows_df = rebuild(spark, long_history)
    assert collect_sorted_rows(
        windows_df.filter("width_seconds = 10").groupBy("pv").count()
    ) == [(1, 15_000)]
    assert metrics.task_rows <= 4000
