"""User features over a long history are aggregated across many small tasks."""

from clickloom.models.jobs import abnormal_user_scores
from tests.building import collect_sorted_rows
from tests.measuring import measured


def test_events_per_task_are_bounded(spark, long_history):
    with measured(spark) as metrics:
        scores_df = abnormal_user_scores(spark, long_history)
    assert collect_sorted_rows(
        scores_df.groupBy("click_count", "peak_minute_clicks").count()
    ) == [(1, 1, 15_000)]
    assert metrics.task_rows <= 4000
