"""Tests that reaction-to-click attribution splits a long history across many small tasks."""

from clickloom.analytics.jobs import reaction_attribution
from tests.building import collect_sorted_rows
from tests.measuring import measured


def test_attribution_bounds_rows_per_task(spark, long_history):
    with measured(spark) as usage:
        delays = collect_sorted_rows(
            reaction_attribution(spark, long_history).select("seconds_after_click")
        )
    assert delays == [(7,)] * 15_000
    assert usage.task_rows <= 4000
