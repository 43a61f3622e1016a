"""Candidate pairs for audience similarity are verified in the task that generates them."""

import pytest

from clickloom.analytics.audiences import similar_audiences
from clickloom.operators import set_tiles
from tests.building import make_detail_df, make_event, collect_sorted_rows
from tests.measuring import measured


def test_candidate_pairs_are_not_shuffled(spark, clicks):
    with measured(spark) as metrics:
        actual = collect_sorted_rows(similar_audiences(clicks))
    assert actual == [("v0", "v0-sequel", 40, pytest.approx(40 / 41))]
    assert max(metrics.shuffled_rows_by_stage.values()) <= clicks.count()


def test_audience_shuffle_does_not_grow_with_stripe_count(
    spark, audiences, clicks, monkeypatch
):
    with measured(spark) as baseline_metrics:
        expected = collect_sorted_rows(similar_audiences(clicks))
    monkeypatch.setattr(set_tiles, "STRIPE_ROWS", 2000)
    with measured(spark) as metrics:
        assert collect_sorted_rows(similar_audiences(clicks)) == expected
    assert (
        metrics.shuffled_rows_by_stage.total()
        < baseline_metrics.shuffled_rows_by_stage.total() + len(audiences)
    )


def test_hot_video_audience_is_not_looked_up_for_every_niche_video(spark, monkeypatch):
    lookup_count = spark.sparkContext.accumulator(0)
    original_portions = set_tiles._portions

    def count_lookups(sizes, limit):
        lookup_count.add(int(sizes.sum()))
        return original_portions(sizes, limit)

    # Viewers of niche videos have watched the fewest videos, so they are the join keys for candidate pairs.
    events = [make_event(user, "hot") for user in range(2000)]
    events += [make_event(user, f"niche{user}") for user in range(1500)]
    events += [
        make_event(user, f"{prefix}{user}")
        for user in range(1500, 2000)
        for prefix in "ab"
    ]
    events += [
        make_event(-user, f"niche{n}")
        for n in range(1500)
        for user in range(n + 1, n + 5)
    ]
    monkeypatch.setattr(set_tiles, "_portions", count_lookups)
    actual = collect_sorted_rows(
        similar_audiences(make_detail_df(spark, events)).select("shared_users")
    )
    assert actual == [(3,)] * 1499
    assert 0 < lookup_count.value < 20 * len(events)
