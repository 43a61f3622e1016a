"""Tests that co-viewing counts video pairs within tasks instead of shuffling them."""

from clickloom.analytics.audiences import co_viewed
from tests.building import collect_sorted_rows
from tests.measuring import measured


def test_video_pairs_are_not_shuffled(spark, audiences, clicks):
    expected = []
    for video, users in audiences.items():
        candidates = (
            (-len(users & audiences[other]), other)
            for other in audiences
            if other != video
        )
        for rank, (neg_overlap, other) in enumerate(sorted(candidates)[:3], start=1):
            expected.append(
                (video, rank, other, -neg_overlap, -neg_overlap / len(users))
            )
    with measured(spark) as usage:
        assert collect_sorted_rows(co_viewed(clicks, length=3)) == sorted(expected)
    assert max(usage.shuffled_rows_by_stage.values()) <= clicks.count()


def test_more_stripes_do_not_increase_shuffled_rows_per_video(
    spark, audiences, clicks, monkeypatch
):
    with measured(spark) as baseline:
        expected = collect_sorted_rows(co_viewed(clicks, length=3))
    monkeypatch.setattr("clickloom.operators.set_tiles.STRIPE_ROWS", 2000)
    with measured(spark) as usage:
        assert collect_sorted_rows(co_viewed(clicks, length=3)) == expected
    assert (
        usage.shuffled_rows_by_stage.total()
        < baseline.shuffled_rows_by_stage.total() + len(audiences)
    )
