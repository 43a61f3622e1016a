"""Video grouping shuffles verified edges between videos, not candidate edges."""

from clickloom.analytics.audiences import video_groups
from tests.building import collect_sorted_rows
from tests.measuring import measured


def test_candidate_edges_are_not_shuffled(spark, audiences, clicks):
    series = {"v0", "v0-sequel"}
    expected = [
        (video, "v0", 2) if video in series else (video, video, 1)
        for video in audiences
    ]
    with measured(spark) as metrics:
        assert collect_sorted_rows(video_groups(clicks)) == sorted(expected)
    assert max(metrics.shuffled_rows_by_stage.values()) <= clicks.count()


def test_events_are_scanned_once_to_build_audiences(spark, audiences, clicks):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert len(
        video_groups(clicks.mapInArrow(count_rows, clicks.schema)).collect()
    ) == len(audiences)
    assert rows_read.value == clicks.count()
