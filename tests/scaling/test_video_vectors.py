"""Each embedding iteration shuffles only a few rows per video, regardless of the task count."""

from math import isqrt

from clickloom.models.embeddings import embed_videos
from clickloom.session import scoped_settings
from tests.measuring import measured


def test_extra_iteration_shuffles_bounded_rows_per_video(spark, audiences, clicks):
    def measure_shuffled_rows(iterations: int) -> int:
        with measured(spark) as metrics:
            assert len(embed_videos(clicks, 4, iterations).collect()) == len(audiences)
        return metrics.shuffled_rows_by_stage.total()

    max_rows_per_video = 2 * isqrt(spark.sparkContext.defaultParallelism) + 4
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with scoped_settings(spark, settings):
        assert measure_shuffled_rows(2) - measure_shuffled_rows(
            1
        ) <= max_rows_per_video * len(audiences)


def test_first_iteration_shuffles_only_partial_sums(spark, audiences, clicks):
    def measure_shuffled_bytes(dimensions: int) -> int:
        with measured(spark) as metrics:
            assert len(embed_videos(clicks, dimensions, passes=1).collect()) == len(
                audiences
            )
        return metrics.shuffled_bytes

    cores = spark.sparkContext.defaultParallelism
    vectors_per_video = (measure_shuffled_bytes(24) - measure_shuffled_bytes(4)) / (
        20 * 8 * len(audiences)
    )
    assert vectors_per_video < cores // isqrt(cores) + 1
