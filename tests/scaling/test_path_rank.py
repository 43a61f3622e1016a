"""PageRank scores stay on the executors regardless of the number of iterations."""

import pytest

from clickloom.operators.pagerank import pagerank
from tests.building import make_df, collect_sorted_rows
from tests.measuring import measured


def test_iterations_do_not_broadcast_scores(spark):
    ring_edges = [(node, (node + 1) % 20, 1) for node in range(20)]
    edges_df = make_df(spark, ring_edges, "node bigint, target bigint, weight bigint")
    with measured(spark) as metrics:
        scores = collect_sorted_rows(pagerank(spark.range(20).toDF("node"), edges_df))
    assert [score for _, score in scores] == pytest.approx([1 / 20] * 20)
    assert metrics.broadcasts <= 1
