"""Tests that Python workers receive complete groups and their tasks do not leak executor memory."""

import numpy as np

from clickloom.llm import workers
from clickloom.llm.hashing import mix64
from clickloom.llm.recurrence import Probes, find_duplicate_positions
from clickloom.session import scoped_settings


def test_bucket_tasks_do_not_leak_arrow_buffers(spark):
    def probe(text, row):
        yield Probes(
            row.to_numpy(), np.zeros(len(row), int), mix64(np.ones(len(row), int))
        )

    allocator = spark._jvm.org.apache.spark.sql.util.ArrowUtils.rootAllocator()
    texts = spark.range(200).selectExpr("'same' AS text", "id AS row")
    allocated_before = allocator.getAllocatedMemory()
    assert find_duplicate_positions(texts, probe, buckets=16).count() == 200
    assert allocator.getAllocatedMemory() <= allocated_before


def test_map_groups_handles_groups_spanning_batches_and_null_keys(spark):
    def summarize(group):
        yield group["a"][:1].to_pylist(), group["b"][:1].to_pylist(), [len(group)]

    df = spark.range(120).selectExpr("nullif(id % 4, 0) AS a", "string(id % 3) AS b")
    groups = workers.map_groups(
        df, ["a", "b"], "a long, b string, size long", summarize
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = groups.collect()
    assert len(actual) == 12
    assert set(actual) == {(a, b, 10) for a in (None, 1, 2, 3) for b in "012"}
