"""Tests for hash bucketing: a retried task must send its hashes to the same buckets."""

import numpy as np
from pyspark.sql import functions as F

from clickloom.llm import recurrence
from clickloom.llm.hashing import mix64
from clickloom.llm.recurrence import Probes, find_duplicate_positions
from clickloom.llm.rows import ensure_deterministic_order
from clickloom.scratch import materialize


def test_batching_is_independent_of_shuffle_order(spark):
    def collect_duplicate_positions(seed: int) -> list:
        def probe(text, row):
            yield Probes(
                row.to_numpy(), np.arange(len(row)), mix64(np.ones(len(row), int))
            )

        df = spark.range(200).select(
            F.lit("same").alias("text"), F.col("id").alias("row")
        )
        shuffled = df.sortWithinPartitions(F.rand(seed)).repartition(2, "row")
        return sorted(find_duplicate_positions(shuffled, probe, buckets=4).collect())

    first = collect_duplicate_positions(1)
    second = collect_duplicate_positions(2)
    assert len(first) == 200 and first == second


def test_materialized_input_is_not_sorted(spark):
    materialized = materialize(spark.range(10).repartition(2))
    assert ensure_deterministic_order(materialized, "id") is materialized


def test_payload_is_under_seven_bytes_per_hash_with_arbitrary_row_keys(
    spark, monkeypatch
):
    payload_sizes = []
    map_buckets = recurrence._map_buckets

    def map_buckets_spy(packets, *args):
        column_sizes = (
            F.zeroifnull(F.octet_length(name)) for name in packets.columns[1:]
        )
        payload_sizes.append(packets.agg(F.sum(sum(column_sizes))).first()[0])
        return map_buckets(packets, *args)

    def probe(text, row):
        """Yield 500 hashes per text, all unique except position 300, shared with one other text."""
        ids = np.repeat(text.cast("int64").to_numpy(), 500)
        positions = np.tile(np.arange(500), len(row))
        hashes = mix64(np.where(positions == 300, ids % 100, ids) * 500 + positions)
        yield Probes(np.repeat(row.to_numpy(), 500), positions, hashes)

    monkeypatch.setattr(recurrence, "_map_buckets", map_buckets_spy)
    texts = spark.range(0, 200, 1, 2).selectExpr(
        "string(id) AS text", "xxhash64(id) AS row"
    )
    actual = sorted(
        map(tuple, find_duplicate_positions(texts, probe, buckets=16).collect())
    )
    assert actual == sorted((row, [300], [301]) for _, row in texts.collect())
    assert payload_sizes[0] < 7 * 200 * 500
