"""Compare the distributed operators with brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.operators import overlap
from clickloom.operators.components import connected_components
from clickloom.operators.overlap import find_similar_pairs, find_top_overlaps
from clickloom.operators.pagerank import pagerank
from clickloom.operators.running import with_running_aggregates
from clickloom.operators.sequences import (
    session_block,
    find_session_starts,
    match_as_of,
    with_predecessors,
)
from clickloom.session import scoped_settings
from tests.building import make_df, sort_nulls_last, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span several tasks, as large ones do."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            step,
            rng.choice([None, -3, step % 97]),
        )
        for step in range(600)
    ]
    expected = []
    for _, group in groupby(sort_nulls_last(rows), key=lambda row: row[0]):
        values = []
        for row in group:
            values += [] if row[2] is None else [row[2]]
            expected.append((*row, sum(values), max(values, default=None)))

    value = F.col("value")
    input_df = make_df(spark, rows, "key string, step bigint, value bigint")
    actual_df = with_running_aggregates(
        input_df, ["step"], ["key"], totals={"sum": value}, maxima={"max": value}
    )
    assert collect_sorted_rows(actual_df) == expected


@pytest.fixture
def timelines(spark):
    """Return events skewed towards one key, with timestamps before and after the epoch."""
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(-300, 300), rng.choice("abc"))
        for _ in range(400)
    ]
    events_df = make_df(spark, rows * 2, "key bigint, time bigint, item string")
    return rows * 2, events_df.withColumn("time", F.timestamp_seconds("time"))


def test_predecessors_are_found_across_time_blocks(timelines):
    rows, events_df = timelines
    distinct_rows = sorted(set(rows))
    expected = [
        (key, item, previous[2], lag)
        for lag in (1, 2)
        for previous, (key, time, item) in zip(distinct_rows, distinct_rows[lag:])
        if previous[0] == key and time - previous[1] <= 10
    ]
    actual_df = with_predecessors(
        events_df, "key", "time", "item", within_seconds=10, depth=2
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_match_as_of_finds_latest_match_across_time_blocks(timelines):
    rows, events_df = timelines

    def get_latest_match_time(key, time):
        match_times = (
            ts
            for row_key, ts, item in rows
            if item == "a" and row_key == key and 0 <= time - ts <= 10
        )
        return max(match_times, default=None)

    actual_df = match_as_of(
        events_df, F.col("item") == "a", F.lit(True), ["key"], "time", 10
    )
    assert collect_sorted_rows(actual_df) == sort_nulls_last(
        (*row, get_latest_match_time(*row[:2])) for row in rows
    )


def test_sessions_are_merged_across_time_blocks(timelines):
    rows, events_df = timelines
    expected = []
    for key, time, item in sorted(rows):
        same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= 7
        )
        expected.append((key, time, item, expected[-1][3] if same_session else time))
    session_starts_df = find_session_starts(events_df, "key", "time", gap_seconds=7)
    actual_df = events_df.select("*", session_block("time", 7)).join(
        session_starts_df, ["key", "block"]
    )
    assert collect_sorted_rows(actual_df.drop("block")) == expected


def make_overlapping_sets(spark, broad_members: int):
    """Build memberships where regular members have a few nearby items and broad ones half of all."""
    rng = random.Random(broad_members)
    members_by_item = defaultdict(set)
    for member in range(60):
        for _ in range(4):
            members_by_item[str(member % 10 * 3 + rng.randrange(5))].add(member)
    for member in range(100, 100 + broad_members):
        for item in rng.sample(range(70), 35):
            members_by_item[str(item)].add(member)
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    return members_by_item, make_df(spark, rows, "item string, member bigint")


def assert_top_partners_are_exact(members_by_item: dict, memberships_df) -> None:
    expected = []
    for item, members in members_by_item.items():
        overlaps = sorted(
            (-len(members & members_by_item[other]), other)
            for other in members_by_item
            if other != item
        )
        expected += [
            (item, len(members), other, -neg_overlap, rank)
            for rank, (neg_overlap, other) in enumerate(overlaps[:3], start=1)
            if neg_overlap
        ]
    actual_df = find_top_overlaps(memberships_df, n=3, tile_size=8)
    assert collect_sorted_rows(
        actual_df.select("item", "size", "other", "shared", "rank")
    ) == sorted(expected)


@pytest.mark.parametrize("broad_members", [0, 1, 4, 13])
def test_top_overlaps_are_exact_with_high_degree_members(spark, broad_members):
    assert_top_partners_are_exact(*make_overlapping_sets(spark, broad_members))


def make_catalogue_with_crawlers(spark, num_items: int, crawlers: int, share: float):
    """Build memberships with three adjacent items per member and a share of all per crawler."""
    rng = random.Random(crawlers)
    members_by_item = {
        item: {item // 3, *(-n for n in range(1, crawlers + 1) if rng.random() < share)}
        for item in range(num_items)
    }
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    return members_by_item, make_df(spark, rows, "item bigint, member bigint")


@pytest.mark.parametrize(("crawlers", "share"), [(11, 1), (70, 0.8)])
def test_top_overlaps_are_exact_with_many_crawlers(spark, crawlers, share):
    assert_top_partners_are_exact(
        *make_catalogue_with_crawlers(spark, 300, crawlers, share)
    )


def test_candidate_pairs_grow_linearly_with_crawled_catalogue_size(spark, monkeypatch):
    pair_counts = []
    original_tiled_join = overlap._meet_in_tiles

    def join_and_count_pairs(*args):
        pair_counts[-1] += original_tiled_join(*args).count()
        return original_tiled_join(*args)

    monkeypatch.setattr(overlap, "_meet_in_tiles", join_and_count_pairs)
    for num_items in (300, 600):
        pair_counts.append(0)
        assert_top_partners_are_exact(
            *make_catalogue_with_crawlers(spark, num_items, crawlers=50, share=1)
        )
    assert 0 < pair_counts[1] <= 2 * pair_counts[0] < 2000


@pytest.mark.parametrize(
    ("broad_members", "threshold", "min_size", "min_shared"),
    [(0, Fraction(3, 10), 5, 1), (5, Fraction(3, 10), 1, 3), (9, Fraction(1, 2), 1, 1)],
)
def test_similar_pairs_match_brute_force_jaccard(
    spark, broad_members, threshold, min_size, min_shared
):
    members_by_item, memberships_df = make_overlapping_sets(spark, broad_members)
    expected = []
    for item, other in combinations(
        sorted(key for key in members_by_item if len(members_by_item[key]) >= min_size),
        2,
    ):
        overlap_size = len(members_by_item[item] & members_by_item[other])
        union_size = len(members_by_item[item] | members_by_item[other])
        if (
            overlap_size >= min_shared
            and Fraction(overlap_size, union_size) >= threshold
        ):
            expected.append((item, other, overlap_size, overlap_size / union_size))
    actual_df = find_similar_pairs(
        memberships_df, threshold, min_size, min_shared, tile_size=8
    )
    assert expected and collect_sorted_rows(actual_df) == expected


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(node, 1000) for node in range(1001, 1200)]
    pair = [(-1, -2), (-2, -1), (-1, -1)]
    edges_df = make_df(spark, [*chain, *star, *pair], "node bigint, neighbour bigint")
    components = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 1200)),
    ]


def test_pagerank_matches_linear_system_solution(spark):
    rng = random.Random(3)
    cycle_edges = [(node, (node + 1) % 20, 1) for node in range(20)]
    random_edges = [
        (node, rng.randrange(60), rng.randint(1, 9)) for node in [*range(20, 50)] * 2
    ]
    num_nodes = 62
    weights = np.zeros((num_nodes, num_nodes))
    for node, target, weight in cycle_edges + random_edges:
        weights[node, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = make_df(
        spark, cycle_edges + random_edges, "node bigint, target bigint, weight bigint"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            pagerank(spark.range(num_nodes).toDF("node"), edges_df)
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-8)
