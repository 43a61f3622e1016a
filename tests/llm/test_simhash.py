"""Tests for SimHash fingerprints and clusters against naive bit voting and all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clickloom.llm import simhash
from clickloom.llm.tiles import find_spanning_edges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
    split_words,
)
from tests.llm.graphs import reference_connected_components


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit, count in enumerate(votes) if 2 * count > len(hashes))


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 300) for _ in range(6)]
    texts = [
        f"{rng.choice(base_texts)} {generate_text(rng, rng.randrange(6))}"
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "two words", generate_text(rng, 130_000)]
    fingerprints = [fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_connected_components(range(len(texts)), edges)

    result = simhash.find_near_duplicates(documents(spark, texts))
    expected = [
        (f"{value:016x}", components[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert collect_by_doc_id(result, "fingerprint", "component_id") == expected
    assert len(base_texts) < len(set(components.values())) < len(set(fingerprints))


@pytest.mark.parametrize("radius, tile_size", [(0, 1024), (2, 1024), (2, 2), (3, 16)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(400)] + [0, 2**64 - 1]
    for i in range(1100):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        values.append((rng.choice(values) if i % 2 else values[0]) ^ flip_mask)
    unsigned = np.unique(np.array(values, np.uint64))
    nodes = unsigned.view(np.int64)
    near_pairs = nodes[
        np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)
    ]

    nodes_df = table(spark, [(node,) for node in nodes.tolist()], "node long")
    edges = simhash.find_fingerprint_edges(nodes_df, radius, tile_size).collect()
    assert reference_connected_components(
        nodes.tolist(), edges
    ) == reference_connected_components(nodes.tolist(), near_pairs.tolist())


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 1])
def test_spanning_edges_preserve_connected_components(density):
    left, right = np.arange(60), np.arange(60, 130)
    adjacency = np.random.default_rng(1).random((60, 70)) < density
    forest = find_spanning_edges(left, right, adjacency).tolist()
    edges = [(left[a], right[b]) for a, b in np.argwhere(adjacency)]
    assert reference_connected_components(
        range(130), forest
    ) == reference_connected_components(range(130), edges)
    assert len(forest) < 130


def test_drop_near_duplicates_shuffles_texts_once(spark, sample_dir, capsys):
    simhash.drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    text_side_plan = capsys.readouterr().out.split("documents.parquet")[0]
    assert text_side_plan.count("Exchange") == 1


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [(n, "the same text again", "a") for n in range(10, 2000)]
    rows += [(None, "The Same Text again", "b"), (10, "the same text again", "c")]
    rows += [
        (None, "nameless", "d"),
        (None, "nameless", "d"),
        (10, "under a used id", "e"),
    ]
    rows += [(2, None, None), (3, " ", "f")]
    deduped = simhash.drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, tag string")
    )
    assert sorted(map(tuple, deduped.collect()), key=str) == [
        (10, "the same text again", "a"),
        (10, "under a used id", "e"),
        (2, None, None),
        (None, "nameless", "d"),
    ]
