"""Tests for binary codes and similarity search, checked against all-pairs cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm import jobs
from clickloom.llm.binary_codes import Codes, rotate, l2_normalise
from clickloom.llm.embeddings import SearchSettings, link_embeddings
from clickloom.specs import read_sql
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import table
from tests.llm.graphs import reference_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_at_cosine(rng, unit_vectors: np.ndarray, cosines) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise(
        noise - np.vecdot(noise, unit_vectors)[:, None] * unit_vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate pairs around the threshold, exact duplicates, and a cluster of a third of the rows."""
    rng = np.random.default_rng(dimensions)
    bases = l2_normalise(rng.normal(size=(300, dimensions)))
    neighbours = 7 * make_vectors_at_cosine(rng, bases, rng.uniform(0.94, 0.96, 300))
    cluster = make_vectors_at_cosine(rng, bases[[0] * 330], rng.uniform(0.95, 1, 330))
    return rng.permutation(
        np.r_[bases, neighbours, cluster, bases[[0, 1, 1] * 20]]
    ).astype("f4")


def test_estimates_are_unbiased_and_within_error_margins():
    rng = np.random.default_rng(1)
    vector = np.eye(1, 100)
    query = make_vectors_at_cosine(rng, vector, 0.9)
    errors, margins = [], []
    for seed in range(300):
        codes = Codes.of(rotate(vector, seed))
        errors.append(codes.estimates(rotate(query, seed)).item() - 0.9)
        margins.append(codes.margins(0.9, sigmas=1).item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / 300**0.5
    assert np.std(errors) == pytest.approx(np.mean(margins), rel=0.15)
    assert (np.abs(errors) < 5 * np.array(margins)).all()


@pytest.mark.parametrize("dimensions, tile_size", [(64, 4096), (64, 128), (100, 256)])
def test_links_and_groups_match_brute_force(spark, dimensions, tile_size):
    vectors = make_clustered_vectors(dimensions)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, group, n == group) for n, group in groups.items()
    ]

    df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    settings = SearchSettings(miss_rate=1e-7, tile_size=tile_size)
    assert sorted(map(tuple, link_embeddings(df, 0.95, settings).collect())) == expected


def test_recall_at_threshold_is_consistent_with_miss_rate(spark):
    rng = np.random.default_rng(2)
    bases = l2_normalise(rng.normal(size=(1000, 64)))
    vectors = np.r_[bases, make_vectors_at_cosine(rng, bases, 0.9501)]
    df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    result_df = link_embeddings(df, 0.95, SearchSettings(miss_rate=0.05, tile_size=128))
    assert 0.93 < np.mean([row.n_links for row in result_df.collect()]) < 1


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0])]
    rows += [
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [-2.0, -0.0]),
        (None, [0.0, -1.0]),
    ]
    result_df = link_embeddings(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, None)] + [
        (23, 2, 23, True)
    ] * 2
    expected += [(20, 1, 20, True), (21, 1, 20, False), (None, 2, 23, False)]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_handles_empty_input_with_conflicting_column_names(spark):
    df = table(
        spark,
        [],
        f"{EMBEDDING_SCHEMA}, id int, vector int, node int, kept int, n_links int",
    )
    assert link_embeddings(df).collect() == []


def test_job_matches_reference_sql(spark, tmp_path):
    vectors = [*make_clustered_vectors(64)[:300], None, np.zeros(64, "f4")]
    embeddings = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = run_sql(
        read_sql("clickloom.llm", "embedding_groups"), tmp_path, ["embeddings"]
    )
    assert_same_table(jobs.embedding_groups(spark, str(tmp_path)), expected)
