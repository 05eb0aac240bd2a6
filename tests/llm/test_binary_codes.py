"""Test nearest-neighbour search against a brute-force reference implementation."""

import numpy as np
import pytest

from studytrace.llm import binary_codes, jobs
from studytrace.llm.binary_codes import (
    build_index,
    estimate_distances,
    find_nearest_neighbours,
)
from studytrace.llm.tables import EMBEDDINGS
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(spark.createDataFrame(list(rows), EMBEDDINGS.schema))


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), "f").astype(float)
    expected = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[ids == query_id]) ** 2).sum(1))
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return expected


@pytest.fixture(scope="module")
def vectors() -> dict:
    """Return equal numbers of scattered, tightly clustered and identical vectors, keyed by ID."""
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(600, 48)) * rng.uniform(0.5, 2, (600, 1)) + 5
    clustered = scattered[rng.integers(5, size=600)] + rng.normal(0, 0.01, (600, 48))
    matrix = rng.permutation(np.vstack([scattered, clustered, scattered[[9] * 600]]))
    return dict(enumerate(matrix.tolist()))


@pytest.mark.parametrize("shard_values", [1 << 21, 48 * 80])
def test_recall_with_ties_and_exact_scores(spark, vectors, shard_values):
    embeddings = table(spark, vectors.items())
    queries = embeddings.filter("vec_id % 20 = 0")
    actual = find_nearest_neighbours(
        build_index(embeddings, shard_values=shard_values), queries
    ).collect()
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20))
    assert len(actual) == len(expected)
    assert len(set(actual) & set(expected)) >= 0.99 * len(expected)


def test_error_bounds_hold_and_prune_most_candidates(spark):
    matrix = np.random.default_rng(1).normal(size=(2000, 64)).astype("f").astype(float)
    index = build_index(table(spark, enumerate(matrix[20:].tolist())))
    shard = index.entries.orderBy("vec_id").toArrow()
    quantiser = binary_codes.Quantiser(*index.cells.centres, index.rotation)
    ((_, estimates, errors),) = estimate_distances(shard, quantiser, matrix[:20])
    exact = ((matrix[:20, None] - matrix[20:]) ** 2).sum(2)
    assert abs(np.mean((estimates - exact) / errors)) < 0.05
    assert np.mean(np.abs(estimates - exact) <= 3 * errors) > 0.99
    assert np.mean(estimates - 3 * errors <= np.sort(exact)[:, 9:10]) < 0.15


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1e30, -1e30]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [0.0] * 3,
    ]
    embeddings = table(
        spark,
        [*valid.items(), (2, valid[2]), (None, [1.0, 1.0]), *enumerate(invalid, 10)],
    )
    actual = find_nearest_neighbours(build_index(embeddings), embeddings)
    assert sorted(actual.collect()) == brute_force_neighbours(valid, valid)


def test_vectors_of_mixed_dimensions_are_zero_padded(spark):
    embeddings = table(
        spark, enumerate([[1.0, 2.0], [2.0, 1.0], [4.0], [1.0, 2.0, 3.0]])
    )
    padded = dict(enumerate([[1, 2, 0], [2, 1, 0], [4, 0, 0], [1, 2, 3]]))
    actual = find_nearest_neighbours(build_index(embeddings), embeddings)
    assert sorted(actual.collect()) == brute_force_neighbours(padded, padded)


def test_shard_probes_per_query_stay_bounded_as_clustered_data_grows(
    spark, monkeypatch
):
    original_search = binary_codes._search
    probe_counts = []

    def search_spy(index, probes, *args):
        probe_counts[-1] += probes.count()
        return original_search(index, probes, *args)

    monkeypatch.setattr(binary_codes, "_search", search_spy)
    for n_vectors in (800, 8000):
        rng = np.random.default_rng(0)
        centres = rng.normal(size=(n_vectors // 100, 16)).repeat(100, axis=0)
        vectors = dict(enumerate(rng.normal(centres, 0.2).tolist()))
        embeddings = table(spark, vectors.items())
        probe_counts.append(0)
        index = build_index(embeddings, shard_values=16 * 400)
        actual = find_nearest_neighbours(index, embeddings.filter("vec_id % 20 = 0"))
        expected = brute_force_neighbours(vectors, range(0, n_vectors, 20))
        assert len(set(actual.collect()) & set(expected)) >= 0.98 * len(expected)
        assert probe_counts[-1] < 1.5 * n_vectors / 20


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_tiny_tables_of_identical_vectors(spark, n_rows):
    embeddings = table(spark, enumerate([[2.0, 1.0]] * n_rows))
    actual = find_nearest_neighbours(build_index(embeddings), embeddings).collect()
    assert [row.score for row in actual] == [0.0] * (n_rows * (n_rows - 1))


def test_recall_on_corpus(spark, data_dirs):
    vectors = dict(EMBEDDINGS.read(spark, data_dirs["medium"]).collect())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = jobs.embedding_neighbours(spark, data_dirs["medium"]).collect()
    assert len(set(actual) & set(expected)) >= 0.95 * len(expected)
