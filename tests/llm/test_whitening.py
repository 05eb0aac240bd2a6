"""Test whitening against exact integer arithmetic and a singular value decomposition."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studytrace.llm import jobs, whitening
from studytrace.llm.tables import EMBEDDINGS
from tests.comparing import assert_same_table
from tests.llm.corpora import collect_sorted, with_clashing_columns


def make_grid_points(spark, rows, **options):
    df = spark.createDataFrame(list(rows), EMBEDDINGS.schema)
    return whitening.quantise_vectors(
        with_clashing_columns(df).repartition(3), **options
    )


@given(st.integers(1, 62), st.integers(1, 130))
def test_bit_plane_cross_products_are_exact(n_bits, n_rows):
    values = np.random.default_rng(n_rows).integers(2**n_bits, size=(n_rows, 3))
    digits = whitening.cross_products(whitening.to_bit_planes(values, n_bits)).astype(
        object
    )
    actual = sum(digit << 16 * position for position, digit in enumerate(digits))
    assert (actual == values.T.astype(object) @ values.astype(object)).all()


def test_whitened_embeddings_match_svd(spark, data_dirs):
    ids, vectors = zip(*collect_sorted(EMBEDDINGS.read(spark, data_dirs["medium"])))
    x = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    u, sigma, _ = np.linalg.svd(x - x.mean(0), full_matrices=False)
    actual = jobs.whitened_embeddings(spark, data_dirs["medium"]).toPandas()
    actual = actual.pivot(index="vec_id", columns="component")
    assert actual.index.tolist() == list(ids) and actual.n.columns.tolist() == list(
        range(1, 9)
    )
    assert (actual.n == len(x)).all(axis=None) and (actual.identity_error < 1e-12).all(
        axis=None
    )
    assert (
        actual.deviation.to_numpy().T == ((len(x) * x - x.sum(0)) ** 2).sum(1)
    ).all()
    expected = u[:, :8] * math.sqrt(len(x))
    signs = np.sign((actual.whitened.to_numpy() * expected).sum(0))
    np.testing.assert_allclose(actual.whitened, expected * signs, 0, 1e-9)
    np.testing.assert_allclose(
        actual.explained.iloc[-1], sigma[:8] ** 2 / (sigma**2).sum()
    )


def test_scatter_matrix_is_exact_with_large_offset_and_beyond_64_bits(spark):
    vectors = (np.random.default_rng(0).normal(size=(150, 3)) * [1e-2, 1, 1e11]).astype(
        "f"
    )
    vectors[:50] = vectors[0]
    x = np.array(
        [[math.floor(1024 * c) + 2**60 for c in row] for row in vectors.tolist()],
        object,
    )
    points = make_grid_points(spark, enumerate(vectors.tolist()), offset=2**60)
    n, sums, scatter = whitening.compute_scatter(points)
    assert n == 150 and (sums == x.sum(0)).all()
    assert (scatter == n * x.T @ x - np.outer(sums, sums)).all()
    actual = collect_sorted(whitening.whiten(points, whitening.fit_whitener(points, 1)))
    assert [row.deviation for row in actual] == ((n * x - sums) ** 2).sum(1).tolist()


def test_drops_invalid_vectors_pads_short_vectors_and_keeps_duplicates(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, 2.0, -math.inf]]
    valid_rows = [
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (None, [0.0, 1.0]),
        (2, [-4.0]),
        (3, []),
    ]
    points = make_grid_points(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10)], scale=1
    )
    whitened_df = whitening.whiten(points, whitening.fit_whitener(points, 8))
    actual = [
        (row.vec_id, row.deviation, len(row.whitened))
        for row in collect_sorted(whitened_df)
    ]
    assert actual == [(1, 101, 2), (1, 101, 2), (2, 401, 2), (3, 1, 2), (None, 16, 2)]
    assert whitening.identity_error(whitened_df) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1.0, 2.0]] * 2, [(0, 0, 0, 1)] * 4),
        ([[-3e38, 0.0], [3e38, 0.0]], [(None, x, x * x, 1) for x in (-1, 0, 1, 0)]),
    ],
)
def test_handles_degenerate_variance_and_extreme_values(
    spark, tmp_path, vectors, expected
):
    df = spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS.schema)
    df.coalesce(1).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = jobs.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    metrics_df = actual.select("deviation", "whitened", "explained", "identity_error")
    assert metrics_df.collect() == expected


def test_saved_model_projects_new_input_into_fitted_space(spark, data_dirs, tmp_path):
    model_path = str(tmp_path / "model")
    columns = ["vec_id", "component", "n", "deviation", "whitened"]
    fitted_df = jobs.whitened_embeddings(spark, data_dirs["small"], save_to=model_path)
    subset_df = EMBEDDINGS.read(spark, data_dirs["small"]).where("vec_id % 7 = 0")
    subset_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    transformed_df = jobs.whitened_embeddings(
        spark, str(tmp_path), load_from=model_path
    )
    expected = fitted_df.where("vec_id % 7 = 0").select(columns).toArrow()
    assert_same_table(transformed_df.select(columns), expected)
    assert transformed_df.first().identity_error > 0.01


def test_model_round_trips_sums_beyond_64_bits_and_enforces_dimensions(spark, tmp_path):
    sums = np.array([2**100 + 1, -3], object)
    model = whitening.Whitener(2**40, sums, np.array([[0.1], [0.7]]), np.array([0.9]))
    with pytest.raises(FileNotFoundError):
        whitening.load_whitener(spark, str(tmp_path))
    whitening.save_whitener(spark, model, str(tmp_path))
    assert all(
        map(np.array_equal, whitening.load_whitener(spark, str(tmp_path)), model)
    )
    assert make_grid_points(spark, [(1, [5.0])], scale=1, model=model).collect() == [
        (1, [5, 0])
    ]
    with pytest.raises(ValueError, match="3 entries"):
        make_grid_points(spark, [(1, [1.0, 2.0, 3.0])], model=model)
