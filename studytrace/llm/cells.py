"""Coarse Voronoi partitioning of a vector space, with a calibrated probe radius."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import lists_to_matrix

_MIN_SAMPLE = 4096
_SAMPLES_PER_CELL = 32
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 10
_TARGET_RECALL = 0.995
_DISTANCES_PER_BATCH = 1 << 21


class VoronoiCells(NamedTuple):
    """A partitioning that assigns each vector to its nearest centroid in ``centres``.

    A neighbour at a given distance could lie across any boundary within that distance, but its
    offset is rarely perpendicular to the boundary. A search therefore only needs to probe cells
    whose boundary is within the fraction ``reach`` of that distance.
    """

    centres: np.ndarray
    reach: float = 1.0

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        n_batches = math.ceil(len(vectors) * len(self.centres) / _DISTANCES_PER_BATCH)
        batches = np.array_split(vectors, n_batches)
        return np.concatenate(
            [_squared_distances(batch, self.centres).argmin(1) for batch in batches]
        )

    def borders(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's distance to the hyperplane between its own cell and every cell."""
        sq_distances = _squared_distances(vectors, self.centres)
        centre_distances = np.sqrt(
            _squared_distances(self.centres[sq_distances.argmin(1)], self.centres)
        )
        return (sq_distances - sq_distances.min(1, keepdims=True)) / np.where(
            centre_distances > 0, 2 * centre_distances, np.inf
        )


def fit_cells(
    vectors: DataFrame,
    n_vectors: int,
    dimensions: int,
    n_cells: int,
    sample_values: int,
) -> VoronoiCells:
    """Fit up to ``n_cells`` cells with k-means on a bounded sample selected by id hash.

    ``reach`` is calibrated to achieve ``_TARGET_RECALL`` on the sample.
    """
    sample_size = min(
        max(_SAMPLES_PER_CELL * n_cells, _MIN_SAMPLE), sample_values // dimensions // 2
    )
    is_sampled = (
        F.xxhash64("vec_id") % max(math.ceil(n_vectors / max(sample_size, 1)), 1) == 0
    )
    sample = (
        vectors.filter(is_sampled)
        .select("embedding")
        .distinct()
        .limit(2 * sample_size)
        .toArrow()
    )
    if not len(sample):
        return VoronoiCells(np.zeros((1, dimensions)))
    points = np.unique(lists_to_matrix(sample["embedding"]).astype(np.float64), axis=0)
    points = np.random.default_rng(0).permutation(points)
    cells = VoronoiCells(
        points[: min(n_cells, max(sample_size // _SAMPLES_PER_CELL, 1))]
    )
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = cells.homes(points)
        sums = np.zeros(cells.centres.shape)
        np.add.at(sums, cell_ids, points)
        sizes = np.bincount(cell_ids, minlength=len(sums))
        cells = VoronoiCells(sums[sizes > 0] / sizes[sizes > 0, None])
    reach = max(_calibrate_reach(cells, points), 2 / math.sqrt(dimensions))
    return cells._replace(reach=min(reach, 1.0))


def _calibrate_reach(cells: VoronoiCells, points: np.ndarray) -> float:
    ratios = []
    for query in points[:_CALIBRATION_QUERIES, None]:
        distances = np.linalg.norm(points - query, axis=1)
        nearest = np.argsort(distances)[: _CALIBRATION_NEIGHBOURS + 1]
        boundary_distances = cells.borders(query)[0, cells.homes(points[nearest])]
        ratios.append(boundary_distances / (distances[nearest[-1]] or 1))
    return float(np.quantile(ratios, _TARGET_RECALL))


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    vectors = vectors - centres[0]
    centres = centres - centres[0]
    sq_distances = (
        (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T
    )
    return np.maximum(sq_distances, 0)
