"""Find all pairs of 64-bit values within a small Hamming distance, using vantage-point trees.

Each node partitions its values by Hamming distance from a vantage point. By the triangle
inequality, two values' distances from that point differ by at most the distance between them. The
inner branch extends past the split radius by the search distance, so every close pair falls within
one branch and the branches never need to be compared. The top levels of a tree route the values to
overlapping shards, and each shard's task builds the remaining levels.

The overlap compounds at each level and is smaller for smaller search distances. Two values within
``max_bits`` of each other differ by at most half that in one of their 32-bit halves. One tree is
therefore built per half, and together the two trees find every pair.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum sample size for fitting the routing trees. All values are still indexed.
MAX_SAMPLE = 1 << 19
_SAMPLE_PER_SHARD = 64
_LEAF_VALUES = 256
_VANTAGE_CANDIDATES = 8
_MAX_BRANCH_SHARE = 0.8
_MATRIX_CELLS = 1 << 20
_HALVES = (np.uint64(2**32 - 1), np.uint64(2**64 - 2**32))
_FULL_MASK = np.uint64(2**64 - 1)

Pairs = tuple[np.ndarray, np.ndarray]


def find_close_pairs(
    values: DataFrame, max_bits: int = 3, shard_rows: int = 50_000
) -> DataFrame:
    """Return every pair ``a < b`` within Hamming distance ``max_bits``.

    ``values`` must have a single column of distinct bigints.
    """

    def find_all_pairs(shard: np.ndarray, half_mask: np.uint64) -> Pairs:
        return tuple(map(np.concatenate, zip(*_search(shard, half_mask, max_bits))))

    return _search_shards(values, max_bits, shard_rows, find_all_pairs).distinct()


def find_spanning_edges(
    values: DataFrame, max_bits: int = 3, shard_rows: int = 50_000
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as ``find_close_pairs``.

    Each shard emits fewer edges than it has values, regardless of cluster density.
    """

    def find_star_edges(shard: np.ndarray, half_mask: np.uint64) -> Pairs:
        parents = np.arange(len(shard))
        for pairs in _search(shard, half_mask, max_bits):
            _union(parents, *pairs)
        non_roots = np.flatnonzero(parents != np.arange(len(shard)))
        return _find_roots(parents, non_roots), non_roots

    return _search_shards(values, max_bits, shard_rows, find_star_edges)


class _Split(NamedTuple):
    """A split on the bits of ``mask``, of which close pairs differ in at most ``overlap``."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    overlap: int

    def sides(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((values ^ self.vantage) & self.mask)
        return distances <= self.radius + self.overlap, distances > self.radius


def _choose_split(
    values: np.ndarray, half_mask: np.uint64, max_bits: int
) -> _Split | None:
    """Return the split that minimises the larger branch, or None if none is balanced enough.

    Falls back to all 64 bits if the values are too similar within ``half_mask``.
    """
    candidates = values[:: -(-len(values) // _VANTAGE_CANDIDATES)]
    for mask, overlap in ((half_mask, max_bits // 2), (_FULL_MASK, max_bits)):
        distances = np.bitwise_count((values ^ candidates[:, None]) & mask)
        cum_counts = np.array(
            [np.bincount(row, minlength=65 + overlap) for row in distances]
        ).cumsum(1)
        max_branch_sizes = np.maximum(
            cum_counts[:, overlap:], len(values) - cum_counts[:, :65]
        )
        best, radius = divmod(int(max_branch_sizes.argmin()), 65)
        if max_branch_sizes[best, radius] <= _MAX_BRANCH_SHARE * len(values):
            return _Split(candidates[best], mask, radius, overlap)
    return None


def _iter_leaves(
    values: np.ndarray, get_split: Callable[[int, np.ndarray], _Split | None]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID and its values' indices. Node n has children 2n and 2n + 1."""
    stack = [(1, np.arange(len(values)))]
    while stack:
        node, indices = stack.pop()
        node_values = values[indices]
        if len(indices) and (split := get_split(node, node_values)):
            inner, outer = split.sides(node_values)
            stack += (2 * node, indices[inner]), (2 * node + 1, indices[outer])
        else:
            yield node, indices


def _fit_routing_tree(
    sample: np.ndarray, half_mask: np.uint64, max_bits: int
) -> dict[int, _Split | int]:
    """Fit a tree that maps each internal node to its split and each leaf to its shard ID."""
    splits = {}

    def fit_split(node: int, values: np.ndarray) -> _Split | None:
        is_large = len(values) > _SAMPLE_PER_SHARD
        splits[node] = _choose_split(values, half_mask, max_bits) if is_large else None
        return splits[node]

    shards = {
        node: shard for shard, (node, _) in enumerate(_iter_leaves(sample, fit_split))
    }
    return splits | shards


def _search_shards(
    values: DataFrame,
    max_bits: int,
    shard_rows: int,
    find_edges: Callable[[np.ndarray, np.uint64], Pairs],
) -> DataFrame:
    values = values.toDF("value").dropna()
    sample_fraction = min(
        _SAMPLE_PER_SHARD / shard_rows, MAX_SAMPLE / max(values.count(), 1)
    )
    sampled = values.filter(F.xxhash64("value") / 2.0**64 + 0.5 < sample_fraction)
    sample = np.sort(sampled.toArrow()["value"].to_numpy()).view(np.uint64)
    routing_trees = [
        _fit_routing_tree(sample, half_mask, max_bits) for half_mask in _HALVES
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(routing_trees):
                shards, indices = _route_to_shards(
                    batch["value"].to_numpy().view(np.uint64), tree
                )
                yield batch.take(indices).add_column(
                    0, "shard", shards * len(routing_trees) + tree_id
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard_values = np.sort(shard["value"].to_numpy())
        a, b = find_edges(
            shard_values.view(np.uint64),
            _HALVES[shard["shard"][0].as_py() % len(_HALVES)],
        )
        return pa.table({"a": shard_values[a], "b": shard_values[b]})

    sharded = values.mapInArrow(assign_shards, "shard bigint, value bigint")
    return sharded.groupBy("shard").applyInArrow(search_shard, "a bigint, b bigint")


def _route_to_shards(values: np.ndarray, tree: dict[int, _Split | int]) -> Pairs:
    """Return the shard assignments as parallel arrays of shard IDs and value indices."""
    leaves = _iter_leaves(
        values, lambda node, _: tree[node] if isinstance(tree[node], _Split) else None
    )
    assignments = [
        (np.full(len(indices), tree[node]), indices)
        for node, indices in leaves
        if len(indices)
    ]
    return tuple(map(np.concatenate, zip(*assignments)))


def _search(values: np.ndarray, half_mask: np.uint64, max_bits: int) -> Iterator[Pairs]:
    """Yield the indices of each leaf's close pairs in bounded batches, smaller index first."""

    def get_split(_: int, node_values: np.ndarray) -> _Split | None:
        return (
            _choose_split(node_values, half_mask, max_bits)
            if len(node_values) > _LEAF_VALUES
            else None
        )

    for _, indices in _iter_leaves(values, get_split):
        leaf = values[indices]
        batch_size = max(_MATRIX_CELLS // len(indices), 1)
        for start in range(0, len(leaf), batch_size):
            distances = np.bitwise_count(
                leaf[start : start + batch_size, None] ^ leaf[start:]
            )
            a, b = np.nonzero(distances <= max_bits)
            yield indices[start + a[a < b]], indices[start + b[a < b]]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's root in a union-find forest, using path halving."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parents, b, a)
