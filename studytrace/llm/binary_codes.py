"""Nearest-neighbour search using randomly rotated one-bit codes.

Each vector is centred, randomly rotated and quantised to its sign bits. Together with two scalars,
its norm and its alignment with the sign vector, those bits give an unbiased estimate of any inner
product and an error bound. Exact distances are computed only for candidates whose lower bound could
improve on the current neighbours (Gao and Long, "RaBitQ", 2024).

The index is partitioned into cells around coarse centroids, and large cells are split into parts by
id. Queries are routed to these shards. Each query first searches its own cell to get a distance
threshold, then probes only the cells whose boundary is close enough given that threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import lists_to_matrix
from studytrace.llm.cells import VoronoiCells, fit_cells
from studytrace.llm.embeddings import filter_finite_vectors
from studytrace.operators.ranking import get_first_rows, with_position
from studytrace.sources.scratch import materialize, workspace

_QUERY_BITS = 4
# Maximum number of elements in one of a task's intermediate arrays.
_MAX_ARRAY_VALUES = 1 << 20
_SHARD_COLUMNS = ["cell", "part"]
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double"}
)


class Quantiser(NamedTuple):
    """The centroid subtracted from each vector, and a rotation matrix with orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated, normalised residual and its distance from the centroid."""
        rotated = (vectors - self.centre) @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(norms > 0, norms, 1)[:, None], norms


class CodeIndex(NamedTuple):
    """An index whose ``entries`` hold ``vec_id``, ``embedding``, shard key, code and scalars."""

    entries: DataFrame
    cells: VoronoiCells
    rotation: np.ndarray
    shard_rows: int


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    shard_values: int = 1 << 22,
    sample_values: int = 1 << 23,
) -> CodeIndex:
    """Index every valid ``embedding`` by ``vec_id``, in shards of ``shard_values`` elements.

    Codes use one bit per dimension, with a minimum of ``min_bits``; extra bits tighten the error
    bounds. Only the cells are fitted on a sample, of at most ``sample_values`` elements. Vectors
    are dropped if they have a null id, are null or zero, or contain a null or non-finite component.
    Shorter vectors are zero-padded, and other columns are ignored.
    """
    valid_df, dimensions = _filter_valid_vectors(vectors, 1)
    n_vectors = valid_df.count()
    shard_rows = max(shard_values // dimensions, 1)
    n_cells = max(math.ceil(2 * n_vectors / shard_rows), math.isqrt(n_vectors) // 32, 1)
    cells = fit_cells(valid_df, n_vectors, dimensions, n_cells, sample_values)
    n_bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, dimensions))
    ).Q.T

    @F.arrow_udf("cell bigint, code binary, length double, alignment double")
    def encode(embeddings: pa.Array) -> pa.Array:
        return _encode(cells, rotation, _to_float_matrix(embeddings))

    encoded_df = valid_df.withColumn("coded", encode("embedding")).select(
        *valid_df.columns, "coded.*"
    )
    with workspace(vectors.sparkSession) as store:
        numbered_df = with_position(store(encoded_df), ["cell"], ["vec_id"], "part")
        entries_df = materialize(
            numbered_df.withColumn("part", F.floor(F.col("part") / shard_rows))
        )
    return CodeIndex(entries_df, cells, rotation, shard_rows)


def find_nearest_neighbours(
    index: CodeIndex, queries: DataFrame, k: int = 10, confidence: float = 3.0
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean distance ``score``.

    A query's own id is excluded, and ties are broken by ascending ``vec_id``. A true neighbour is
    missed only if its estimate is off by more than ``confidence`` standard errors, or if its cell
    boundary is beyond the cells' ``reach``. Queries are filtered as in ``build_index`` and must not
    have more dimensions than the indexed vectors. Duplicate query ids keep their minimum vector,
    and duplicate neighbour ids keep their minimum distance. Empty input returns no rows.
    """
    valid_df, dimensions = _filter_valid_vectors(queries, len(index.rotation))
    if dimensions > len(index.rotation):
        if not index.entries.isEmpty():
            raise ValueError(
                f"A query has {dimensions} components, more than any indexed vector."
            )
        valid_df = valid_df.limit(0)
    deduped_df = valid_df.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("query")
    )
    route = partial(_route_queries, index.cells)
    probe_schema = (
        f"{deduped_df.schema.toDDL()}, to_beat double, cell bigint, is_home boolean"
    )
    with workspace(queries.sparkSession) as store:
        initial_probes_df = store(deduped_df.mapInArrow(route, probe_schema))
        candidates_df = store(
            _search(
                index, initial_probes_df.withColumn("part", F.lit(0)), k, confidence
            )
        )
        kth_distance = F.when(F.count("*") == k, F.max("score")).alias("to_beat")
        thresholds_df = initial_probes_df[deduped_df.columns].join(
            candidates_df.groupBy("query_id").agg(kth_distance), "query_id", "left"
        )
        # Identical vectors share a cell, whose first part has the smallest ids, so a query with k
        # exact matches needs no further probes.
        thresholds_df = thresholds_df.fillna(math.inf, ["to_beat"]).filter(
            "to_beat > 0"
        )
        shards_df = store(index.entries.select(_SHARD_COLUMNS).distinct())
        extra_probes_df = (
            thresholds_df.mapInArrow(route, probe_schema)
            .join(shards_df, "cell")
            .filter("part > 0 OR !is_home")
        )
        candidates_df = candidates_df.union(
            _search(index, store(extra_probes_df), k, confidence)
        )
        candidates_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        nearest_df = get_first_rows(candidates_df, ["query_id"], ["score", "vec_id"], k)
        return materialize(
            nearest_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
        )


def _filter_valid_vectors(
    vectors: DataFrame, min_dimensions: int
) -> tuple[DataFrame, int]:
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return filter_finite_vectors(
        vectors.filter(F.isnotnull("vec_id") & is_nonzero), min_dimensions
    )


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lists_to_matrix(vectors).astype(np.float64)


def _encode(
    cells: VoronoiCells, rotation: np.ndarray, vectors: np.ndarray
) -> pa.StructArray:
    cell_ids = cells.homes(vectors)
    directions, norms = Quantiser(cells.centres[cell_ids], rotation).directions(vectors)
    alignments = np.abs(directions).sum(1) / math.sqrt(directions.shape[1])
    codes = pa.array(map(bytes, np.packbits(directions > 0, axis=1)), pa.binary())
    scalars = {"length": norms, "alignment": np.where(norms > 0, alignments, 1)}
    return pa.record_batch(
        {"cell": cell_ids, "code": codes, **scalars}
    ).to_struct_array()


def _route_queries(
    cells: VoronoiCells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query to its own cell or, given a ``to_beat`` threshold, to all cells in range."""
    chunk_size = max(_MAX_ARRAY_VALUES // cells.centres.size, 1)
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            queries = _to_float_matrix(chunk["query"])
            thresholds = np.full(len(chunk), math.inf)
            rows, probed_cells = np.arange(len(chunk)), (
                nearest_cells := cells.homes(queries)
            )
            if "to_beat" in chunk.schema.names:
                thresholds = chunk["to_beat"].to_numpy()
                rows, probed_cells = np.nonzero(
                    cells.borders(queries) <= cells.reach * thresholds[:, None]
                )
            query_columns = {
                name: chunk[name].take(rows) for name in ("query_id", "query")
            }
            routing_columns = {
                "cell": probed_cells,
                "is_home": probed_cells == nearest_cells[rows],
            }
            yield pa.record_batch(
                {**query_columns, "to_beat": thresholds[rows], **routing_columns}
            )


def _search(
    index: CodeIndex, visits: DataFrame, k: int, confidence: float
) -> DataFrame:
    """Search each shard in one task, salting shards that get more than ``shard_rows`` queries."""
    entries_df, cells, rotation, shard_rows = index
    visits = visits.withColumn("part", F.col("part").cast("bigint"))
    salt_counts_df = materialize(
        visits.groupBy(_SHARD_COLUMNS).agg(F.ceil(F.count("*") / shard_rows).alias("n"))
    )
    all_salts = F.explode(F.sequence(F.lit(1), "n"))
    query_salt = F.pmod(F.xxhash64("query_id"), "n") + 1
    shards_df = entries_df.join(salt_counts_df, _SHARD_COLUMNS).select(
        *entries_df.columns, all_salts.alias("lane")
    )
    visits = visits.join(salt_counts_df, _SHARD_COLUMNS).select(
        *visits.columns, query_salt.alias("lane")
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        quantiser = Quantiser(cells.centres[shard["cell"][0].as_py()], rotation)
        return pa.Table.from_batches(
            _search_shard(shard, block, quantiser, k, confidence), _SEARCH_RESULT_SCHEMA
        )

    cogrouped = shards_df.groupBy(*_SHARD_COLUMNS, "lane").cogroup(
        visits.groupBy(*_SHARD_COLUMNS, "lane")
    )
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _estimate_inner_products(
    codes: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each direction's inner product with each unit sign vector using popcounts.

    Directions are quantised to ``_QUERY_BITS`` bits per dimension. Returns the inner products and
    the squared quantisation error.
    """
    n_bits = directions.shape[1]
    low = directions.min(1, keepdims=True)
    step = np.maximum(np.ptp(directions, axis=1, keepdims=True), 1e-12) / (
        2**_QUERY_BITS - 1
    )
    levels = np.rint((directions - low) / step).astype(np.uint8)
    level_sums = np.zeros((len(directions), len(codes)), np.int32)
    for plane in reversed(range(_QUERY_BITS)):
        packed = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
        level_sums <<= 1
        for query_word, code_word in zip(packed.T, codes.T):
            level_sums += np.bitwise_count(query_word[:, None] & code_word)
    quantised = low + step * levels
    set_bit_sums = step * level_sums + low * np.bitwise_count(codes).sum(1)
    products = (2 * set_bit_sums - quantised.sum(1, keepdims=True)) / math.sqrt(n_bits)
    return products, ((directions - quantised) ** 2).sum(1, keepdims=True)


def estimate_distances(
    shard: pa.Table, quantiser: Quantiser, queries: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query chunk's slice, estimated squared distances and standard errors."""
    packed = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint64)
    codes = np.asfortranarray(packed.reshape(len(shard), -1))
    norms = shard["length"].to_numpy()
    alignments = shard["alignment"].to_numpy()
    chunk_size = max(_MAX_ARRAY_VALUES // len(shard), 1)
    for start in range(0, len(queries), chunk_size):
        query_slice = slice(start, start + chunk_size)
        directions, query_norms = quantiser.directions(queries[query_slice])
        products, quantisation_errors = _estimate_inner_products(codes, directions)
        scale = 2 * query_norms[:, None] * (norms / alignments)
        variances = (np.maximum(1 - alignments**2, 1e-12) + quantisation_errors) / (
            directions.shape[1] - 1
        )
        squared_norms = query_norms[:, None] ** 2 + norms**2
        yield query_slice, squared_norms - scale * products, scale * np.sqrt(
            variances
        ) + 1e-12 * squared_norms


def _search_shard(
    shard: pa.Table, block: pa.Table, quantiser: Quantiser, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    """Prune entries using a threshold from the best estimates, then rerank by exact distance."""
    ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    vectors = _to_float_matrix(shard["embedding"])
    queries = _to_float_matrix(block["query"])
    thresholds = block["to_beat"].to_numpy()

    def rerank(
        query_index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = candidates[ids[candidates] != query_ids[query_index]]
        distances = np.sqrt(((vectors[candidates] - queries[query_index]) ** 2).sum(1))
        sort_order = np.lexsort((ids[candidates], distances))
        top_k = sort_order[
            np.sort(np.unique(ids[candidates[sort_order]], return_index=True)[1])[:k]
        ]
        return ids[candidates[top_k]], distances[top_k]

    n_seeds = min(2 * k + 1, len(shard))
    for query_slice, estimates, errors in estimate_distances(shard, quantiser, queries):
        seeds = np.argpartition(estimates, n_seeds - 1, axis=1)[:, :n_seeds]
        results = []
        for offset, lower_bounds in enumerate(estimates - confidence * errors):
            query_index = query_slice.start + offset
            _, distances = rerank(query_index, seeds[offset])
            is_candidate = (
                lower_bounds
                <= distances[k - 1 :].min(initial=thresholds[query_index]) ** 2
            )
            is_candidate[seeds[offset]] = True
            neighbours, distances = rerank(query_index, np.flatnonzero(is_candidate))
            results.append(
                (
                    np.full(len(neighbours), query_ids[query_index]),
                    neighbours,
                    distances,
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))), schema=_SEARCH_RESULT_SCHEMA
        )
