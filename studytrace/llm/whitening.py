"""PCA whitening of embeddings, based on an exact covariance matrix.

Vectors are quantised to integers and each dimension is shifted to start at zero. Each task packs
every bit plane of every dimension across its rows into 64-bit words. The cross-product of two
dimensions is then the sum of the popcounts of their ANDed bit planes, weighted by powers of two.

These sums are aggregated and centred in integer arithmetic. The covariance is therefore free of
catastrophic cancellation, however far the vectors are from the origin, and does not depend on
partitioning.
"""

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.arrays import matrix_to_lists, lists_to_matrix
from studytrace.functions.values import clip
from studytrace.llm.embeddings import filter_finite_vectors
from studytrace.operators.vectors import sum_arrays
from studytrace.sources.outputs import find_latest_run, publish
from studytrace.sources.scratch import materialize

_GRID_LIMIT = 2**61
# Cross-products are split into digits of this many bits, so sums fit 64 bits up to 2 ** 41 rows.
_DIGIT_BITS = 16
_WORDS_PER_BATCH = 1 << 17
_MODEL_SCHEMA = "n long, sums array<decimal(38,0)>, projection array<double>, explained array<double>"


class Whitener(NamedTuple):
    """A whitening model fitted on ``n`` points, with their exact per-dimension ``sums``.

    ``projection`` is applied to centred points and has one column per component. ``explained``
    holds each component's explained variance ratio.
    """

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray


def quantise_vectors(
    vectors: DataFrame,
    scale: float = 1024,
    offset: int = 0,
    model: Whitener | None = None,
) -> DataFrame:
    """Return ``vec_id`` and ``point``, computed as ``floor(embedding * scale) + offset``.

    Vectors that are null or contain a null or non-finite entry are dropped, and short vectors are
    zero-padded. Scaled entries are clamped to a magnitude of 2 ** 61. Duplicate rows and rows with
    a null ID are kept, other columns are ignored, and empty input returns no rows.

    If ``model`` is given (fitted on other vectors with the same scale and offset), points are
    padded to its dimensions and a longer vector raises ``ValueError``.
    """
    finite, dimensions = filter_finite_vectors(vectors, len(model.sums) if model else 0)
    if model and dimensions > len(model.sums):
        raise ValueError(
            f"An embedding has {dimensions} entries, but the model {len(model.sums)}."
        )
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    point = F.transform(
        quantised, lambda x: clip(x, -_GRID_LIMIT, _GRID_LIMIT) + offset
    )
    return materialize(
        finite.select("vec_id", point.alias("point")).filter(F.lit(dimensions > 0))
    )


def compute_scatter(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the point count ``n``, the per-dimension sums and the covariance times ``n ** 2``.

    Both arrays hold exact Python integers. Only aggregates are collected to the driver, and the
    points are never shuffled.
    """
    grouped = points.select(F.posexplode("point")).groupBy("pos")
    agg_exprs = (
        F.count("*"),
        F.min("col"),
        F.max("col"),
        F.sum(F.col("col").cast("decimal(20,0)")),
    )
    dimension_stats = [
        list(map(int, row)) for row in sorted(grouped.agg(*agg_exprs).collect())
    ]
    _, counts, mins, maxs, sums = np.array(dimension_stats, object).reshape(-1, 5).T
    if not len(counts):
        return 0, sums, np.zeros((0, 0), object)
    n = counts[0]
    n_bits = max(max(maxs - mins).bit_length(), 1)
    origin = mins.astype(np.int64)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        planes = (
            to_bit_planes(lists_to_matrix(batch["point"]) - origin, n_bits)
            for batch in batches
        )
        if np.ndim(digits := sum(map(cross_products, planes))):
            yield pa.record_batch({"digits": matrix_to_lists(digits.reshape(1, -1))})

    digits = sum_arrays(
        points.select("point").mapInArrow(
            compute_partial_products, "digits array<long>"
        ),
        "digits",
    )
    digits = digits.reshape(-1, len(mins), len(mins))
    products = sum(
        digit.astype(object) << _DIGIT_BITS * i for i, digit in enumerate(digits)
    )
    shifted_sums = sums - n * mins
    return n, sums, n * products - np.outer(shifted_sums, shifted_sums)


def fit_whitener(points: DataFrame, n_components: int | None = None) -> Whitener:
    """Fit the top ``n_components`` principal components (default: all), by descending variance.

    Each component's sign is chosen so that its largest-magnitude entry is positive. A component
    with zero variance at double precision has zero explained variance and projects to zero.
    """
    n, sums, scatter = compute_scatter(points)
    if not n:
        return Whitener(0, sums, np.zeros((0, 0)), np.zeros(0))
    covariance = (scatter / n**2).astype(np.float64)
    variances, components = (
        part[..., ::-1][..., :n_components] for part in np.linalg.eigh(covariance)
    )
    signs = np.sign(
        np.take_along_axis(components, np.abs(components).argmax(0, keepdims=True), 0)
    )
    has_variance = variances > variances[0] * len(sums) * np.finfo(np.float64).eps
    projection = components * signs / np.sqrt(np.where(has_variance, variances, np.inf))
    return Whitener(
        n,
        sums,
        projection,
        np.where(has_variance, variances, 0) / (covariance.trace() or 1),
    )


def whiten(points: DataFrame, model: Whitener) -> DataFrame:
    """Return the ``vec_id``, ``whitened`` components and exact ``deviation`` of each row.

    ``deviation`` is the squared distance from the mean times ``n ** 2``, or null if that exceeds
    38 digits.
    """
    n, sums, projection, _ = model
    mean_floor, remainders = (
        part.astype(np.int64) for part in (sums // max(n, 1), sums % max(n, 1))
    )
    remainder_sq_norm = sum(remainder**2 for remainder in remainders.tolist())

    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def whiten_batch(batch: pa.Array) -> pa.Array:
        deltas = lists_to_matrix(batch) - mean_floor
        whitened = matrix_to_lists((deltas - remainders / n) @ projection)
        max_delta = int(np.abs(deltas).max())
        if max_delta * max(max_delta, n) * len(mean_floor) >= 2**63:
            deltas = deltas.astype(object)
        sq_norms, cross_terms = (
            (deltas * other).sum(1).astype(object) for other in (deltas, remainders)
        )
        deviations = n * n * sq_norms - 2 * n * cross_terms + remainder_sq_norm
        decimals = pa.array(
            np.where(deviations < 10**38, deviations, None), pa.decimal128(38, 0)
        )
        return pa.StructArray.from_arrays(
            [whitened, decimals], ["whitened", "deviation"]
        )

    return points.select("vec_id", whiten_batch("point").alias("both")).select(
        "vec_id", "both.*"
    )


def save_whitener(spark: SparkSession, model: Whitener, folder: str) -> None:
    """Publish the model and its exact sums to ``folder``, superseding any previous model."""
    sums = list(map(Decimal, model.sums))
    row = model.n, sums, model.projection.ravel().tolist(), model.explained.tolist()
    with publish(spark, folder) as run:
        run.write_table(
            "whitener", spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1)
        )


def load_whitener(spark: SparkSession, folder: str) -> Whitener:
    """Load the latest model that ``save_whitener`` wrote to ``folder``."""
    run = find_latest_run(spark, folder, having="whitener")
    if not run:
        raise FileNotFoundError(f"{folder} holds no whitener.")
    n, sums, projection, explained = run.read_table("whitener").first()
    projection = np.reshape(projection, (len(sums), len(explained)))
    return Whitener(
        n, np.array(list(map(int, sums)), object), projection, np.array(explained)
    )


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute error between the covariance of ``whitened`` and the identity."""
    n, sums = df.count(), sum_arrays(df, "whitened")

    def compute_partial_covariance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for centred in (
            lists_to_matrix(batch["whitened"]) - sums / n for batch in batches
        ):
            yield pa.record_batch(
                {"products": matrix_to_lists((centred.T @ centred / n).reshape(1, -1))}
            )

    products = df.select("whitened").mapInArrow(
        compute_partial_covariance, "products array<double>"
    )
    errors = sum_arrays(products, "products") - np.eye(len(sums)).ravel()
    return float(np.abs(errors).max(initial=0))


def to_bit_planes(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack non-negative values into bit planes indexed by bit and column, with 64 rows per word."""
    columns = np.pad(values, [(0, -len(values) % 64), (0, 0)]).T.copy()
    planes = [
        np.packbits((columns >> bit & 1).astype(bool), axis=1) for bit in range(n_bits)
    ]
    return np.stack(planes).view(np.uint64)


def cross_products(planes: np.ndarray) -> np.ndarray:
    """Return the dot product of each column pair as uncarried digits, least significant first."""
    n_bits, dimensions, n_words = planes.shape
    digits = np.zeros(
        (2 * (n_bits - 1) // _DIGIT_BITS + 1, dimensions, dimensions), np.int64
    )
    popcounts = np.empty_like(digits[0])
    batch_size = max(_WORDS_PER_BATCH // (dimensions * n_words), 1)
    for high, low in zip(*np.tril_indices(n_bits)):
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, dimensions, batch_size)
        ):
            popcounts[batch] = np.bitwise_count(
                planes[high, batch, None] & planes[low]
            ).sum(2)
        digit_index, shift = divmod(high + low, _DIGIT_BITS)
        digits[digit_index] += (
            popcounts if high == low else popcounts + popcounts.T
        ) << shift
    return digits
