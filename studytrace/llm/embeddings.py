"""Validate embeddings and pad them to a common number of dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import is_finite

# Rotation and covariance matrices grow with the square of this value, and every task holds one.
MAX_DIMENSIONS = 4096


def filter_finite_vectors(
    vectors: DataFrame, min_dimensions: int = 0
) -> tuple[DataFrame, int]:
    """Return ``vec_id`` and ``embedding`` for all-finite vectors, and the number of dimensions.

    Vectors are zero-padded to the longest vector's length, or to ``min_dimensions`` if greater.
    """
    finite_df = vectors.filter(F.forall("embedding", is_finite))
    dimensions = max(
        finite_df.agg(F.max(F.size("embedding"))).first()[0] or 0, min_dimensions
    )
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"An embedding has {dimensions} entries; the most is {MAX_DIMENSIONS}."
        )
    padding = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("embedding"))
    padded_embedding = F.concat("embedding", padding).alias("embedding")
    return (
        finite_df.select(F.col("vec_id").cast("bigint"), padded_embedding),
        dimensions,
    )
