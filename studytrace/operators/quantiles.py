"""Exact, linearly interpolated quantiles and quantile binning.

Spark's ``percentile`` collects all distinct values in one buffer, and ``ntile`` splits ties across
bins. This module counts each value, computes cumulative counts in parallel, and keeps only the
values at the target ranks. Ranks are integers, so an edge that falls on a value is exactly that
value.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import double_array, is_finite
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize


def quantiles(
    df: DataFrame, column: str, parts: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``edge`` of each group's finite values at each ``step`` from 0 to ``parts``."""
    counts = materialize(
        df.filter(is_finite(F.col(column)))
        .groupBy(*by, F.col(column).cast("double").alias("value"))
        .count()
    )
    ranked = with_window_columns(
        counts, by, ["value"], through=Running(F.col("count")), n=Total(F.col("count"))
    )
    # Scale ranks by `parts` so that they remain integers. Keep a value if any of its ranks is less
    # than one away from the target rank.
    target_rank = F.col("step") * (F.col("n") - 1)
    first_rank = F.col("through") - F.col("count")
    last_rank = F.col("through") - 1
    lower, upper = F.min("value"), F.max("value")
    return (
        ranked.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(parts))))
        .filter(
            ((first_rank - 1) * parts < target_rank)
            & (target_rank < (last_rank + 1) * parts)
        )
        .groupBy(*by, "step")
        .agg(
            (lower + (upper - lower) * F.max(target_rank % parts / parts)).alias("edge")
        )
    )


def quantile_edges(
    df: DataFrame,
    column: str,
    parts: int,
    repeated: Literal["keep", "drop", "raise"] = "keep",
) -> list[float]:
    """Return the ``parts + 1`` edges in ascending order, or an empty list if no value is finite.

    Heavy ties produce duplicate edges. Keeping them leaves empty bins; dropping them gives fewer
    bins.
    """
    edges = [edge for _, edge in sorted(quantiles(df, column, parts).collect())]
    distinct_edges = sorted(set(edges))
    if repeated == "keep" or distinct_edges == edges:
        return edges
    if repeated == "raise":
        raise ValueError(f"The quantiles of {column} repeat: {edges}")
    return distinct_edges if len(distinct_edges) > 1 else distinct_edges * 2


def quantile_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based number of the first bin with an upper edge >= the finite ``value``."""
    bin_number = sum(((value > edge).cast("int") for edge in edges[1:-1]), F.lit(1))
    return F.when(is_finite(value), bin_number)


def bin_bounds(bin_number: Column, edges: Sequence[float]) -> dict[str, Column]:
    """Return the ``lo`` and ``hi`` edges for a 1-based bin number."""
    edge_array = double_array(edges)
    return {
        "lo": F.get(edge_array, bin_number - 1),
        "hi": F.get(edge_array, bin_number),
    }


def with_quantile_bins(
    df: DataFrame, column: str, parts: int, output_col: str = "bin"
) -> DataFrame:
    """Add each row's quantile bin and its ``lo`` and ``hi`` edges. Equal values share a bin."""
    edges = quantile_edges(df, column, parts)
    binned = df.withColumn(output_col, quantile_bin(F.col(column), edges))
    return binned.withColumns(bin_bounds(F.col(output_col), edges))
