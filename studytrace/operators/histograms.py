"""Equal-width histograms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import is_finite
from studytrace.operators.quantiles import quantile_edges
from studytrace.operators.summaries import with_summary


def histogram(
    df: DataFrame,
    column: str,
    bins: int | Column = 10,
    by: Sequence[str] = (),
    shared_range: bool = False,
) -> DataFrame:
    """Count the finite values in ``bins`` bins from minimum to maximum, including empty bins.

    Bins are ``[lo, hi)`` and the last is closed; a constant column's range is padded by 0.5 on each
    side. Each group has its own range unless ``shared_range`` is set, and ``bins`` may be an
    expression on ``by``. Returns the 1-based ``bin``, ``lo``, ``hi``, the count ``n``, the
    ``density`` normalised to an area of 1 per group, and the group's ``mean``.
    """
    value, start, end, n_bins = map(F.col, ("_value", "_start", "_end", "_k"))
    width = (end - start) / n_bins

    def bin_edge(index: Column) -> Column:
        return F.when(index == n_bins, end).otherwise(start + index * width)

    values = df.filter(is_finite(F.col(column))).select(
        *by, F.col(column).cast("double").alias("_value"), F.lit(bins).alias("_k")
    )
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    values_with_range = with_summary(
        values,
        () if shared_range else by,
        _start=F.min(value) - margin,
        _end=F.max(value) + margin,
    )

    # Floating-point division can be off by one bin near an edge, so check against the edges.
    idx = F.floor((value - start) / width).cast("int")
    bin_number = (
        idx
        + (value >= bin_edge(idx)).cast("int")
        + (value >= bin_edge(idx + 1)).cast("int")
    )
    group_cols = [*by, "_start", "_end", "_k"]
    bin_counts = (
        values_with_range.groupBy(*group_cols, F.least(bin_number, n_bins).alias("bin"))
        .agg(F.count("*").alias("n"), F.sum(value).alias("total"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"),
            F.sum("n").alias("size"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), n_bins)))
    )
    lo = bin_edge(F.col("bin") - 1)
    hi = bin_edge(F.col("bin"))
    n = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
    density = F.try_divide(n, F.col("size") * (hi - lo))
    return bin_counts.select(
        *by,
        "bin",
        lo.alias("lo"),
        hi.alias("hi"),
        n.alias("n"),
        density.alias("density"),
        "mean"
    )


def estimate_bin_count(df: DataFrame, column: str) -> int:
    """Estimate the bin count with the Sturges or Freedman-Diaconis rule, whichever is finer."""
    edges = quantile_edges(df, column, 4)
    if not edges or edges[0] == edges[4]:
        return 1
    n = df.filter(is_finite(F.col(column))).count()
    value_range = edges[4] - edges[0]
    iqr = edges[3] - edges[1]
    width = value_range / (math.log2(n) + 1)
    if iqr > 0:
        width = min(width, 2 * iqr / math.cbrt(n))
    return math.ceil(value_range / width)
