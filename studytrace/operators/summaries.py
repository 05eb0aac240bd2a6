"""Summary statistics for arbitrary DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import is_finite
from studytrace.operators.quantiles import quantiles
from studytrace.sources.scratch import materialize


def with_summary(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` to every row, computed globally or per ``by`` group."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if by:
        return df.join(materialize(df.groupBy(*by).agg(*agg_exprs)), list(by))
    summary = df.agg(F.struct(*agg_exprs)).scalar()
    return df.withColumn("_summary", summary).select(*df.columns, "_summary.*")


def distinct_per_column(
    df: DataFrame, by: str, columns: Sequence[str], **counts: Column
) -> DataFrame:
    """Pre-aggregate ``df``, preserving distinct counts of ``columns`` and sums of ``counts``.

    Each output row holds one value of one column. Counting several columns at several grouping
    levels expands each input row once per column and level, which is far cheaper on this result.
    """
    is_first_set = F.grouping(columns[0]) == 0
    count_exprs = (
        F.when(is_first_set, count).alias(name) for name, count in counts.items()
    )
    return df.groupingSets([[by, column] for column in columns], by, *columns).agg(
        *count_exprs
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value, most frequent first."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.orderBy(F.desc("n_rows"), column)


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``variable_column`` and ``value``, keeping only finite values."""
    values = [F.col(column).cast("double").alias(column) for column in columns]
    long_df = df.select(*keep, *values).unpivot(
        list(keep), list(columns), variable_column, "value"
    )
    return long_df.filter(is_finite(F.col("value")))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and measure."""
    values = unpivot_finite_values(df, columns, "measure", keep=by)
    group_keys = [*by, "measure"]
    moments = values.groupBy(*group_keys).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    pivot_exprs = [
        F.max(F.when(F.col("step") == step, F.col("edge"))).alias(name)
        for step, name in enumerate(("min", "q25", "q50", "q75", "max"))
    ]
    quartiles = (
        quantiles(values, "value", 4, by=group_keys)
        .groupBy(*group_keys)
        .agg(*pivot_exprs)
    )
    return moments.join(quartiles, group_keys)


def complete(
    df: DataFrame, counts: Sequence[str], **levels: Sequence[object]
) -> DataFrame:
    """Return one row per combination of ``levels``, filling missing ``counts`` with zero."""
    grid = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in levels.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return (
        grid.join(df, list(levels), "left").fillna(0, list(counts)).select(df.columns)
    )


def column_list(df: DataFrame) -> DataFrame:
    """Return the schema as one row per column, with its position, name and type."""
    types = F.create_map(
        *(F.lit(text) for name_and_type in df.dtypes for text in name_and_type)
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        F.posexplode(types).alias("position", "column_name", "column_type")
    )
