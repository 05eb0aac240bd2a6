"""Column-level profiling of feature CSV files with arbitrary headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.csv import parse_as
from studytrace.functions.regression import correlation
from studytrace.functions.values import clip, is_finite, all_not_null, zero_if_tiny
from studytrace.sources import csv_lines
from studytrace.sources.feature_csv import get_field
from studytrace.sources.scratch import materialize


def profile_columns(
    parsed: DataFrame, columns: DataFrame, preview_rows: DataFrame, label: str
) -> DataFrame:
    """Compute each column's distinct count, numeric summary statistics and ``preview`` values.

    ``parsed`` and ``columns`` come from ``feature_csv``, and ``preview_rows`` is a small subset of
    the parsed lines. ``label_corr`` is the correlation between the numeric values and the ``label``
    column, over rows where the label is 0 or 1.
    """
    label_value = _parse_finite_number(get_field(F.lit(label)))
    cells = (
        csv_lines.filter_accepted(parsed)
        .withColumn("label", F.when(label_value.isin(0, 1), label_value))
        .select(
            "label",
            F.inline(F.arrays_zip("names", "fields")).alias("column_name", "text"),
        )
        .filter(all_not_null("column_name") & (F.col("text") != ""))
    )
    value = _parse_finite_number(F.col("text")).alias("value")
    distinct = (
        cells.select("column_name", "text").distinct().select("column_name", value)
    )
    min_max_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    ranges = distinct.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"), *min_max_aggs
    )
    ranges = materialize(ranges)
    numeric_cells = cells.select("column_name", "label", value).filter(
        all_not_null("value")
    )

    line_struct = F.struct("line_id", "names", "fields")
    preview_array = preview_rows.agg(F.sort_array(F.collect_list(line_struct))).scalar()
    preview = F.transform(
        "shown",
        lambda line: get_field(F.col("column_name"), line["names"], line["fields"]),
    )
    return (
        columns.select("column_name", preview_array.alias("shown"))
        .join(ranges, "column_name", "left")
        .join(
            _compute_moments(numeric_cells.join(ranges, "column_name")),
            "column_name",
            "left",
        )
        .fillna(0, ["n_distinct", "n_numbers"])
        .select(
            *("column_name", "n_distinct", "n_numbers"),
            *("min_value", "max_value", "mean_value", "label_corr"),
            preview.alias("preview"),
        )
    )


def _parse_finite_number(text: Column) -> Column:
    return F.when(is_finite(text.try_cast("double")), parse_as(text, "double"))


def _compute_moments(numeric_cells: DataFrame) -> DataFrame:
    """Compute the count, mean and label correlation of each column's numeric values.

    Values are divided by a power of two near the largest magnitude to prevent overflow in sums
    and squares.
    """
    magnitude = F.log2(F.greatest(F.abs("min_value"), F.abs("max_value")))
    scale = F.pow(2, clip(F.floor(F.zeroifnull(magnitude)), -1000, 1000))
    scaled = numeric_cells.withColumns(
        {"unit": scale, "scaled": F.col("value") / scale}
    )
    paired = scaled.withColumn("paired", F.when(all_not_null("label"), F.col("scaled")))
    return paired.groupBy("column_name").agg(
        F.count("*").alias("n_numbers"),
        (F.avg("scaled") * F.max("unit")).alias("mean_value"),
        zero_if_tiny(correlation("paired", "label"), 1e-9).alias("label_corr"),
    )
