"""Parse feature CSV files and infer their schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.csv import matches_type_format, parse_as
from studytrace.sources import csv_lines

# Exceeding this many column names more likely indicates headerless files than a wide table.
MAX_COLUMNS = 10_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``fields`` and their ``names``, with any rejection ``reason``."""
    return (
        csv_lines.split_lines(lines, names=_column_names())
        .withColumnRenamed("fault", "reason")
        .select(*csv_lines.line_status_columns(), "names", "fields")
    )


def _column_names() -> Column:
    """Return the header with duplicate names set to null, keeping the first occurrence."""
    return F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )


def infer_columns(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column found in any header."""
    text = F.col("text")
    accepted = csv_lines.filter_accepted(parsed)
    # The type names happen to sort from narrowest to widest, so F.max selects the widest.
    value_type = (
        F.when(parse_as(text, "bigint").isNotNull(), "bigint")
        .when(matches_type_format(text, "double"), "double")
        .otherwise("string")
    )
    type_counts = (
        accepted.select(
            F.inline(F.arrays_zip("names", "fields")).alias("column_name", "text")
        )
        .filter(text != "")
        .groupBy("column_name", value_type.alias("value_type"))
        .count()
    )
    header_columns = csv_lines.parse_headers(lines).select(
        F.explode(_column_names()).alias("column_name")
    )
    return (
        type_counts.unionByName(header_columns, allowMissingColumns=True)
        .filter(F.isnotnull("column_name"))
        .groupBy("column_name")
        .agg(
            F.coalesce(F.max("value_type"), F.lit("double")).alias("column_type"),
            F.count_if(F.isnull("value_type")).alias("n_files"),
            F.zeroifnull(F.sum("count")).alias("n_values"),
        )
        .withColumn(
            "n_missing", accepted.agg(F.count("*")).scalar() - F.col("n_values")
        )
    )


def get_field(
    name: Column, names: Column | str = "names", fields: Column | str = "fields"
) -> Column:
    """Look up a field by column name, returning null if it is empty or absent from the file."""
    return F.nullif(
        F.get(fields, F.array_position(names, name).cast("int") - 1), F.lit("")
    )


def build_typed_table(
    parsed: DataFrame, columns: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Cast the accepted lines to the schema from ``infer_columns``, keeping ``line_id``."""
    types = dict(columns.select("column_name", "column_type").take(max_columns + 1))
    if len(types) > max_columns:
        raise ValueError(
            f"The headers name over {max_columns} columns. If so, raise max_columns."
        )
    typed_cols = (
        get_field(F.lit(name)).cast(types[name]).alias(sanitized_name)
        for name, sanitized_name in sanitize_column_names(types).items()
    )
    return csv_lines.filter_accepted(parsed).select("line_id", *typed_cols)


def sanitize_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a non-empty column name that is unique ignoring case."""
    used_names, name_mapping = {"line_id"}, {}
    for name in sorted(names):
        candidate = name or "unnamed"
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        name_mapping[name] = candidate
    return name_mapping
