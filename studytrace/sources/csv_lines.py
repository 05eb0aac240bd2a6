"""Read CSV files into a lines table and parse each file using its own header.

A lines table has ``line_id``, ``file_name``, ``line_no`` and ``line_text``; line 1 of a file is
its header. Spark's CSV reader uses one header for all files and binds fields by position, which
silently misaligns exports with different column orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.csv import split_fields
from studytrace.operators.windows import Running, with_window_columns
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import Table


def load_lines(
    spark: SparkSession, data_dir: str, table: Table, files: str | None
) -> DataFrame:
    """Load lines from the glob ``files`` under ``data_dir`` if given, otherwise from ``table``."""
    return (
        read_lines(spark, f"{data_dir}/{files}")
        if files
        else table.read(spark, data_dir)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into a lines table. Large files are numbered block by block."""
    block_keys = ["file_name", "block_start"]
    raw = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("read_id"),
            F.col("value").alias("line_text"),
        )
    )
    block_sizes = raw.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.max("read_id").alias("last_read_id")
    )
    block_ends = with_window_columns(
        materialize(block_sizes),
        [],
        block_keys,
        last_id=Running(F.col("n")),
        last_no=Running(F.col("n"), within=("file_name",)),
    )
    offset_from_end = F.col("last_read_id") - F.col("read_id")
    return raw.join(materialize(block_ends), block_keys).select(
        (F.col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (F.col("last_no") - offset_from_end).alias("line_no"),
        "line_text",
    )


def is_header() -> Column:
    return F.col("line_no") == 1


def is_blank() -> Column:
    return F.isnull("line_text") | (F.col("line_text") == "")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column names as a ``header`` array for each file with a parseable header."""
    first_lines = lines.filter(is_header() & ~is_blank())
    headers = first_lines.select(
        "file_name", split_fields(F.col("line_text")).alias("header")
    )
    return headers.filter(F.isnotnull("header"))


def split_lines(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Split data lines into ``fields``, recording any parse error in ``fault``.

    ``header_exprs`` are expressions over the ``header`` column. They are evaluated once per file
    and joined to each of its lines.
    """
    file_layouts = (
        parse_headers(lines)
        .withColumns({"n_columns": F.size("header"), **header_exprs})
        .drop("header")
    )
    parse_error = (
        F.when(is_blank(), "blank")
        .when(F.isnull("n_columns"), "no_header")
        .when(F.isnull("fields"), "unclosed_quote")
        .when(F.size("fields") != F.col("n_columns"), "field_count")
    )
    return (
        lines.filter(~is_header())
        .join(materialize(file_layouts), "file_name", "left")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("fault", parse_error)
    )


def line_status_columns() -> list[Column]:
    """Return the source location and ``reason`` columns, with raw text for rejected lines only."""
    text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    return [*map(F.col, ("line_id", "file_name", "line_no", "reason")), text]


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter(F.isnull("reason"))


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, excluding blank lines."""
    rejected = parsed.filter(F.col("reason") != "blank")
    return rejected.select("file_name", "line_no", "line_text", "reason")
