"""Helpers for comparing Spark results with DuckDB and plain Python reference implementations."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studytrace.sources.tables import TABLES

BOTH_LOGS_SQL = """
    SELECT 'train' AS split, * FROM train_attempts
    UNION ALL
    SELECT 'holdout', * FROM holdout_attempts
"""


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so rounding doesn't affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(records, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _sort_key(value: object) -> tuple:
    return (value is None, repr(value) if isinstance(value, list) else value)


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names
    assert [dtype.id for dtype in table.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert table.num_rows == expected.num_rows
    for row, expected_row in zip(rows(table), rows(expected), strict=True):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def pairwise_auroc(labels, scores) -> float | None:
    """Compute AUROC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (
        float(np.mean((margins > 0) + 0.5 * (margins == 0))) if margins.size else None
    )
