"""NumPy and Arrow helpers for code that runs on executors."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start.nonzero()[0]


def positions_in_runs(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's zero-based index in its run, given ``starts`` from ``find_run_starts``."""
    start_offsets = np.zeros(n_rows, np.int64)
    start_offsets[starts] = starts
    return np.arange(n_rows) - np.maximum.accumulate(start_offsets)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches to at least ``min_rows`` rows each. The last may be smaller but not empty."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_ids],
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def pooled_log_loss(n_correct: np.ndarray, n_incorrect: np.ndarray) -> np.ndarray:
    """Return each group's total log loss when its own correct rate is used as the prediction."""
    n_correct = np.maximum(n_correct, 1e-100)
    n_incorrect = np.maximum(n_incorrect, 1e-100)
    return n_correct * np.log1p(n_incorrect / n_correct) + n_incorrect * np.log1p(
        n_correct / n_incorrect
    )
