"""Bounded per-key aggregation state in Spark's state store.

The caller provides a ``combine_fn`` that must give the same result when applied to partial results.
It runs map-side in each input task to reduce shuffle volume for hot keys, and again to merge the
stored and incoming rows. A micro-batch accesses only the state entries that contain its keys.

Sparse keys each get their own entry, so per-entry overhead must be low. Rows are therefore held in
NumPy structured arrays and shuffled to their entry as a single binary value.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from studytrace.functions.arrays import find_run_starts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Represents a null id, since integer fields in a structured array are not nullable.
NULL_ID_SENTINEL = -(2**63)

_MAX_BUFFERED_ROWS = 500_000
_FIELD_TYPES = {"bigint": np.int64, "int": np.int32, "boolean": bool, "string": object}


def compute_state_changes(
    stream_df: DataFrame,
    key_col: str,
    block_bits: int,
    combine_fn: Callable[[np.ndarray], np.ndarray],
    output_fn: Callable[[np.ndarray, np.ndarray], pd.DataFrame],
    output_schema: str,
) -> DataFrame:
    """Update the state of each micro-batch's keys and emit ``output_fn(old_rows, new_rows)``.

    Keys that differ only in their lowest ``block_bits`` bits share a state entry, which allows
    vectorized processing. ``combine_fn`` must return rows sorted by key. Only string columns may
    contain nulls.
    """
    dtype = np.dtype(
        [(name, _FIELD_TYPES[spark_type]) for name, spark_type in stream_df.dtypes]
    )

    def combine_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Combine rows whenever the buffer fills, and flush it if it is still over half full."""
        buffer, n_buffered = [], 0
        for rows in chunks:
            buffer.append(rows)
            n_buffered += len(rows)
            if n_buffered > _MAX_BUFFERED_ROWS:
                buffer = [combine_fn(_concat_arrays(buffer))]
                if len(buffer[0]) > _MAX_BUFFERED_ROWS / 2:
                    yield buffer.pop()
                n_buffered = sum(map(len, buffer))
        if n_buffered:
            yield combine_fn(_concat_arrays(buffer))

    def combine_and_pack(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in combine_chunks(_to_records(pdf, dtype) for pdf in pdfs):
            block_ids = rows[key_col] >> block_bits
            block_starts = find_run_starts(block_ids)
            payloads = [
                _pack_rows(rows[start:end])
                for start, end in pairwise([*block_starts, len(rows)])
            ]
            yield pd.DataFrame({"block": block_ids[block_starts], "rows": payloads})

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming_chunks = list(
            combine_chunks(_unpack_rows(pdf["rows"].tolist(), dtype) for pdf in pdfs)
        )
        stored_chunks = [_deserialize_rows(state.get[0], dtype)] if state.exists else []
        chunks = stored_chunks + incoming_chunks
        old_rows, new_rows = chunks[0][:0], (
            combine_fn(_concat_arrays(chunks)) if len(chunks) > 1 else chunks[0]
        )
        state.update((_serialize_rows(new_rows),))
        if stored_chunks:
            batch_keys = _concat_arrays(incoming_chunks)[key_col]
            old_rows, new_rows = (
                rows[np.isin(rows[key_col], batch_keys)]
                for rows in (*stored_chunks, new_rows)
            )
        changes = output_fn(old_rows, new_rows)
        if len(changes):
            yield changes

    blocks = stream_df.mapInPandas(
        combine_and_pack, "block bigint, rows binary"
    ).groupBy("block")
    timeout = GroupStateTimeout.NoTimeout
    return blocks.applyInPandasWithState(
        update_state, output_schema, "rows binary", "append", timeout
    )


def _concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)


def _to_records(table: pd.DataFrame | pa.Table, dtype: np.dtype) -> np.ndarray:
    rows = np.empty(len(table), dtype)
    for name in dtype.names:
        rows[name] = table[name].to_numpy()
    return rows


def _serialize_rows(rows: np.ndarray) -> bytes:
    """Serialize rows as an Arrow IPC stream, which includes the column names."""
    batch = pa.record_batch({name: rows[name].copy() for name in rows.dtype.names})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(payload: bytes, dtype: np.dtype) -> np.ndarray:
    return _to_records(pa.ipc.open_stream(payload).read_all(), dtype)


def _pack_rows(rows: np.ndarray) -> bytes:
    """Encode rows for the shuffle: Arrow IPC if they have string fields, otherwise raw bytes."""
    return _serialize_rows(rows) if rows.dtype.hasobject else rows.tobytes()


def _unpack_rows(payloads: Sequence[bytes], dtype: np.dtype) -> np.ndarray:
    if dtype.hasobject:
        return _concat_arrays(
            [_deserialize_rows(payload, dtype) for payload in payloads]
        )
    return np.frombuffer(b"".join(payloads), dtype)
