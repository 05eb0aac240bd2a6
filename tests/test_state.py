"""Tests for the processing cost and serialization of streaming state entries."""

import numpy as np
import pandas as pd
import pyarrow as pa

from studytrace.sources.tables import stream_parquet
from studytrace.streaming import state
from studytrace.streaming.job import StreamJob
from tests.comparing import rows


def test_new_sparse_keys_are_aggregated_once_per_state_entry(spark, tmp_path):
    keys_df = spark.range(0, 50_000, 1000, numPartitions=1)
    keys_df.write.parquet(f"{tmp_path}/keys")
    call_count = spark.sparkContext.accumulator(0)
    changes_df = state.compute_state_changes(
        stream_parquet(spark, f"{tmp_path}/keys", keys_df.schema),
        "id",
        6,
        lambda records: call_count.add(1) or records,
        lambda _, new_state: pd.DataFrame({"id": new_state["id"]}),
        "id bigint",
    )
    assert rows(
        StreamJob.appending(changes_df, f"{tmp_path}/output").catch_up()
    ) == rows(keys_df)
    assert call_count.value == 1 + 50


def test_deserializes_state_serialized_from_pandas():
    state_pdf = pd.DataFrame({"id": [1, 2], "paper": ["A\0x", None], "block": 0})
    serialized = pa.ipc.serialize_pandas(state_pdf, preserve_index=False).to_pybytes()
    dtype = np.dtype([("id", np.int64), ("paper", object)])
    assert state._deserialize_rows(serialized, dtype).tolist() == [
        (1, "A\0x"),
        (2, None),
    ]
