"""Record the physical plans a job executes, including those of intermediate actions."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark import SparkContext
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Use a local property because Spark propagates it to the threads and streams a job starts.
_RECORDING = "studytrace.test.recording"
_recordings: dict[str, list[str]] = {}


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plans of writes, actions and streaming queries run within the block."""
    recording_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty(_RECORDING, recording_id)
    try:
        yield _recordings.setdefault(recording_id, [])
    finally:
        spark.sparkContext.setLocalProperty(_RECORDING, None)


def _patch_to_record_plans(
    cls: type, method_names: str, get_plan: Callable[..., str]
) -> None:
    def with_recording(method: Callable) -> Callable:
        @wraps(method)
        def wrapper(self, *args, **kwargs):
            result = method(self, *args, **kwargs)
            if recording_id := SparkContext.getOrCreate().getLocalProperty(_RECORDING):
                _recordings[recording_id].append(get_plan(self))
            return result

        return wrapper

    for method_name in method_names.split():
        setattr(cls, method_name, with_recording(getattr(cls, method_name)))


def _physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


_patch_to_record_plans(DataFrame, "collect count isEmpty toArrow", _physical_plan)
_patch_to_record_plans(
    DataFrameWriter, "csv parquet text", lambda writer: _physical_plan(writer._df)
)
_patch_to_record_plans(
    StreamingQuery, "awaitTermination", lambda query: query._jsq.explainInternal(False)
)
