"""Run a streaming query, either until all available data is processed or indefinitely."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Without a watermark the state is unbounded, so keep it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs while a starting query copies them."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def table_path(folder: str) -> str:
    """Return the output table path for the job stored in ``folder``."""
    return f"{folder}/table"


@dataclass(frozen=True)
class StreamJob:
    """A stream writer paired with a ``read`` function for its output table.

    The table and the checkpoint are both stored in ``folder``, so a job restarted with the same
    directory resumes where it stopped.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, stream_df: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends to a Parquet sink, whose commit log hides partial batches."""
        spark = stream_df.sparkSession
        path = table_path(folder)
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return cls(
            spark,
            folder,
            writer,
            lambda: spark.read.schema(stream_df.schema).parquet(path),
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        checkpoint_dir = f"{self.folder}/progress"
        with _apply_state_settings(self.spark):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
