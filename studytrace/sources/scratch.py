"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from studytrace.sources.folders import Folder


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="studytrace-")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/studytrace-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table that is deleted when the application exits.

    Besides truncating the lineage, this gives Spark accurate size statistics. A join then
    broadcasts the result only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and
    otherwise shuffles both sides in a plan eligible for AQE skew join handling. Neither holds when
    joining directly to an aggregate.
    """
    folder = Folder(df.sparkSession, new_scratch_dir(df.sparkSession, "scratch"))
    materialized_df = _write_and_read_back(df, folder)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    The function also accepts partition columns. Use it in loops to avoid accumulating scratch data.
    """
    root = Folder(spark, new_scratch_dir(spark, "workspace"))
    try:
        yield lambda df, *partition_by: _write_and_read_back(
            df, root / uuid.uuid4().hex, partition_by
        )
    finally:
        root.remove()


def _write_and_read_back(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(folder.path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
