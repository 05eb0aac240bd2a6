"""Spark session configuration, plus partitioning and concurrency helpers."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Approximate limit on rows sorted per task, regardless of the session's shuffle partition count.
MAX_TASK_ROWS_SETTING = "spark.studytrace.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 500_000
_PARALLEL_JOBS = 6

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on student, question or file rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Reports and iterative model fits exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("studytrace").config(
        map={**SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Return ``shuffle_partitions``, reduced if tasks would get fewer than ``min_rows`` rows."""
    return max(1, min(shuffle_partitions(spark), n_rows // min_rows))


def max_task_rows(spark: SparkSession) -> int:
    """Return the session's value for ``MAX_TASK_ROWS_SETTING``."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to limit task size.

    If one task per core is enough, adaptive query execution chooses the partition count.
    """
    spark = df.sparkSession
    n_required = math.ceil(n_rows / max_task_rows(spark))
    n_configured = shuffle_partitions(spark)
    if n_required <= min(n_configured, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(max(n_required, n_configured), *keys)


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent callables concurrently so that their small Spark jobs share the cluster."""
    with ThreadPoolExecutor(_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
