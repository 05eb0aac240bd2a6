"""Streaming queries over the delivery feed.

The feed contains duplicate deliveries, and corrections that supersede earlier attempt versions.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.arrays import find_run_starts
from studytrace.functions.times import seconds_between
from studytrace.functions.values import all_not_null
from studytrace.models import rule_based
from studytrace.operators.rates import COUNT_COLUMNS, rate_from_counts
from studytrace.streaming.job import StreamJob, table_path
from studytrace.streaming.keyed_table import KeyedTable
from studytrace.streaming.repeats import deduplicate_stream
from studytrace.streaming.state import NULL_ID_SENTINEL, compute_state_changes

_PAPER_COUNTS_SCHEMA = (
    "test_id string, n_rows bigint, n_attempts bigint, n_correct bigint"
)
# Attempts share a state entry in blocks of 1024 consecutive ids.
_BLOCK_BITS = 10


def ingest(feed: DataFrame, folder: str) -> StreamJob:
    """Deduplicate and append deliveries, adding ``delay_sec`` from event time to receipt."""
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    deduplicated_df = deduplicate_stream(feed, ["delivery_id"])
    return StreamJob.appending(deduplicated_df.withColumn("delay_sec", delay), folder)


def score_deliveries(deliveries: DataFrame, model: DataFrame, folder: str) -> StreamJob:
    """Score the deliveries written by ``ingest`` using a stored rule-based model.

    This runs as a separate query because Spark applies skew join handling only to stateless
    streams.
    """
    scored_df = rule_based.score(deliveries, model).select(
        "delivery_id",
        "attempt_id",
        "score",
        (F.col("n_seen") == 0).alias("is_fallback"),
    )
    return StreamJob.appending(scored_df, folder)


def paper_stats(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the attempt count and answer rate per paper, using each attempt's latest version."""
    table = KeyedTable(
        feed.sparkSession, table_path(folder), ["test_id"], _PAPER_COUNTS_SCHEMA
    )

    def read_stats() -> DataFrame:
        return rate_from_counts(table.read().where(F.col("n_rows") > 0))

    writer = compute_paper_count_deltas(feed).writeStream.foreachBatch(table.add)
    return StreamJob(feed.sparkSession, folder, writer, read_stats)


def compute_paper_count_deltas(feed: DataFrame) -> DataFrame:
    """Emit paper count deltas that add each newer attempt version and retract the previous one."""
    count_cols = list(COUNT_COLUMNS)
    versions_df = feed.select(
        *(
            F.coalesce(name, F.lit(NULL_ID_SENTINEL)).alias(name)
            for name in ("attempt_id", "delivery_id")
        ),
        F.when(~answers.is_withheld(), F.col("test_id")).alias("test_id"),
        F.lit(1).alias("n_rows"),
        all_not_null("user_id").cast("int").alias("n_attempts"),
        answers.right().alias("n_correct"),
    )

    def get_latest_versions(rows: np.ndarray) -> np.ndarray:
        sort_indices = np.lexsort((rows["delivery_id"], rows["attempt_id"]))[::-1]
        return rows.take(
            sort_indices[find_run_starts(rows["attempt_id"][sort_indices])]
        )

    def compute_deltas(old_rows: np.ndarray, new_rows: np.ndarray) -> pd.DataFrame:
        """Return negative counts for the old rows and positive counts for the new rows.

        Aggregation is left to Spark, since pandas would compare the ids only up to a NUL character.
        """
        test_ids = np.concatenate([old_rows["test_id"], new_rows["test_id"]])
        has_test_id = pd.notna(test_ids)
        deltas = {
            name: np.concatenate([-old_rows[name], new_rows[name]])[has_test_id]
            for name in count_cols
        }
        return pd.DataFrame({"test_id": test_ids[has_test_id], **deltas})

    return compute_state_changes(
        versions_df,
        "attempt_id",
        _BLOCK_BITS,
        get_latest_versions,
        compute_deltas,
        _PAPER_COUNTS_SCHEMA,
    )
