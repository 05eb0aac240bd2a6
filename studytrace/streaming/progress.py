"""Streaming cumulative and rolling answer rates per student.

Each student's state holds running totals and only enough recent answers to fill the largest rolling
window. A late answer is either inserted in event-time order or is too old to affect rolling rates.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.arrays import positions_in_runs, find_run_starts
from studytrace.functions.times import to_epoch_micros
from studytrace.functions.values import all_not_null
from studytrace.operators.curves import ROLLING_SIZES, rolling_columns
from studytrace.operators.logs import exclude_withheld
from studytrace.streaming.job import StreamJob, table_path
from studytrace.streaming.keyed_table import KeyedTable
from studytrace.streaming.state import NULL_ID_SENTINEL, compute_state_changes

# Students share a state entry in blocks of 64 consecutive ids.
_BLOCK_BITS = 6
_MAX_TIMESTAMP = 2**63 - 1


def student_progress(
    log: DataFrame, folder: str, sizes: Sequence[int] = ROLLING_SIZES
) -> StreamJob:
    """Maintain each student's row count, answer rates and latest attempt id."""
    updates_df = compute_progress_updates(log, sizes)
    table = KeyedTable(
        log.sparkSession, table_path(folder), ["user_id"], updates_df.schema.toDDL()
    )
    writer = updates_df.writeStream.foreachBatch(table.upsert)
    return StreamJob(log.sparkSession, folder, writer, table.read)


def compute_progress_updates(
    log: DataFrame, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Emit updated metrics for each student with answers in a micro-batch."""
    window_sizes = rolling_columns(sizes)
    total_cols = ["n_rows", "n_correct"]
    attempts_df = exclude_withheld(log, "user_id").select(
        "user_id",
        F.coalesce(to_epoch_micros(F.col("ts")), F.lit(_MAX_TIMESTAMP)).alias("moment"),
        F.coalesce("attempt_id", F.lit(NULL_ID_SENTINEL)).alias("attempt_id"),
        all_not_null("correct").alias("is_answered"),
        answers.right().alias("right"),
        F.lit(1).cast("bigint").alias("n_rows"),
        answers.right().cast("bigint").alias("n_correct"),
    )

    def compact_history(rows: np.ndarray) -> np.ndarray:
        """Keep each student's recent rows, newest first, with running totals on the newest row."""
        rows = rows.take(
            np.lexsort((rows["attempt_id"], rows["moment"], rows["user_id"]))[::-1]
        )
        user_starts = find_run_starts(rows["user_id"])
        for name in total_cols:
            totals = np.add.reduceat(rows[name], user_starts)
            rows[name] = 0
            rows[name][user_starts] = totals
        return rows.compress(
            positions_in_runs(user_starts, len(rows)) < max(sizes, default=1)
        )

    def compute_metrics(_: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        user_starts = find_run_starts(rows["user_id"])
        latest_rows = rows.take(user_starts)
        recency_rank = positions_in_runs(user_starts, len(rows))
        metrics = {
            "user_id": latest_rows["user_id"],
            "n_rows": latest_rows["n_rows"],
            "cum_rate": latest_rows["n_correct"] / latest_rows["n_rows"],
            "last_attempt_id": latest_rows["attempt_id"],
        }
        for name, size in window_sizes.items():
            n_answered, n_correct = (
                np.add.reduceat(
                    rows[column] * (recency_rank < size), user_starts, dtype=np.int64
                )
                for column in ("is_answered", "right")
            )
            metrics[name] = np.where(n_answered == size, n_correct / size, np.nan)
        return pd.DataFrame(metrics)

    schema = "user_id bigint, n_rows bigint, cum_rate double, last_attempt_id bigint"
    schema += "".join(f", {name} double" for name in window_sizes)
    updates_df = compute_state_changes(
        attempts_df, "user_id", _BLOCK_BITS, compact_history, compute_metrics, schema
    )
    return updates_df.withColumn(
        "last_attempt_id", F.nullif("last_attempt_id", F.lit(NULL_ID_SENTINEL))
    )
