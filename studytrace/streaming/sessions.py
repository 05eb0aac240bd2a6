"""Sessionization of each student's answers. A session ends when inactivity exceeds the gap.

Spark's ``session_window`` either drops late rows or rewrites every session in each batch, and it
shuffles all of a student's rows to one task. Instead, each batch is pre-aggregated to one span per
student and gap-sized time bucket, since answers in a bucket always belong to the same session. With
the default gap this leaves at most 48 spans per student per day, regardless of activity. The spans
are then merged with the stored sessions that they may overlap or extend.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.times import seconds_between, time_bucket
from studytrace.operators.logs import exclude_withheld
from studytrace.streaming.job import StreamJob, table_path
from studytrace.streaming.keyed_table import TOMBSTONE_COLUMN, KeyedTable

GAP_SECONDS = 1800
_SESSION_SCHEMA = "user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_rows bigint, n_correct bigint"


def study_sessions(
    log: DataFrame, folder: str, gap_sec: int = GAP_SECONDS
) -> StreamJob:
    """Maintain each session's start, end, row count and answer rate.

    Late-arriving rows can extend or merge existing sessions.
    """
    table = KeyedTable(
        log.sparkSession, table_path(folder), ["user_id", "first_ts"], _SESSION_SCHEMA
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read(
            batch_id, lambda df: _filter_extendable_sessions(df, batch_df, gap_sec)
        )
        table.upsert(
            _merge_sessions(stored_df, _aggregate_spans(batch_df, gap_sec), gap_sec),
            batch_id,
        )

    def read_sessions() -> DataFrame:
        answer_rate = F.col("n_correct") / F.col("n_rows")
        return table.read().withColumn("answer_rate", answer_rate).drop("n_correct")

    attempts_df = exclude_withheld(log, "user_id", "ts").select(
        "user_id", "ts", "correct"
    )
    return StreamJob(
        log.sparkSession,
        folder,
        attempts_df.writeStream.foreachBatch(upsert_sessions),
        read_sessions,
    )


def _aggregate_spans(batch_df: DataFrame, gap_sec: int) -> DataFrame:
    buckets = batch_df.groupBy(
        "user_id", time_bucket(F.col("ts"), gap_sec).alias("slot")
    )
    return buckets.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_rows"),
        F.count_if(answers.is_correct_answer()).alias("n_correct"),
    ).drop("slot")


def _filter_extendable_sessions(
    sessions_df: DataFrame, batch_df: DataFrame, gap_sec: int
) -> DataFrame:
    """Keep the sessions of the batch's students that end late enough for it to extend them."""
    cutoff = F.min("ts") - F.make_dt_interval(secs=F.lit(gap_sec))
    cutoffs_df = batch_df.groupBy(F.col("user_id").alias("student")).agg(
        cutoff.alias("since")
    )
    join_condition = (F.col("user_id") == F.col("student")) & (
        F.col("last_ts") >= F.col("since")
    )
    # Use a literal for the global cutoff so that predicate pushdown can skip older session files.
    global_cutoff = F.lit(batch_df.agg(cutoff.cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return sessions_df.filter(F.col("last_ts") >= global_cutoff).join(
        cutoffs_df, join_condition, "left_semi"
    )


def _merge_sessions(
    stored_df: DataFrame, spans_df: DataFrame, gap_sec: int
) -> DataFrame:
    """Return the sessions containing new spans, plus tombstones for sessions merged into them."""
    is_new = F.col("is_new")
    is_session_start = F.col("opens")
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "is_new")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = seconds_between(previous_end, F.col("first_ts")) > gap_sec
    per_session_window = Window.partitionBy("user_id", "session")
    return (
        stored_df.withColumn("is_new", F.lit(False))
        .unionByName(spans_df.withColumn("is_new", F.lit(True)))
        .withColumn("opens", F.coalesce(exceeds_gap, F.lit(True)))
        .withColumn("session", F.count_if(is_session_start).over(user_window))
        .withColumns(
            {
                "last_ts": F.max("last_ts").over(per_session_window),
                "n_rows": F.sum("n_rows").over(per_session_window),
                "n_correct": F.sum("n_correct").over(per_session_window),
                "is_touched": F.max(is_new).over(per_session_window),
            }
        )
        .filter(F.col("is_touched") & (is_session_start | ~is_new))
        .select(*stored_df.columns, (~is_session_start).alias(TOMBSTONE_COLUMN))
    )
