"""Streaming jobs that process all currently available files in a table and then stop.

Rerunning a job with the same ``output_dir`` processes only new files, even after a crash.
``files_per_batch`` sets the micro-batch size for a backlog. To run a query continuously instead,
build it from ``studytrace.streaming`` and call its ``start`` method.

A log produced by an upstream job is fully replaced on every run of that job. A stream over such a
log restarts from scratch for each upstream run, in a subfolder named after the run.
"""

from pyspark.sql import DataFrame, SparkSession

from studytrace.models import rule_based
from studytrace.sources.outputs import find_latest_run, publish
from studytrace.sources.scratch import new_scratch_dir
from studytrace.sources.tables import (
    ATTEMPT_FEED,
    HOLDOUT_ATTEMPTS,
    MODEL_SCORES,
    TRAIN_ATTEMPTS,
    Table,
    stream_parquet,
)
from studytrace.streaming import daily, feed, progress, sessions
from studytrace.streaming.job import table_path


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest the delivery feed into a table, writing each delivery exactly once."""
    deliveries = ATTEMPT_FEED.stream(spark, data_dir, files_per_batch)
    return feed.ingest(deliveries, _resolve_output_dir(spark, output_dir)).catch_up()


def stream_paper_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update attempt count and answer rate per paper. Corrections replace earlier answers."""
    deliveries = ATTEMPT_FEED.stream(spark, data_dir, files_per_batch)
    return feed.paper_stats(
        deliveries, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_rule_based_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Score incoming deliveries with the rule-based model.

    The first run fits and saves the ``model``. Each delivery is ingested into ``landed`` exactly
    once and then scored.
    """
    job_dir = _resolve_output_dir(spark, output_dir)
    model_run = find_latest_run(spark, f"{job_dir}/model")
    if not model_run:
        with publish(spark, f"{job_dir}/model") as model_run:
            model_run.write_table(
                "items", rule_based.fit(TRAIN_ATTEMPTS.read(spark, data_dir))
            )
    ingested = stream_feed_ingest(spark, data_dir, f"{job_dir}/landed", files_per_batch)
    deliveries = stream_parquet(spark, table_path(f"{job_dir}/landed"), ingested.schema)
    return feed.score_deliveries(
        deliveries, model_run.read_table("items"), job_dir
    ).catch_up()


def stream_daily_tag_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update daily exposure and answer rate per skill tag, including late-arriving answers."""
    log = TRAIN_ATTEMPTS.stream(spark, data_dir, files_per_batch)
    return daily.tag_rates(
        log, _resolve_log_output_dir(spark, data_dir, output_dir)
    ).catch_up()


def stream_student_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update each student's cumulative and rolling rates, handling out-of-order answers."""
    log = TRAIN_ATTEMPTS.stream(spark, data_dir, files_per_batch)
    return progress.student_progress(
        log, _resolve_log_output_dir(spark, data_dir, output_dir)
    ).catch_up()


def stream_study_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Group incoming answers into study sessions, split on inactivity gaps over 30 minutes."""
    log = TRAIN_ATTEMPTS.stream(spark, data_dir, files_per_batch)
    return sessions.study_sessions(
        log, _resolve_log_output_dir(spark, data_dir, output_dir)
    ).catch_up()


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Monitor each model's daily accuracy by joining incoming scores with incoming answers."""
    scores = MODEL_SCORES.stream(spark, data_dir, files_per_batch)
    log = HOLDOUT_ATTEMPTS.stream(spark, data_dir, files_per_batch)
    job_dir = _resolve_log_output_dir(spark, data_dir, output_dir, HOLDOUT_ATTEMPTS)
    return daily.model_accuracy(scores, log, job_dir).catch_up()


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_dir(spark, "stream")


def _resolve_log_output_dir(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    log: Table = TRAIN_ATTEMPTS,
) -> str:
    base_dir = _resolve_output_dir(spark, output_dir)
    upstream_run = log.supplier(spark, data_dir)
    return (
        f"{base_dir}/from-{upstream_run.folder.rpartition('/')[2]}"
        if upstream_run
        else base_dir
    )
