"""Ingestion jobs for raw CSV exports and the feed of new and corrected attempts."""

from pyspark.sql import DataFrame, SparkSession

from studytrace.operators import updates
from studytrace.operators.ranking import preview
from studytrace.sources import answer_csv, csv_lines, feature_csv
from studytrace.sources.feature_profile import profile_columns
from studytrace.sources.outputs import Run, find_latest_run, publish
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import (
    ATTEMPT_FEED,
    FEATURE_LINES,
    FEATURE_ROWS,
    LOG_LINES,
    TRAIN_ATTEMPTS,
)


def load_answer_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load raw answer-log CSV files into a typed table ordered by student and time.

    Reads the lines table, or the CSV files in ``data_dir`` that match the glob ``files``. Writes
    ``log``, and ``quarantine`` with the file, line number, text and reason for each rejected line.
    """
    lines = csv_lines.load_lines(spark, data_dir, LOG_LINES, files)
    parsed = materialize(answer_csv.parse_lines(lines))
    with publish(spark, output_dir) as run:
        run.write_table("quarantine", csv_lines.filter_rejected(parsed))
        return run.write_table("log", answer_csv.build_ordered_log(parsed))


def csv_load_audit(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Count accepted lines, and rejected lines by reason, for each raw answer-log file."""
    return answer_csv.audit_files(
        csv_lines.load_lines(spark, data_dir, LOG_LINES, files)
    )


def load_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    max_columns: int = feature_csv.MAX_COLUMNS,
) -> DataFrame:
    """Load feature CSV files with schema inference and return the column names and types.

    Writes ``columns``, the typed ``features``, ``quarantine`` with the rejected lines, and
    ``misfits``, which counts the invalid values that the feature jobs will treat as missing.
    """
    lines = csv_lines.load_lines(spark, data_dir, FEATURE_LINES, files)
    parsed = materialize(feature_csv.parse_lines(lines))
    with publish(spark, output_dir) as run:
        columns = run.write_table("columns", feature_csv.infer_columns(lines, parsed))
        features = run.write_table(
            "features", feature_csv.build_typed_table(parsed, columns, max_columns)
        )
        run.write_table("misfits", FEATURE_ROWS.misfits(features))
        run.write_table("quarantine", csv_lines.filter_rejected(parsed))
    return columns


def feature_file_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    label: str = "answerCode",
    max_columns: int = feature_csv.MAX_COLUMNS,
) -> DataFrame:
    """Profile each feature CSV column and correlate its numeric values with the label.

    Writes the ``profile``, the inferred ``columns``, and a ``preview`` of the first and last five
    records with all columns.
    """
    lines = csv_lines.load_lines(spark, data_dir, FEATURE_LINES, files)
    parsed = materialize(feature_csv.parse_lines(lines))
    preview_rows = materialize(preview(csv_lines.filter_accepted(parsed), ["line_id"]))
    with publish(spark, output_dir) as run:
        columns = run.write_table("columns", feature_csv.infer_columns(lines, parsed))
        run.write_table(
            "preview", feature_csv.build_typed_table(preview_rows, columns, max_columns)
        )
        return run.write_table(
            "profile", profile_columns(parsed, columns, preview_rows, label)
        )


def merge_log_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new attempts and corrections into a copy of the training log.

    Writes ``log``, and ``delivered`` with the latest version of every attempt delivered so far.
    Each run applies those versions to the current log, so the log may change between runs and the
    feed may be applied incrementally, in any order and more than once.
    """
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    previous = find_latest_run(spark, output_dir, "delivered")
    if previous and previous == TRAIN_ATTEMPTS.supplier(spark, data_dir):
        # The input is this job's own output. Exclude earlier inserts so they stay 'inserted'.
        log = TRAIN_ATTEMPTS.conform(
            previous.read_table("log").filter("origin != 'inserted'")
        )
    with publish(spark, output_dir) as run:
        delivered = _write_delivered(run, data_dir, previous)
        return run.write_table("log", updates.merge_deliveries(log, delivered))


def refresh_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update question statistics from the feed and return the old and new values.

    Writes the training log's ``logged_stats``, the ``delivered`` versions applied to them, and the
    resulting ``current_stats``. Later runs build on these without double counting, and recompute
    the log's statistics only if its files have changed.
    """
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    version = TRAIN_ATTEMPTS.version(spark, data_dir)
    previous = find_latest_run(spark, output_dir, "delivered")
    is_current = previous and previous.was_made_from(version)
    logged_stats = (
        previous.read_table("logged_stats") if is_current else updates.item_stats(log)
    )
    with publish(spark, output_dir) as run:
        run.record_source(version)
        before = run.write_table("logged_stats", logged_stats)
        current_stats = updates.update_item_stats(
            before, log, _write_delivered(run, data_dir, previous)
        )
        after = run.write_table("current_stats", current_stats)
    return updates.compare_item_stats(before, after)


def _write_delivered(run: Run, data_dir: str, previous: Run | None) -> DataFrame:
    previous_deliveries = previous.read_table("delivered") if previous else None
    feed = ATTEMPT_FEED.read(run.spark, data_dir)
    return run.write_table(
        "delivered", updates.get_latest_versions(feed, previous_deliveries)
    )
