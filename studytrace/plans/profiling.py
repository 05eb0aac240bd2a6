"""Profiling and data quality jobs for the logs."""

from pyspark.sql import DataFrame, SparkSession

from studytrace.operators import profiling, quality, sketches
from studytrace.operators.logs import LOG_ORDER
from studytrace.operators.ranking import preview, with_position
from studytrace.sources.tables import TRAIN_ATTEMPTS, read_logs


def ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full training log in student and time order, numbered by ``row_index``."""
    return with_position(
        TRAIN_ATTEMPTS.read(spark, data_dir), [], LOG_ORDER, "row_index"
    )


def log_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of the training log in student and time order."""
    return preview(TRAIN_ATTEMPTS.read(spark, data_dir), LOG_ORDER, n)


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training log: row count, distinct ids, percent correct and id consistency."""
    return profiling.profile_log(TRAIN_ATTEMPTS.read(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, students, questions, papers and tags per split and overall."""
    return profiling.profile_splits(*read_logs(spark, data_dir))


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training log per month and overall, using approximate distinct counts."""
    return sketches.monthly_profile(TRAIN_ATTEMPTS.read(spark, data_dir))


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students for each skill tag, per split and overall."""
    return sketches.estimate_tag_reach(*read_logs(spark, data_dir))


def id_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise question id prefixes and paper id padding to verify the id format."""
    return profiling.id_segments(TRAIN_ATTEMPTS.read(spark, data_dir))


def id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions logged under a paper other than the one encoded in their id."""
    return profiling.find_id_mismatches(TRAIN_ATTEMPTS.read(spark, data_dir))


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both logs for missing values, bad ids, tag conflicts, double submits and late rows."""
    return quality.audit_quality(*read_logs(spark, data_dir))


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each holdout student has only their last answer withheld and appears in training."""
    return quality.audit_holdout(*read_logs(spark, data_dir))
