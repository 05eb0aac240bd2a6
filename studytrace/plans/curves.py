"""Jobs that compute learning curves and other trends over students' attempt histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.operators import curves, sketches
from studytrace.operators.change_points import detect_learning_phases
from studytrace.operators.curves import ROLLING_SIZES
from studytrace.operators.rates import entity_stats
from studytrace.operators.sequential_patterns import mine_frequent_sequences
from studytrace.sources.outputs import publish
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import TRAIN_ATTEMPTS

# Default student for single-user curves.
EXAMPLE_USER = 500


def learning_curves(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Compute each student's cumulative and rolling rates and time between answers, per attempt."""
    return curves.learning_curves(TRAIN_ATTEMPTS.read(spark, data_dir), sizes)


def single_user_curves(
    spark: SparkSession,
    data_dir: str,
    user_id: int = EXAMPLE_USER,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Compute cumulative and rolling rates for one student."""
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    return curves.build_chart_table(
        log, curves.single_user_chart(user_id, sizes), sizes
    )


def top_user_curves(
    spark: SparkSession, data_dir: str, k: int = 9, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Compute cumulative and rolling rates for the most active students."""
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    return curves.build_chart_table(log, curves.top_user_chart(log, k, sizes), sizes)


def median_count_curves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute cumulative rates for students near the median attempt count."""
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    user_stats = materialize(entity_stats(log, "user_id"))
    return curves.build_chart_table(
        log, curves.median_user_chart(user_stats, "n_attempts", k)
    )


def median_rate_curves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute cumulative rates for students near the median answer rate."""
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    user_stats = materialize(entity_stats(log, "user_id"))
    return curves.build_chart_table(
        log, curves.median_user_chart(user_stats, "answer_rate", k)
    )


def rolling_window_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = (30, *ROLLING_SIZES),
) -> DataFrame:
    """Compare how well each rolling window size predicts a student's next answer.

    Writes every student's rolling ``curves`` for each size, and their ``comparison``.
    """
    forecasts = curves.rolling_forecasts(TRAIN_ATTEMPTS.read(spark, data_dir), sizes)
    with publish(spark, output_dir) as run:
        curves_df = run.write_table("curves", forecasts)
        return run.write_table(
            "comparison", curves.compare_rolling_sizes(curves_df, sizes)
        )


def mean_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the learning curve over all students to show whether skill improves with practice."""
    return curves.mean_learning_curve(TRAIN_ATTEMPTS.read(spark, data_dir))


def user_learning_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's learning slope to show whether their answers improve over time."""
    return curves.learning_slopes(TRAIN_ATTEMPTS.read(spark, data_dir))


def tag_practice_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate on a student's first, second and later attempts at each skill."""
    return curves.tag_practice_curve(TRAIN_ATTEMPTS.read(spark, data_dir))


def retry_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and second attempts per question to measure improvement on a retry."""
    return curves.retry_gain(TRAIN_ATTEMPTS.read(spark, data_dir))


def rate_by_elapsed(
    spark: SparkSession, data_dir: str, min_support: int = 100
) -> DataFrame:
    """Compute answer rate by time since the student's last answer, subject to ``min_support``."""
    return curves.rate_by_elapsed(TRAIN_ATTEMPTS.read(spark, data_dir), min_support)


def approx_item_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the time spent on each question."""
    return sketches.item_elapsed_quartiles(TRAIN_ATTEMPTS.read(spark, data_dir))


def learning_change_points(
    spark: SparkSession, data_dir: str, penalty: float = 1.5, tolerance: float = 0.001
) -> DataFrame:
    """Detect change points that split each student's history into phases of steady answer rate.

    A higher ``penalty`` requires stronger evidence for each change point.
    """
    return detect_learning_phases(
        TRAIN_ATTEMPTS.read(spark, data_dir), penalty, tolerance
    )


def frequent_mistake_sequences(
    spark: SparkSession, data_dir: str, min_share: float = 0.02, min_users: int = 20
) -> DataFrame:
    """Mine frequent sequences of skills that students answer incorrectly, allowing gaps.

    ``confidence`` is the fraction of students matching a pattern's prefix who also fail its last
    step.
    """
    mistakes = TRAIN_ATTEMPTS.read(spark, data_dir).filter(F.col("correct") == 0)
    return mine_frequent_sequences(mistakes, min_share, min_users).select(
        F.array_join(F.col("tags").cast("array<string>"), ",").alias("pattern"),
        F.size("tags").alias("n_steps"),
        "n_users",
        "confidence",
    )
