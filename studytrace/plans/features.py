"""Jobs that derive descriptive features from the log and profile feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.operators import features, sketches
from studytrace.operators.supervised_classes import fit_supervised_classes
from studytrace.sources import csv_lines, feature_csv
from studytrace.sources.outputs import publish
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import FEATURE_LINES, FEATURE_ROWS, TRAIN_ATTEMPTS


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive time, level, calendar and retry features per attempt for exploratory analysis.

    Writes ``features`` as CSV. Don't train on the level features: they include the row's own
    answer, which leaks the target.
    """
    features_df = features.feature_table(TRAIN_ATTEMPTS.read(spark, data_dir))
    with publish(spark, output_dir) as run:
        return run.write_csv("features", features_df)


def derived_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and answer rate per level of each feature derived from the log."""
    return features.rate_by_dimension(
        features.feature_table(TRAIN_ATTEMPTS.read(spark, data_dir))
    )


def loaded_feature_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    max_columns: int = feature_csv.MAX_COLUMNS,
) -> DataFrame:
    """Compute the row count and answer rate per level of each feature in raw feature CSV files.

    Writes ``rates``, and ``misfits``, which counts values excluded for not matching the schema.
    """
    lines = csv_lines.load_lines(spark, data_dir, FEATURE_LINES, files)
    parsed = materialize(feature_csv.parse_lines(lines))
    typed_df = feature_csv.build_typed_table(
        parsed, feature_csv.infer_columns(lines, parsed), max_columns
    )
    with publish(spark, output_dir) as run:
        run.write_table("misfits", FEATURE_ROWS.misfits(typed_df))
        return run.write_table(
            "rates", features.rate_by_dimension(FEATURE_ROWS.conform(typed_df))
        )


def time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every solving time above five seconds to its exact quartile."""
    binned_df = features.time_quartiles(FEATURE_ROWS.read(spark, data_dir))
    return binned_df.select("row_id", "time_sec", "quartile", "lo", "hi")


def learned_time_classes(
    spark: SparkSession,
    data_dir: str,
    max_classes: int = 8,
    min_share: float = 0.01,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Bin solving times into the classes that best predict a correct answer."""
    # This filter is pushed down to the Parquet reader, which, unlike Spark, sorts -0.0 below 0.0.
    valid_df = FEATURE_ROWS.read(spark, data_dir).filter(F.col("time_sec") >= -0.0)
    return fit_supervised_classes(
        valid_df, "time_sec", max_classes, min_share, tolerance
    )


def time_class_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the feature table's time classes."""
    return features.time_class_histogram(FEATURE_ROWS.read(spark, data_dir))


def rate_by_level_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the answer rate by ability quintile and paper level."""
    return features.rate_by_level_pair(FEATURE_ROWS.read(spark, data_dir))


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature alone separates correct from incorrect answers."""
    return features.screen_features(FEATURE_ROWS.read(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cut points for the time quartiles and ability quintiles."""
    return sketches.feature_cut_points(FEATURE_ROWS.read(spark, data_dir))
