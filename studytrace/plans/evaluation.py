"""Jobs that evaluate and ensemble model scores on the holdout log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.values import all_not_null
from studytrace.models import calibration, stacking
from studytrace.operators import blending, comparisons, metrics, sketches
from studytrace.operators.logs import filter_labelled
from studytrace.sources.outputs import publish
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import HOLDOUT_ATTEMPTS, MODEL_SCORES


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by exact AUROC and report their accuracy.

    Writes the ``leaderboard`` and a ``score_audit`` that counts each model's excluded scores.
    """
    counts = materialize(
        metrics.raw_score_counts(*_read_scores_and_log(spark, data_dir))
    )
    with publish(spark, output_dir) as run:
        run.write_table("score_audit", metrics.score_audit(counts))
        return run.write_table("leaderboard", metrics.build_leaderboard(counts))


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model pair's AUROCs on shared attempts, with the error of the difference."""
    return comparisons.compare_model_pairs(_read_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with the accuracy at every threshold."""
    return metrics.roc_curve(_read_labelled_scores(spark, data_dir), ["model_name"])


def metrics_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC and accuracy per model and tag to find the skills a model predicts poorly."""
    group_keys = ["model_name", "tag"]
    metrics_df = metrics.evaluate(
        _read_labelled_scores(spark, data_dir).filter(all_not_null("tag")), group_keys
    )
    answer_rate = (F.col("n_correct") / F.col("n_scored")).alias("answer_rate")
    return metrics_df.select(*group_keys, "n_scored", answer_rate, "auroc", "accuracy")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed answer rates."""
    return metrics.calibration(_read_labelled_scores(spark, data_dir), ["model_name"])


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's scores into probabilities using a monotonic mapping.

    The mapping is fitted on labelled attempts. Writes each model's ``mapping``, all its valid
    ``scores`` with their ``calibrated`` value, and its ``brier`` score before and after.
    """
    scores, log = _read_scores_and_log(spark, data_dir)
    labels = filter_labelled(log).selectExpr("attempt_id", "correct AS label")
    keys = ["model_name"]
    valid_df = materialize(
        metrics.filter_valid_scores(scores).join(labels, "attempt_id", "left")
    )
    with publish(spark, output_dir) as run:
        mapping = run.write_table("mapping", calibration.fit(valid_df, keys))
        calibrated = run.write_table(
            "scores", calibration.apply_calibration(valid_df, mapping, keys)
        )
        run.write_table("brier", calibration.compute_brier_scores(calibrated, keys))
    is_example = all_not_null("label").alias("is_example")
    return calibrated.select(
        "model_name", "attempt_id", "score", is_example, "calibrated"
    )


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUROC to within 0.002, for inputs too large to rank on every run."""
    return sketches.estimated_auroc(
        _read_labelled_scores(spark, data_dir), ["model_name"]
    )


def blend_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensemble the models by mean, rank and vote. Writes ``blend`` as CSV."""
    with publish(spark, output_dir) as run:
        return run.write_csv(
            "blend", blending.blend(MODEL_SCORES.read(spark, data_dir))
        )


def learned_blend_weights(
    spark: SparkSession,
    data_dir: str,
    max_models: int = stacking.MAX_MODELS,
    max_passes: int = stacking.MAX_PASSES,
) -> DataFrame:
    """Fit each model's ensemble weight using logistic regression."""
    return stacking.fit_weights(
        _read_labelled_scores(spark, data_dir), max_models, max_passes
    )


def postprocess_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the models' raw scores into one final prediction per attempt.

    Deduplicates scores, rescales percentages, and ignores invalid scores and constant models.
    Writes a per-model summary as ``models``, and the ``submission`` as CSV in attempt order.
    """
    repaired = materialize(blending.repair_scores(MODEL_SCORES.read(spark, data_dir)))
    with publish(spark, output_dir) as run:
        model_summary = run.write_table("models", blending.summarize_repairs(repaired))
        return run.write_csv(
            "submission", blending.final_predictions(repaired, model_summary)
        )


def _read_scores_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return MODEL_SCORES.read(spark, data_dir), HOLDOUT_ATTEMPTS.read(spark, data_dir)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_labels(*_read_scores_and_log(spark, data_dir))
