"""Blend scores from multiple models into one prediction per attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import logit, all_not_null, sigmoid
from studytrace.operators.metrics import is_probability, predicted, filter_valid_scores
from studytrace.operators.ranking import with_position
from studytrace.operators.summaries import with_summary
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize

# Clip scores by this margin so that a single 0 or 1 cannot dominate the ensemble.
_MIN_UNCERTAINTY = 0.001
_RESCALING_TOLERANCE = 1e-12
_STATUSES = ("valid", "percent", "invalid")


def blend(scores: DataFrame) -> DataFrame:
    """Compute the mean score, mean percentile rank and positive vote count for each attempt.

    Percentile ranks are computed within each model, with ties assigned their midrank. This makes
    models with different score scales comparable.
    """
    one = F.lit(1)
    ranked = with_window_columns(
        materialize(filter_valid_scores(scores)),
        ["model_name"],
        ["score", "attempt_id"],
        place=Running(one),
        n_scores=Total(one),
        place_in_tie=Running(one, within=("score",)),
        n_tied=Total(one, within=("score",)),
    )
    n_lower = F.col("place") - F.col("place_in_tie")
    return ranked.groupBy("attempt_id").agg(
        F.count("*").alias("n_models"),
        F.avg("score").alias("mean_score"),
        F.avg((n_lower + F.col("n_tied") / 2) / F.col("n_scores")).alias("mean_rank"),
        F.sum(predicted()).alias("n_votes"),
    )


def repair_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores and add ``status``: 'valid', 'percent' (rescaled) or 'invalid' (null)."""
    score = F.col("score")
    is_percent = (score > 1) & (score <= 100)
    repaired = F.when(is_probability(), score).when(is_percent, score / 100)
    status = (
        F.when(is_probability(), "valid")
        .when(is_percent, "percent")
        .otherwise("invalid")
    )
    return scores.distinct().withColumns({"score": repaired, "status": status})


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Count ``repair_scores`` statuses per model and flag models with non-constant scores."""
    counts = (
        F.count_if(F.col("status") == name).alias(f"n_{name}") for name in _STATUSES
    )
    score_range = F.zeroifnull(F.max("score") - F.min("score"))
    is_informative = (score_range > _RESCALING_TOLERANCE).alias("is_informative")
    return repaired.groupBy("model_name").agg(*counts, is_informative)


def final_predictions(repaired: DataFrame, models: DataFrame) -> DataFrame:
    """Return one prediction per input attempt, with a zero-based sequential ``id``.

    Non-null scores from informative models are averaged in log odds. Attempts without such a score
    are imputed with the mean of all other predictions and flagged with ``is_fallback``.
    """
    log_odds = F.when(
        F.col("is_informative") & all_not_null("score"),
        logit(F.col("score"), _MIN_UNCERTAINTY),
    )
    blended = materialize(
        repaired.join(models.select("model_name", "is_informative"), "model_name")
        .groupBy("attempt_id")
        .agg(
            F.count(log_odds).alias("n_models"), sigmoid(F.avg(log_odds)).alias("score")
        )
    )
    imputed = with_summary(blended, mean_score=F.avg("score")).withColumn(
        "score", F.coalesce("score", "mean_score", F.lit(0.5))
    )
    return with_position(imputed, [], ["attempt_id"], "id").select(
        "id",
        "attempt_id",
        "score",
        predicted().alias("predicted"),
        "n_models",
        (F.col("n_models") == 0).alias("is_fallback"),
    )
