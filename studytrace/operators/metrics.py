"""Evaluation metrics for model predictions.

``scored`` tables have a ``score``, the predicted probability of a correct answer, and a ``label``
of 0 or 1. Rank-based metrics count the rows per distinct score and then compute running sums in
parallel, so they are exact without sorting all of a model's scores in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrace.operators.logs import filter_labelled
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize

# Scores at or above this threshold predict a correct answer.
THRESHOLD = 0.5


def is_probability() -> Column:
    """Return whether ``score`` is in [0, 1]. False for null and NaN."""
    # Unlike Spark, the Parquet reader that this filter is pushed down to sorts -0.0 below 0.0.
    return F.col("score").isNotNull() & F.col("score").between(-0.0, 1.0)


def predicted(threshold: float = THRESHOLD) -> Column:
    """Return the predicted label: 1 if ``score`` is at least ``threshold``, otherwise 0."""
    return (F.col("score") >= threshold).cast("int")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated rows whose score is a valid probability."""
    return scores.filter(is_probability()).distinct()


def with_labels(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Join the valid scores to the labelled attempts in ``log``."""
    labelled = filter_labelled(log).withColumnRenamed("correct", "label")
    return filter_valid_scores(scores).join(labelled, "attempt_id")


def score_counts(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count correct and incorrect answers per group and distinct score."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("n_right"),
        F.count_if(F.col("label") == 0).alias("n_wrong"),
        *extra_aggs,
    )


def area_under_curve() -> Column:
    """Return an aggregate expression for the AUROC over ``score_counts`` output.

    Requires ``wrong_so_far``, the running sum of ``n_wrong``. Pairs are counted as decimals,
    because the count can overflow a long and lose precision as a double.
    """
    n_positive = F.col("n_right").cast("decimal(18,0)")
    twice_u_stat = F.sum(n_positive * (2 * F.col("wrong_so_far") - F.col("n_wrong")))
    return F.try_divide(
        twice_u_stat.cast("double"), 2.0 * F.sum("n_right") * F.sum("n_wrong")
    )


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute ``n_scored``, ``n_correct``, exact ``auroc`` and ``accuracy`` per group.

    The AUROC is the fraction of positive-negative pairs in which the positive scores higher. Ties
    count as half, and the result is null unless both classes are present.
    """
    return _evaluate_counts(materialize(score_counts(scored, by)), by, threshold)


def _evaluate_counts(
    counts: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    n_positive = F.col("n_right")
    n_negative = F.col("n_wrong")
    cumulative = with_window_columns(
        counts, by, ["score"], wrong_so_far=Running(n_negative)
    )
    correct_predictions = F.sum(
        F.when(predicted(threshold) == 1, n_positive).otherwise(n_negative)
    )
    return cumulative.groupBy(*by).agg(
        F.zeroifnull(F.sum(n_positive + n_negative)).alias("n_scored"),
        F.zeroifnull(F.sum(n_positive)).alias("n_correct"),
        area_under_curve().alias("auroc"),
        (correct_predictions / F.sum(n_positive + n_negative)).alias("accuracy"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and rates using each distinct score as the ``threshold``."""
    n_positive = F.col("n_right")
    n_negative = F.col("n_wrong")
    cumulative = with_window_columns(
        materialize(score_counts(scored, by)),
        by,
        ["score"],
        right_so_far=Running(n_positive),
        wrong_so_far=Running(n_negative),
        all_right=Total(n_positive),
        all_wrong=Total(n_negative),
    )
    total_positives = F.col("all_right")
    total_negatives = F.col("all_wrong")
    true_positives = total_positives - F.col("right_so_far") + n_positive
    false_positives = total_negatives - F.col("wrong_so_far") + n_negative
    correct_predictions = true_positives + total_negatives - false_positives
    return cumulative.select(
        *by,
        F.col("score").alias("threshold"),
        true_positives.alias("n_true_pos"),
        false_positives.alias("n_false_pos"),
        F.try_divide(true_positives, total_positives).alias("tpr"),
        F.try_divide(false_positives, total_negatives).alias("fpr"),
        (correct_predictions / (total_positives + total_negatives)).alias("accuracy"),
    )


def calibration(scored: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Compute the mean score and observed correct rate in equal-width score bins."""
    bin_number = F.least(F.floor(F.col("score") * bins) + 1, F.lit(bins)).cast("int")
    return scored.groupBy(*by, bin_number.alias("bin")).agg(
        F.count("*").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("answer_rate"),
    )


def raw_score_counts(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Compute per-model ``score_counts`` on unfiltered scores, plus ``n_rows`` and ``n_distinct``."""
    labels = filter_labelled(log).select("attempt_id", F.col("correct").alias("label"))
    deduplicated = scores.groupBy("attempt_id", "model_name", "score").count()
    count_aggs = F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
    return score_counts(
        deduplicated.join(labels, "attempt_id", "left"), ["model_name"], *count_aggs
    )


def build_leaderboard(raw_counts: DataFrame) -> DataFrame:
    """Return each model's ``evaluate`` metrics and its ``place`` by AUROC. Ties share a place."""
    valid_counts = raw_counts.filter(
        is_probability() & (F.col("n_right") + F.col("n_wrong") > 0)
    )
    has_auroc = F.col("auroc").isNotNull()
    rank = F.rank().over(Window.partitionBy(has_auroc).orderBy(F.desc("auroc")))
    metrics = _evaluate_counts(valid_counts, ["model_name"], THRESHOLD)
    return metrics.withColumn("place", F.when(has_auroc, rank))


def score_audit(raw_counts: DataFrame) -> DataFrame:
    """Count the invalid, duplicate, unlabelled and used score rows per model."""
    n_rows = F.col("n_rows")
    n_distinct = F.col("n_distinct")
    n_labelled = F.col("n_right") + F.col("n_wrong")
    is_valid = is_probability().cast("int")
    return raw_counts.groupBy("model_name").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum((1 - is_valid) * n_rows).alias("n_invalid"),
        F.sum(is_valid * (n_rows - n_distinct)).alias("n_repeated"),
        F.sum(is_valid * (n_distinct - n_labelled)).alias("n_unlabelled"),
        F.sum(is_valid * n_labelled).alias("n_used"),
    )
