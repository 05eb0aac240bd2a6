"""Compare model AUROCs pairwise using DeLong's method (1988).

AUROC is the mean placement value of the positive examples among the negative ones. Models scored on
the same attempts have correlated errors, so the standard error of their AUROC difference is
estimated from the paired differences in placement values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.operators.metrics import THRESHOLD
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize

_MODEL_PAIR_KEYS = ["model_a", "model_b"]


def compare_model_pairs(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute each model pair's AUROCs on shared attempts and the ``std_error`` of the difference.

    Cost scales with attempts times model pairs, since placement values depend on which attempts a
    pair shares. The AUROCs require at least one example per class, and the standard error two.
    """
    scores = scored.select("attempt_id", "label", "model_name", "score")
    a, b = (
        scores.toDF("attempt_id", "label", f"model_{side}", f"score_{side}")
        for side in "ab"
    )
    paired = a.join(b, ["attempt_id", "label"]).filter(
        F.col("model_a") < F.col("model_b")
    )
    placements = _with_doubled_placements(_with_doubled_placements(paired, "a"), "b")

    def when_label(label: int, value: Column) -> Column:
        return F.when(F.col("label") == label, value)

    n_neg, n_pos = (
        F.count_if(F.col("label") == label).cast("double") for label in (0, 1)
    )
    placement_diff = F.col("half_wins_a") - F.col("half_wins_b")
    variance = F.try_divide(
        F.var_samp(when_label(1, placement_diff)), n_pos * (2 * n_neg) ** 2
    )
    variance += F.try_divide(
        F.var_samp(when_label(0, placement_diff)), n_neg * (2 * n_pos) ** 2
    )
    means = {
        side: F.avg(when_label(1, F.col(f"half_wins_{side}"))) / 2 for side in "ab"
    }
    models_disagree = (F.col("score_a") >= threshold) != (F.col("score_b") >= threshold)
    return placements.groupBy(_MODEL_PAIR_KEYS).agg(
        F.count("*").alias("n_shared"),
        F.count_if(models_disagree).alias("n_disagree"),
        *(
            F.try_divide(mean, n_neg).alias(f"auroc_{side}")
            for side, mean in means.items()
        ),
        F.sqrt(variance).alias("std_error"),
    )


def _with_doubled_placements(paired: DataFrame, side: str) -> DataFrame:
    """Add doubled placements: 2 per lower-scored attempt of the opposite class, plus 1 per tie."""
    score = f"score_{side}"
    positive = F.col("label")
    negative = 1 - F.col("label")
    counts = {}
    for class_name, indicator in {"right": positive, "wrong": negative}.items():
        counts[f"{class_name}_so_far"] = Running(indicator)
        counts[f"{class_name}_tied_so_far"] = Running(indicator, within=(score,))
        counts[f"{class_name}_tied"] = Total(indicator, within=(score,))
    ranked = with_window_columns(
        materialize(paired), _MODEL_PAIR_KEYS, [score, "attempt_id"], **counts
    )

    def doubled_placement(class_name: str) -> Column:
        n_lower = F.col(f"{class_name}_so_far") - F.col(f"{class_name}_tied_so_far")
        return 2 * n_lower + F.col(f"{class_name}_tied")

    placement = positive * doubled_placement("wrong") + negative * doubled_placement(
        "right"
    )
    return ranked.select(*paired.columns, placement.alias(f"half_wins_{side}"))
