"""Calibrate scores to observed correct-answer rates while preserving their order.

Uses isotonic regression with the pool adjacent violators algorithm (PAVA): adjacent scores are
merged into steps until their rates are strictly increasing. The result is independent of merge
order, so score ranges are pooled in parallel and the few remaining steps are combined by tree
reduction. Scores are never rounded, and rates are compared using integer arithmetic.
"""

import math
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import all_not_null
from studytrace.operators.ranking import with_position
from studytrace.operators.windows import Running, with_window_columns
from studytrace.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit(
    scored: DataFrame,
    by: Sequence[str] = (),
    range_scores: int = 100_000,
    fan_in: int = 256,
) -> DataFrame:
    """Fit an increasing step function per group, minimising squared error against ``label``.

    Each step covers ``n_rows`` examples with scores from ``lo`` to ``hi``. ``n_right`` counts the
    correct ones and ``calibrated`` is their rate. ``is_lowest`` flags each group's first step.
    """
    if range_scores < 1 or fan_in < 2:
        raise ValueError("range_scores must be at least 1, and fan_in at least 2.")
    count_exprs = F.count("*").alias("n_rows"), F.sum("label").alias("n_right")
    examples = scored.filter(all_not_null("label", "score"))
    counts = materialize(
        examples.groupBy(*by, F.col("score").alias("lo")).agg(*count_exprs)
    )
    max_group_size = (
        counts.groupBy(*by).count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    steps = with_position(counts, by, ["lo"]).withColumn("hi", F.col("lo"))
    width = range_scores
    while True:
        steps = steps.withColumn("range", F.floor(F.col("position") / width))
        steps = steps.groupBy(*by, "range").applyInArrow(
            _pool_adjacent_violators, steps.schema
        )
        if width >= max_group_size:
            break
        width *= fan_in
    rate = F.col("n_right") / F.col("n_rows")
    is_lowest = F.col("position") == 0
    return steps.select(
        *by,
        "lo",
        "hi",
        "n_rows",
        "n_right",
        rate.alias("calibrated"),
        is_lowest.alias("is_lowest"),
    )


def apply_calibration(
    df: DataFrame, mapping: DataFrame, by: Sequence[str] = (), key: str = "attempt_id"
) -> DataFrame:
    """Add ``calibrated`` from the last step at or below ``score``, defaulting to the lowest step.

    The value is null for groups without a mapping. ``key`` must be unique within a group. This
    as-of join sorts rows and steps together and forward-fills, so the mapping can be any size.
    """
    lower_bound = (
        F.when(F.col("is_lowest"), -math.inf).otherwise(F.col("lo")).alias("score")
    )
    steps = mapping.select(
        *by, lower_bound, "calibrated", F.lit(False).alias("_is_row")
    )
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        steps, allowMissingColumns=True
    )
    running_max = Running(F.col("calibrated"), aggregate=F.max)
    filled = with_window_columns(
        combined, by, ["score", "_is_row", key], calibrated=running_max
    )
    return filled.filter("_is_row").select(*df.columns, "calibrated")


def compute_brier_scores(calibrated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's Brier score ``before`` and ``after`` calibration."""
    columns = {"before": "score", "after": "calibrated"}
    means = (
        F.avg((F.col(score) - F.col("label")) ** 2).alias(n)
        for n, score in columns.items()
    )
    examples = calibrated.filter(all_not_null("label"))
    return examples.groupBy(*by).agg(F.count("*").alias("n_examples"), *means)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their rates are strictly increasing."""
    steps, pooled = steps.sort_by("position"), []
    counts = zip(
        steps["n_rows"].to_numpy().tolist(), steps["n_right"].to_numpy().tolist()
    )
    for end, (n_rows, n_right) in enumerate(counts):
        start = end
        while pooled and pooled[-1][1] * n_rows >= n_right * pooled[-1][0]:
            prev_n_rows, prev_n_right, start, _ = pooled.pop()
            n_rows = n_rows + prev_n_rows
            n_right = n_right + prev_n_right
        pooled.append((n_rows, n_right, start, end))
    n_rows, n_right, starts, ends = map(pa.array, zip(*pooled))
    columns = dict(zip(steps.column_names, steps.take(starts).columns))
    return pa.table(
        columns | {"n_rows": n_rows, "n_right": n_right, "hi": steps["hi"].take(ends)}
    )
