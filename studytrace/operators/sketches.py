"""Approximate aggregates from mergeable sketches, for tables too large to count or rank exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.values import double_array, is_finite, all_not_null
from studytrace.operators.curves import with_elapsed
from studytrace.operators.features import HASTY_SECONDS, is_timed
from studytrace.operators.logs import combine_splits, exclude_withheld
from studytrace.operators.metrics import area_under_curve, score_counts
from studytrace.operators.profiling import CARDINALITIES
from studytrace.operators.summaries import complete, unpivot_finite_values

# Sketches of 2**14 entries estimate a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a standard error in rank of about 0.005%.
_QUANTILE_ENTRIES = 32_768
_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt that spreads the merge of a group's partial sketches across several tasks."""
    return F.spark_partition_id() % _MERGE_SALT_BUCKETS


def monthly_profile(log: DataFrame) -> DataFrame:
    """Profile the log per month and overall (period 'all').

    Row counts and answer rates are exact; distinct counts of ids and user-item pairs are estimated.
    """
    key_cols = {name: [column] for name, column in CARDINALITIES.items()}
    key_cols["n_pairs"] = ["user_id", "item_id"]
    hashes = {
        name: F.when(all_not_null(*key), F.xxhash64(*key))
        for name, key in key_cols.items()
    }
    sketches = [F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hashes]
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    profile = (
        exclude_withheld(log)
        .withColumns(
            {
                "month": F.trunc(F.to_date("ts"), "month"),
                "lane": _merge_salt(),
                **hashes,
            }
        )
        .groupBy("month", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(answers.right()).alias("n_correct"),
            *sketches,
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_correct") / F.sum("n_rows")).alias("answer_rate"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_cols
            ),
        )
    )
    if exclude_withheld(log).isEmpty():
        return complete(profile, ["n_rows", *key_cols], period=["all"])
    return profile


def estimate_tag_reach(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Estimate the number of distinct students per tag in each split and in their union.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect estimates.
    """

    def estimate_users(*splits: str) -> Column:
        split_sketches = F.when(F.col("split").isin(*splits), F.col("students"))
        return F.theta_sketch_estimate(F.theta_union_agg(split_sketches, _SKETCH_BITS))

    return (
        combine_splits(train, holdout)
        .filter(all_not_null("tag", "user_id"))
        .withColumn("lane", _merge_salt())
        .groupBy("tag", "split", "lane")
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("students"),
        )
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_attempts"),
            estimate_users("train").alias("train_users"),
            estimate_users("holdout").alias("holdout_users"),
            estimate_users("train", "holdout").alias("all_users"),
        )
    )


def _build_quantile_sketches(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's non-null count ``n`` and KLL ``sketch`` by two-stage aggregation."""
    sketch = F.kll_sketch_agg_double(column, _QUANTILE_ENTRIES).alias("sketch")
    merged = F.kll_merge_agg_double("sketch", _QUANTILE_ENTRIES).alias("sketch")
    return (
        df.filter(all_not_null(column))
        .withColumn("lane", _merge_salt())
        .groupBy(*by, "lane")
        .agg(F.count("*").alias("n"), sketch)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), merged)
    )


def cut_points(df: DataFrame, percentiles: Mapping[str, Sequence[int]]) -> DataFrame:
    """Estimate each feature's requested percentiles in one scan, with rank error within 0.05%."""
    probs = double_array(percent / 100 for percent in range(101))
    quantiles = F.kll_sketch_get_quantile_double("sketch", probs).alias("cuts")
    sketches = _build_quantile_sketches(
        unpivot_finite_values(df, list(percentiles), "feature"), ["feature"], "value"
    )
    requested = [
        (name, percent)
        for name, percents in percentiles.items()
        for percent in percents
    ]
    rows = F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in requested)))
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(rows.alias("feature", "percent"))
        .join(sketches.select("feature", "n", quantiles), "feature", "left")
        .withColumns(
            {"n_values": F.zeroifnull("n"), "cut_point": F.get("cuts", "percent")}
        )
        .drop("n", "cuts")
    )


def feature_cut_points(features: DataFrame) -> DataFrame:
    """Return ``cut_points`` for quartiles of valid solving times and quintiles of ability."""
    valid_df = features.select(
        F.when(is_timed(), F.col("time_sec")).alias("time_sec"),
        F.when(is_finite(F.col("user_lvl")), F.col("user_lvl")).alias("user_lvl"),
    )
    return cut_points(
        valid_df, {"time_sec": (25, 50, 75), "user_lvl": (20, 40, 60, 80)}
    )


def item_elapsed_quartiles(
    log: DataFrame, threshold: float = HASTY_SECONDS
) -> DataFrame:
    """Estimate per-question quartiles of elapsed times above ``threshold`` (rank error <= 0.1%)."""
    quartiles = F.percentile_approx("elapsed", [0.25, 0.5, 0.75], 1000)
    return (
        with_elapsed(log)
        .filter((F.col("elapsed") > threshold) & all_not_null("item_id"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q25", "q50", "q75"))
            ),
        )
    )


def estimated_auroc(
    scored: DataFrame, by: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Estimate the AUROC per group in one pass, with error at most ``1 / n_quantiles`` plus 0.001.

    The score distributions of correct and incorrect answers are each approximated by
    ``n_quantiles`` evenly spaced quantiles. This shifts either CDF by at most half the quantile
    spacing plus the sketch error, even when scores are tied or clustered.
    """
    probs = double_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    class_quantiles = _build_quantile_sketches(scored, [*by, "label"], "score").select(
        *by,
        "label",
        "n",
        F.kll_sketch_get_quantile_double("sketch", probs).alias("scores"),
    )
    group_window = Window.partitionBy(*by)
    with_totals = class_quantiles.withColumn("n_scored", F.sum("n").over(group_window))
    return (
        score_counts(
            with_totals.withColumn("score", F.explode("scores")), [*by, "n_scored"]
        )
        .withColumn(
            "wrong_so_far", F.sum("n_wrong").over(group_window.orderBy("score"))
        )
        .groupBy(*by, "n_scored")
        .agg(area_under_curve().alias("auroc"))
    )
