"""Filtering, combining and masking answer logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.values import all_not_null, sort_fields

TIME_ORDER = ("ts", "attempt_id")
LOG_ORDER = ("user_id", *TIME_ORDER)


def exclude_withheld(log: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a withheld answer or a null in any of ``required_cols``."""
    return log.filter(~answers.is_withheld() & all_not_null(*required_cols))


def filter_labelled(log: DataFrame, *required_cols: str) -> DataFrame:
    """Return rows labelled correct or incorrect that have no nulls in ``required_cols``."""
    return log.filter(answers.is_labelled() & all_not_null(*required_cols))


def filter_withheld(log: DataFrame) -> DataFrame:
    """Return rows whose answer is withheld for prediction."""
    return log.filter(answers.is_withheld())


def combine_splits(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union both logs, adding a ``split`` column. ``attempt_id`` is unique only within a split."""
    return train.select(F.lit("train").alias("split"), "*").unionByName(
        holdout.select(F.lit("holdout").alias("split"), "*")
    )


def at_last_attempt(value: Column | str) -> Column:
    """Return an aggregate expression that takes ``value`` from the group's latest attempt."""
    return F.max_by(value, F.struct(sort_fields(TIME_ORDER)))


def get_last_labelled_answers(log: DataFrame) -> DataFrame:
    """Return each student's latest labelled row, the validation target for every model."""
    value_cols = [name for name in log.columns if name != "user_id"]
    by_user = filter_labelled(log, "user_id").groupBy("user_id")
    latest = by_user.agg(at_last_attempt(F.struct(value_cols)).alias("last"))
    return latest.select("user_id", "last.*").select(log.columns)


def mask_answers(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Mark the answers of ``targets`` as withheld, keeping the originals in ``hidden_answer``."""
    hidden_answers = targets.select(
        "attempt_id", F.col("correct").alias("hidden_answer")
    )
    masked = F.when(all_not_null("hidden_answer"), answers.WITHHELD_LABEL).otherwise(
        F.col("correct")
    )
    return log.join(hidden_answers, "attempt_id", "left").withColumn("correct", masked)


def count_answers(
    log: DataFrame, keys: Sequence[str], excluded_rows: DataFrame | None = None
) -> DataFrame:
    """Count the labelled rows (``n_rows``) and correct answers (``n_correct``) per group.

    ``excluded_rows`` is a subset of the log to omit. Its counts are subtracted, because an
    anti-join would shuffle the whole log.
    """
    signed = log.select(*keys, "correct", F.lit(1).alias("sign"))
    if excluded_rows is not None:
        signed = signed.union(excluded_rows.select(*keys, "correct", F.lit(-1)))
    return (
        filter_labelled(signed)
        .groupBy(*keys)
        .agg(
            F.sum("sign").alias("n_rows"),
            F.sum(F.col("sign") * F.col("correct")).alias("n_correct"),
        )
        .filter(F.col("n_rows") > 0)
    )
