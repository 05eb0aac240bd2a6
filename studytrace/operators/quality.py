"""Data quality audits that count rule violations without modifying the logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers, ids
from studytrace.functions.regression import varies
from studytrace.functions.values import all_not_null
from studytrace.operators.logs import at_last_attempt, combine_splits
from studytrace.operators.summaries import complete
from studytrace.operators.windows import Running, with_window_columns
from studytrace.sources.tables import ATTEMPT_FIELDS


def audit_quality(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count violations per ``split`` and ``rule``. A row may violate several rules."""
    log = combine_splits(train, holdout)
    results = [
        _count_field_violations(log),
        _count_tag_conflicts(log),
        _count_duplicate_submissions(log),
        _count_late_rows(log),
    ]
    rules = [name for result in results for name in result.columns if name != "split"]
    counts = (result.unpivot("split", None, "rule", "n_rows") for result in results)
    return complete(
        reduce(DataFrame.unionByName, counts),
        ["n_rows"],
        split=["train", "holdout"],
        rule=rules,
    )


def _count_field_violations(log: DataFrame) -> DataFrame:
    rules: dict[str, Column] = {
        **{f"null_{name}": F.isnull(name) for name in ATTEMPT_FIELDS},
        "bad_correct": ~F.col("correct").isin(answers.WITHHELD_LABEL, 0, 1),
        "bad_item_id": ~ids.is_well_formed(F.col("item_id")),
        "bad_test_id": ~ids.is_well_formed(F.col("test_id")),
    }
    return log.groupBy("split").agg(
        *(F.count_if(rule).alias(name) for name, rule in rules.items())
    )


def _count_tag_conflicts(log: DataFrame) -> DataFrame:
    """Count rows whose question has more than one distinct tag."""
    items = (
        log.filter(all_not_null("item_id"))
        .groupBy("split", "item_id")
        .agg(F.when(varies("tag"), F.count("*")).alias("n_rows"))
    )
    return items.groupBy("split").agg(F.sum("n_rows").alias("tag_conflict"))


def _count_duplicate_submissions(log: DataFrame) -> DataFrame:
    """Count rows that duplicate an earlier row, ignoring ``attempt_id``."""
    submission_counts = log.groupBy("split", *ATTEMPT_FIELDS).count()
    return submission_counts.groupBy("split").agg(
        F.sum(F.col("count") - 1).alias("repeated")
    )


def _count_late_rows(log: DataFrame) -> DataFrame:
    """Count late-arriving rows: those logged after a newer answer from the same student."""
    windowed = with_window_columns(
        log.filter(all_not_null("user_id", "ts")),
        ["split", "user_id"],
        ["attempt_id"],
        latest_ts=Running(F.col("ts"), aggregate=F.max),
    )
    return windowed.groupBy("split").agg(
        F.count_if(F.col("ts") < F.col("latest_ts")).alias("late")
    )


def audit_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Check that only each holdout student's last answer is withheld, and flag train overlap."""
    holdout_users = (
        holdout.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(answers.is_labelled()).alias("n_labelled"),
            F.count_if(answers.is_withheld()).alias("n_withheld"),
            at_last_attempt(answers.is_withheld()).alias("last_withheld"),
        )
        .withColumn("is_valid", F.col("last_withheld") & (F.col("n_withheld") == 1))
    )
    train_users = train.select("user_id").distinct().withColumn("in_train", F.lit(True))
    return holdout_users.join(train_users, "user_id", "left").fillna(
        False, ["in_train"]
    )
