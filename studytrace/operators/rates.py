"""Attempt counts and answer rates per student, question, paper and tag, excluding withheld rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers, ids
from studytrace.functions.regression import correlation
from studytrace.functions.values import zero_if_tiny
from studytrace.operators.histograms import histogram
from studytrace.operators.logs import filter_labelled, exclude_withheld
from studytrace.operators.summaries import complete, describe, distinct_per_column
from studytrace.operators.windows import Total, with_window_columns

ENTITY_KEYS = {"user": "user_id", "item": "item_id", "paper": "test_id", "tag": "tag"}
# The number of bins in the answer-rate histogram of each entity type.
RATE_HISTOGRAM_BINS = {"user": 30, "item": 20, "paper": 20}
COUNT_COLUMNS = ("n_rows", "n_attempts", "n_correct")


def count_aggregates(attempt_col: str = "user_id", weight: int = 1) -> list[Column]:
    """Return aggregates counting rows, non-null ``attempt_col`` values and correct answers.

    The counts are additive across batches. A ``weight`` of -1 retracts previously counted rows.
    """
    conditions = (
        F.lit(True),
        F.col(attempt_col).isNotNull(),
        answers.is_correct_answer(),
    )
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions, strict=True)
    ]


def with_answer_rate(counts: DataFrame) -> DataFrame:
    """Add ``answer_rate`` to a DataFrame aggregated with ``count_aggregates``."""
    return counts.withColumn("answer_rate", F.try_divide("n_correct", "n_rows"))


def rate_from_counts(counts: DataFrame) -> DataFrame:
    """Replace the ``n_rows`` column from ``count_aggregates`` with ``answer_rate``."""
    return with_answer_rate(counts).drop("n_rows")


def entity_stats(log: DataFrame, key: str) -> DataFrame:
    """Compute ``n_attempts``, ``n_correct`` and ``answer_rate`` per non-null value of ``key``.

    For students, attempts are rows with a non-null ``item_id``; for other entities, rows with a
    non-null ``user_id``. The answer rate is computed over all rows.
    """
    attempt_col = "item_id" if key == "user_id" else "user_id"
    return rate_from_counts(
        exclude_withheld(log, key).groupBy(key).agg(*count_aggregates(attempt_col))
    )


def stacked_entity_stats(
    log: DataFrame, entities: Sequence[str] = tuple(ENTITY_KEYS)
) -> DataFrame:
    """Compute ``entity_stats`` for several entity types in one scan; other types' keys are null."""
    keys = [ENTITY_KEYS[entity] for entity in entities]
    counts = (
        exclude_withheld(log)
        .groupingSets([[key] for key in keys], *keys)
        .agg(*count_aggregates(), F.count("item_id").alias("_n_items"))
    )
    entity_type = F.coalesce(
        *(F.when(F.isnotnull(ENTITY_KEYS[entity]), entity) for entity in entities)
    )
    attempts = F.when(entity_type == "user", F.col("_n_items")).otherwise(
        F.col("n_attempts")
    )
    stats = counts.withColumns({"entity": entity_type, "n_attempts": attempts}).drop(
        "_n_items"
    )
    return rate_from_counts(stats.filter(F.col("entity").isNotNull()))


def stats_of(stacked: DataFrame, entity: str) -> DataFrame:
    """Select one entity type's ``entity_stats`` from the output of ``stacked_entity_stats``."""
    columns = ENTITY_KEYS[entity], "n_attempts", "n_correct", "answer_rate"
    return stacked.filter(F.col("entity") == entity).select(*columns)


def describe_entities(stacked: DataFrame) -> DataFrame:
    """Summarize attempts and answer rates per entity type, weighting each entity equally."""
    measures = {"n_attempts": "attempts", "answer_rate": "rate"}
    summary = describe(
        stacked.withColumnsRenamed(measures), list(measures.values()), ["entity"]
    )
    completed = complete(summary, ["n"], entity=ENTITY_KEYS, measure=measures.values())
    return completed.withColumnRenamed("n", "n_groups")


def rate_histograms(stacked: DataFrame) -> DataFrame:
    """Compute answer-rate histograms and mean rates for students, questions and papers."""
    entity = F.col("entity")
    bins = F.coalesce(
        *(F.when(entity == name, k) for name, k in RATE_HISTOGRAM_BINS.items())
    )
    filtered = stacked.filter(entity.isin(*RATE_HISTOGRAM_BINS))
    bin_counts = histogram(filtered, "answer_rate", bins, by=["entity"]).drop("density")
    return bin_counts.withColumnsRenamed({"n": "n_groups", "mean": "mean_rate"})


def content_rollup(log: DataFrame) -> DataFrame:
    """Aggregate usage and answer rate per paper, per paper group and overall."""
    levels = {
        "paper": F.col("test_id"),
        "group": ids.paper_group(),
        "all": F.lit("all"),
    }
    counts = {
        "n_rows": F.count("*"),
        "n_correct": F.count_if(answers.is_correct_answer()),
    }
    distinct_cols = ["user_id", "item_id"]
    return (
        distinct_per_column(
            exclude_withheld(log, "test_id"), "test_id", distinct_cols, **counts
        )
        .withColumns(levels)
        .unpivot([*distinct_cols, *counts], list(levels), "level", "name")
        .groupBy("level", "name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            (F.sum("n_correct") / F.sum("n_rows")).alias("answer_rate"),
        )
    )


def item_discrimination(log: DataFrame) -> DataFrame:
    """Correlate each question's correctness with the students' answer rates on other questions.

    An item-rest correlation near or below zero means the question does not discriminate between
    strong and weak students.
    """
    attempts = with_window_columns(
        filter_labelled(log, "user_id", "item_id"),
        ["user_id"],
        ["item_id", "attempt_id"],
        n_all=Total(F.lit(1)),
        right_all=Total(F.col("correct")),
        n_here=Total(F.lit(1), within=("item_id",)),
        right_here=Total(F.col("correct"), within=("item_id",)),
    )
    n_rest = F.col("n_all") - F.col("n_here")
    return (
        attempts.filter(n_rest > 0)
        .withColumn("rest_rate", (F.col("right_all") - F.col("right_here")) / n_rest)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("correct").alias("answer_rate"),
            F.avg("rest_rate").alias("mean_rest_rate"),
            zero_if_tiny(correlation("correct", "rest_rate"), 1e-9).alias(
                "discrimination"
            ),
        )
    )
