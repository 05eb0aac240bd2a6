"""Data profiling for answer logs: row counts, cardinalities and id formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers, ids
from studytrace.functions.values import all_not_null
from studytrace.operators.logs import combine_splits, exclude_withheld
from studytrace.operators.summaries import complete, distinct_per_column

CARDINALITIES = {
    "n_users": "user_id",
    "n_items": "item_id",
    "n_tests": "test_id",
    "n_tags": "tag",
}


def _cardinality_aggregates() -> list[Column]:
    return [
        F.count_distinct(column).alias(name) for name, column in CARDINALITIES.items()
    ]


def profile_log(log: DataFrame, ids_from: DataFrame | None = None) -> DataFrame:
    """Return a one-row profile: row count, cardinalities, percent correct and id consistency.

    ``ids_from`` is an optional smaller table with the same distinct ids, used for cardinalities.
    """
    attempts = exclude_withheld(log)
    n_rows = F.count("*").alias("n_rows")
    metrics = (
        (100 * answers.answer_rate()).alias("percent_correct"),
        F.count_if(ids.ids_agree()).alias("n_consistent"),
    )
    if ids_from is None:
        return attempts.agg(n_rows, *_cardinality_aggregates(), *metrics)
    distinct_counts = ids_from.agg(F.struct(*_cardinality_aggregates())).scalar()
    totals = attempts.agg(n_rows, *metrics).withColumn("distinct", distinct_counts)
    return totals.select("n_rows", "distinct.*", "percent_correct", "n_consistent")


def profile_splits(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count rows and distinct ids per split, and for both combined as split 'all'."""
    counts = {
        "n_rows": F.count("*"),
        "n_labelled": F.count_if(answers.is_labelled()),
        "n_withheld": F.count_if(answers.is_withheld()),
    }
    log = combine_splits(train, holdout)
    n_correct = F.count_if(answers.is_correct_answer())
    profile = (
        distinct_per_column(
            log, "split", [*CARDINALITIES.values()], n_correct=n_correct, **counts
        )
        .withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *_cardinality_aggregates(),
            F.try_divide(F.sum("n_correct"), F.sum("n_labelled")).alias(
                "labelled_rate"
            ),
        )
    )
    return complete(
        profile, [*counts, *CARDINALITIES], split=["train", "holdout", "all"]
    )


def id_segments(log: DataFrame) -> DataFrame:
    """Count rows per question id prefix and per paper id filler segment."""
    segments = log.select(
        ids.item_prefix().alias("item_prefix"), ids.paper_filler().alias("test_filler")
    )
    return (
        segments.unpivot([], segments.columns, "kind", "segment")
        .filter(all_not_null("segment"))
        .groupBy("kind", "segment")
        .agg(F.count("*").alias("n_rows"))
    )


def find_id_mismatches(log: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``test_id`` pairs whose embedded paper ids don't match."""
    mismatches = (
        log.filter(all_not_null("item_id", "test_id") & ~ids.ids_agree())
        .groupBy("item_id", "test_id")
        .agg(
            F.count("*").alias("n_rows"), F.min("attempt_id").alias("first_attempt_id")
        )
    )
    return mismatches.select(
        "item_id",
        "test_id",
        ids.paper_in_item_id().alias("item_part"),
        ids.paper_in_test_id().alias("test_part"),
        "n_rows",
        "first_attempt_id",
    )
