"""Apply a change feed of new and corrected attempts to a log and its statistics.

Each delivery in the feed is a full attempt record, and the highest ``delivery_id`` identifies the
latest version. That ID is retained, so duplicate and out-of-order deliveries are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.operators.logs import exclude_withheld
from studytrace.operators.rates import COUNT_COLUMNS, count_aggregates, with_answer_rate
from studytrace.session import max_task_rows, spread
from studytrace.sources.tables import ATTEMPT_FIELDS


def get_latest_versions(
    feed: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each attempt across ``feed`` and any ``existing`` versions."""
    versions = (
        feed
        if existing is None
        else feed.unionByName(existing, allowMissingColumns=True)
    )
    latest = F.max(F.struct("delivery_id", *ATTEMPT_FIELDS)).alias("newest")
    return versions.groupBy("attempt_id").agg(latest).select("attempt_id", "newest.*")


def merge_deliveries(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_versions``. ``origin`` is 'kept', 'updated' or 'inserted'.

    If the update IDs fit in one task, they are broadcast to avoid shuffling the log. Otherwise both
    tables are repartitioned on the join key, with the partition count based on their row count.
    """
    n_updates = updates.count()
    if n_updates <= max_task_rows(log.sparkSession):
        update_ids = F.broadcast(updates.select("attempt_id"))
    else:
        n_rows = log.count() + n_updates
        log, updates = (spread(df, n_rows, "attempt_id") for df in (log, updates))
        update_ids = updates.select("attempt_id")
    unchanged = log.join(update_ids, "attempt_id", "left_anti").withColumn(
        "origin", F.lit("kept")
    )
    replaced = log.join(update_ids, "attempt_id", "left_semi")
    origins = replaced.select("attempt_id", F.lit("updated").alias("origin"))
    upserted = updates.join(origins, "attempt_id", "left").fillna(
        "inserted", ["origin"]
    )
    return unchanged.unionByName(upserted.drop("delivery_id"))


def item_stats(log: DataFrame, weight: int = 1) -> DataFrame:
    """Compute each question's answer rate and the counts needed to update it incrementally."""
    items = exclude_withheld(log, "item_id").groupBy("item_id")
    return with_answer_rate(items.agg(*count_aggregates(weight=weight)))


def update_item_stats(
    stored_stats: DataFrame, log: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally update the ``item_stats`` of ``log`` with ``get_latest_versions`` output.

    Avoids a full recompute by adding the counts of the updates and subtracting those of the rows
    they replace.
    """
    replaced = log.join(updates.select("attempt_id"), "attempt_id", "left_semi")
    totals = (
        stored_stats.unionByName(item_stats(updates))
        .unionByName(item_stats(replaced, weight=-1))
        .groupBy("item_id")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    return with_answer_rate(totals.filter(F.col("n_rows") > 0))


def compare_item_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare old and new attempt counts and answer rates for every question in either snapshot."""

    def select_metrics(stats: DataFrame, suffix: str) -> DataFrame:
        return stats.select(
            "item_id",
            F.col("n_attempts").alias(f"n_{suffix}"),
            F.col("answer_rate").alias(f"rate_{suffix}"),
        )

    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), "item_id", "full"
    )
    return joined.fillna(0, ["n_before", "n_after"])
