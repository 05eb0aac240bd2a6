"""Daily streaming metrics. Late-arriving rows are aggregated under their event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.operators.logs import filter_labelled, exclude_withheld
from studytrace.operators.metrics import is_probability, predicted
from studytrace.operators.rates import rate_from_counts, count_aggregates
from studytrace.streaming.job import StreamJob, table_path
from studytrace.streaming.keyed_table import KeyedTable
from studytrace.streaming.repeats import deduplicate_stream

_MODEL_SUMS_SCHEMA = "model_name string, day date, n_scored bigint, score double, n_right bigint, n_hits bigint"


def tag_rates(log: DataFrame, folder: str) -> StreamJob:
    """Maintain the attempt count and answer rate per day and tag."""
    grouped = exclude_withheld(log, "ts", "tag").groupBy(
        F.to_date("ts").alias("day"), "tag"
    )
    rates_df = rate_from_counts(grouped.agg(*count_aggregates()))
    table = KeyedTable(
        log.sparkSession, table_path(folder), ["day", "tag"], rates_df.schema.toDDL()
    )
    writer = rates_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(log.sparkSession, folder, writer, table.read)


def model_accuracy(scores: DataFrame, log: DataFrame, folder: str) -> StreamJob:
    """Maintain daily accuracy per model, joining scores to labels in either arrival order."""
    labels_df = filter_labelled(log, "ts").select(
        "attempt_id", "correct", F.to_date("ts").alias("day")
    )
    joined_df = (
        deduplicate_stream(
            scores.filter(is_probability()), ["attempt_id", "model_name"]
        )
        .join(labels_df, "attempt_id")
        .select(
            "model_name",
            "day",
            F.lit(1).alias("n_scored"),
            "score",
            F.col("correct").alias("n_right"),
            (predicted() == F.col("correct")).cast("int").alias("n_hits"),
        )
    )
    table = KeyedTable(
        log.sparkSession, table_path(folder), ["model_name", "day"], _MODEL_SUMS_SCHEMA
    )

    def read_metrics() -> DataFrame:
        sum_cols = {
            "mean_score": "score",
            "answer_rate": "n_right",
            "accuracy": "n_hits",
        }
        return table.read().select(
            *table.keys,
            "n_scored",
            *(
                (F.col(sum_col) / F.col("n_scored")).alias(metric)
                for metric, sum_col in sum_cols.items()
            ),
        )

    return StreamJob(
        log.sparkSession,
        folder,
        joined_df.writeStream.foreachBatch(table.add),
        read_metrics,
    )
