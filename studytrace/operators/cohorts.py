"""Split students or tags into cohorts to compare their answer rate distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.operators.histograms import histogram
from studytrace.operators.quantiles import quantile_edges
from studytrace.operators.summaries import with_summary


def split_by_mean(df: DataFrame, column: str = "n_attempts") -> DataFrame:
    """Add ``cohort``: 'high' at or above the mean and 'low' below it."""
    value, mean = F.col(column), F.col("_mean")
    cohort = F.when(value >= mean, "high").when(value < mean, "low")
    return (
        with_summary(df, _mean=F.avg(column)).withColumn("cohort", cohort).drop("_mean")
    )


def split_by_quartiles(df: DataFrame, column: str = "n_attempts") -> DataFrame:
    """Add ``cohort``: 'low' below the first quartile, 'high' above the third, else 'middle'."""
    _, q1, _, q3, _ = quantile_edges(df, column, 4) or [None] * 5
    value = F.col(column)
    return df.withColumn(
        "cohort",
        F.when(value < q1, "low").when(value <= q3, "middle").when(value > q3, "high"),
    )


def compute_user_densities(cohorts: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a density histogram of answer rates for each student cohort over its own range."""
    return _compute_densities(cohorts, bins).withColumnRenamed("n", "n_users")


def compute_tag_densities(cohorts: DataFrame, bins: int = 15) -> DataFrame:
    """Compute a density histogram of answer rates for each tag cohort over its own range."""
    return _compute_densities(cohorts, bins).withColumnRenamed("n", "n_tags")


def _compute_densities(cohorts: DataFrame, bins: int) -> DataFrame:
    return histogram(cohorts, "answer_rate", bins, by=["cohort"]).drop("mean")
