"""Learning curves: how the correct rate changes over each student's history."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.times import seconds_between
from studytrace.functions.values import all_not_null, zero_if_tiny
from studytrace.operators.logs import TIME_ORDER, filter_labelled, exclude_withheld
from studytrace.operators.ranking import get_first_rows, get_middle_rows, with_position
from studytrace.operators.windows import (
    Previous,
    RollingSum,
    Running,
    Total,
    with_window_columns,
)

# Default rolling window sizes, in answers per student.
ROLLING_SIZES = (70, 100, 120)


def rolling_columns(sizes: Sequence[int] = ROLLING_SIZES) -> dict[str, int]:
    """Map each rolling rate column name to its window size."""
    if min(sizes, default=1) < 1:
        raise ValueError("A rolling rate must cover at least one answer.")
    return {f"rate_{size}": size for size in sizes}


def elapsed_since(previous_ts: str) -> Column:
    """Return uncapped seconds since the previous answer, or 0 if either timestamp is missing."""
    return F.coalesce(seconds_between(F.col(previous_ts), F.col("ts")), F.lit(0.0))


def with_elapsed(log: DataFrame) -> DataFrame:
    """Return each student's non-withheld rows with the seconds ``elapsed`` between them."""
    windowed = with_window_columns(
        exclude_withheld(log, "user_id"),
        ["user_id"],
        TIME_ORDER,
        elapsed=Previous(F.col("ts")),
    )
    return windowed.withColumn("elapsed", elapsed_since("elapsed"))


def rate_by_elapsed(
    log: DataFrame, min_support: int = 100, unit_seconds: float | None = None
) -> DataFrame:
    """Compute the correct rate for each elapsed time with more than ``min_support`` rows.

    If ``unit_seconds`` is set, times are rounded down to a multiple of it before grouping.
    """
    elapsed = F.col("elapsed")
    if unit_seconds:
        elapsed = F.floor(elapsed / unit_seconds) * float(unit_seconds)
    return (
        with_elapsed(log)
        .groupBy(elapsed.alias("elapsed"))
        .agg(
            F.count("*").alias("n_attempts"), answers.answer_rate().alias("answer_rate")
        )
        .filter(F.col("n_attempts") > min_support)
    )


def learning_curves(log: DataFrame, sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """Compute each attempt's ``position``, cumulative and rolling rates, and ``elapsed`` seconds.

    Positions are 0-based and withheld rows are excluded. A null answer counts as incorrect in the
    cumulative rate and makes the rate of any rolling window that contains it null.
    """
    rolling_cols = rolling_columns(sizes)
    correct_or_null = (F.col("correct") == 1).cast("int")
    windowed = with_window_columns(
        exclude_withheld(log, "user_id"),
        ["user_id"],
        TIME_ORDER,
        n_seen=Running(F.lit(1)),
        cum_correct=Running(answers.right()),
        previous_ts=Previous(F.col("ts")),
        **{
            name: RollingSum(correct_or_null, size)
            for name, size in rolling_cols.items()
        },
    )
    return windowed.select(
        "attempt_id",
        "user_id",
        (F.col("n_seen") - 1).alias("position"),
        "cum_correct",
        (F.col("cum_correct") / F.col("n_seen")).alias("cum_rate"),
        *((F.col(name) / size).alias(name) for name, size in rolling_cols.items()),
        elapsed_since("previous_ts").alias("elapsed"),
    )


class CurveChart(NamedTuple):
    """A chart's students and their labels, collected so that an id filter can be pushed down."""

    students: pa.Table
    columns: Sequence[str]

    def pick_from(self, curves: DataFrame) -> DataFrame:
        """Select the chart's data from ``learning_curves`` output that includes its students."""
        labels = F.broadcast(curves.sparkSession.createDataFrame(self.students))
        return curves.join(labels, "user_id").select(*self.columns)


def compute_chart_curves(
    log: DataFrame, charts: Sequence[CurveChart], sizes: Sequence[int]
) -> DataFrame:
    """Compute ``learning_curves`` for the students of all charts in one pass."""
    user_ids = {
        user_id for chart in charts for user_id in chart.students["user_id"].to_pylist()
    }
    return learning_curves(log.filter(F.col("user_id").isin(sorted(user_ids))), sizes)


def single_user_chart(user_id: int, sizes: Sequence[int] = ROLLING_SIZES) -> CurveChart:
    """Define a chart of one student's cumulative and rolling rates."""
    columns = ["position", "attempt_id", "cum_rate", *rolling_columns(sizes)]
    return CurveChart(pa.table({"user_id": [user_id]}), columns)


def median_user_chart(
    users: DataFrame, measure: str, k: int = 10, population: int | None = None
) -> CurveChart:
    """Define a chart of cumulative rates for the ``k`` students around the median ``measure``."""
    selected = get_middle_rows(
        users.select("user_id", measure), [measure, "user_id"], k, population
    )
    return CurveChart(
        selected.toArrow(), ["user_id", "position", "attempt_id", measure, "cum_rate"]
    )


def top_user_chart(
    log: DataFrame, k: int = 9, sizes: Sequence[int] = ROLLING_SIZES
) -> CurveChart:
    """Define a chart of cumulative and rolling rates for the top ``k`` students by answer count."""
    by_user = exclude_withheld(log, "user_id").groupBy("user_id")
    answer_counts = by_user.agg(F.count("correct").alias("n_answers"))
    top_users = answer_counts.orderBy(F.desc("n_answers"), "user_id").limit(k).toArrow()
    ranks = pa.array(range(1, len(top_users) + 1), pa.int32())
    columns = ["user_id", "position", "user_rank", "attempt_id", "cum_rate"]
    columns += rolling_columns(sizes)
    return CurveChart(top_users.append_column("user_rank", ranks), columns)


def build_chart_table(
    log: DataFrame, chart: CurveChart, sizes: Sequence[int] = ()
) -> DataFrame:
    """Build the table for one chart, using the given rolling window ``sizes``."""
    return chart.pick_from(compute_chart_curves(log, [chart], sizes))


def rolling_forecasts(log: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the rolling ``rate`` and its one-row lag, ``forecast``, per attempt and window size.

    Only labelled rows have forecasts.
    """
    correct_or_null = (F.col("correct") == 1).cast("int")
    spans = {
        span for size in rolling_columns(sizes).values() for span in (size, size + 1)
    }
    windowed = with_window_columns(
        exclude_withheld(log, "user_id"),
        ["user_id"],
        TIME_ORDER,
        n_seen=Running(F.lit(1)),
        **{f"sum_{span}": RollingSum(correct_or_null, span) for span in spans},
    )
    columns = {"position": F.col("n_seen") - 1}
    for size in sizes:
        columns[f"rate_{size}"] = F.col(f"sum_{size}") / size
        columns[f"forecast_{size}"] = (
            F.col(f"sum_{size + 1}") - answers.label()
        ) / size
    return windowed.withColumns(columns).select(
        "user_id", "attempt_id", "correct", *columns
    )


def compare_rolling_sizes(forecasts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Evaluate ``rolling_forecasts`` per window size, on rows with a forecast for every size."""
    has_all_forecasts = all_not_null(*(f"forecast_{size}" for size in sizes))
    agg_exprs = [F.count_if(has_all_forecasts).alias("n_compared")]
    summaries = []
    for size in dict.fromkeys(sizes):
        forecast = F.when(has_all_forecasts, F.col(f"forecast_{size}"))
        correct = F.col("correct")
        agg_exprs += [
            F.count(f"rate_{size}").alias(f"n_{size}"),
            F.sum((forecast - correct) ** 2).alias(f"error_{size}"),
            F.count_if((forecast >= 0.5) == (correct == 1)).alias(f"hits_{size}"),
        ]
        summary = {
            "window_size": F.lit(size),
            "n_rates": F.zeroifnull(F.sum(f"n_{size}")),
            "n_users": F.count_if(F.col(f"n_{size}") > 0),
            "n_compared": F.zeroifnull(F.sum("n_compared")),
            "mean_squared_error": F.try_divide(
                F.sum(f"error_{size}"), F.sum("n_compared")
            ),
            "accuracy": F.try_divide(F.sum(f"hits_{size}"), F.sum("n_compared")),
        }
        summaries.append(
            F.struct(*(value.alias(name) for name, value in summary.items()))
        )
    user_stats = forecasts.groupBy("user_id").agg(*agg_exprs)
    return user_stats.agg(F.array(*summaries).alias("sizes")).select(F.inline("sizes"))


def mean_learning_curve(log: DataFrame) -> DataFrame:
    """Compute the correct rate and mean cumulative rate across students at each position."""
    windowed = with_window_columns(
        exclude_withheld(log, "user_id"),
        ["user_id"],
        TIME_ORDER,
        n_seen=Running(F.lit(1)),
        cum_correct=Running(answers.right()),
    )
    return windowed.groupBy((F.col("n_seen") - 1).alias("position")).agg(
        F.count("*").alias("n_users"),
        answers.answer_rate().alias("answer_rate"),
        F.avg(F.col("cum_correct") / F.col("n_seen")).alias("mean_cum_rate"),
    )


def learning_slopes(log: DataFrame) -> DataFrame:
    """Compute each student's first- and second-half rates and least-squares slope per answer."""
    windowed = with_window_columns(
        filter_labelled(log, "user_id"),
        ["user_id"],
        TIME_ORDER,
        n_seen=Running(F.lit(1)),
        n_rows=Total(F.lit(1)),
    )
    centred_pos = F.col("n_seen") - (F.col("n_rows") + 1) / 2
    correct = F.col("correct")
    slope = F.try_divide(F.sum(centred_pos * correct), F.sum(centred_pos * centred_pos))
    return windowed.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.when(centred_pos < 0, correct)).alias("early_rate"),
        F.avg(F.when(centred_pos > 0, correct)).alias("late_rate"),
        zero_if_tiny(slope, 1e-14).alias("slope"),
    )


def tag_practice_curve(log: DataFrame) -> DataFrame:
    """Compute the correct rate per tag and ``encounter``, a student's nth attempt at that tag."""
    encounters = with_position(
        filter_labelled(log, "user_id", "tag"),
        ["user_id", "tag"],
        TIME_ORDER,
        "encounter",
        first=1,
    )
    return encounters.groupBy("tag", "encounter").agg(
        F.count("*").alias("n_users"), F.avg("correct").alias("answer_rate")
    )


def retry_gain(log: DataFrame) -> DataFrame:
    """Compare first and second attempts per question, for the students who retried it."""
    keys = ["user_id", "item_id"]
    first = F.col("first_try")
    second = F.col("second_try")
    retries = (
        get_first_rows(filter_labelled(log, *keys), keys, TIME_ORDER, 2)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("correct"))).alias("first_try"),
            F.max(F.when(F.col("rank") == 2, F.col("correct"))).alias("second_try"),
        )
        .filter(second.isNotNull())
    )
    return retries.groupBy("item_id").agg(
        F.count("*").alias("n_users"),
        F.avg(first).alias("first_rate"),
        F.avg(second).alias("second_rate"),
        F.count_if(second > first).alias("n_gained"),
        F.count_if(second < first).alias("n_lost"),
    )
