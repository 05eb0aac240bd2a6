"""Detect change points that split each student's history into phases of constant answer rate.

A segmentation's cost is the log loss of predicting each phase by its own rate, plus a penalty per
change point. The loss is concave, so optimal change points lie where correctness changes. Those
positions and the two ends of the history are the candidate points (``marks``), from which dynamic
programming selects the minimum-cost subset.

Histories with many candidates are solved in chunks. Each change in correctness costs any
segmentation at least ln 2 or one penalty, while a chunk boundary adds at most one penalty, so
sufficiently large chunks keep the total within any tolerance. A second pass then selects among the
change points found in all chunks, treating them as one short history.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import logistic, lengths_to_offsets, pooled_log_loss
from studytrace.operators.logs import TIME_ORDER, filter_labelled
from studytrace.operators.ranking import with_position
from studytrace.operators.windows import Previous, Running, Total, with_window_columns
from studytrace.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARK_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-10
_STUDENT_COLUMNS = ["user_id", "n_rows", "penalty"]


def detect_learning_phases(
    log: DataFrame, penalty: float = 1.5, tolerance: float = 0.001
) -> DataFrame:
    """Segment each student's labelled answers into learning phases.

    Returns ``n_rows`` and the chronological arrays ``first_attempt_ids``, ``phase_sizes`` and
    ``phase_rates``. Each change point costs ``penalty * log(n_rows)``. The segmentation is optimal,
    except that chunked histories may exceed the minimum cost by the relative ``tolerance``.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive.")
    points = materialize(_build_candidate_points(log)).withColumn(
        "penalty", penalty * F.log("n_rows")
    )
    chunk_size = F.ceil(
        F.greatest(F.col("penalty") / math.log(2), F.lit(1)) / tolerance
    )
    is_long = F.col("n_rows") > chunk_size
    position = F.col("position")
    point_list = F.sort_array(
        F.collect_list(F.struct("before", "right", "attempt_id"))
    ).alias("marks")

    # Adjacent chunks share their boundary point.
    chunk_ids = F.sequence(
        F.ceil(position / chunk_size) - 1, F.floor(position / chunk_size)
    )
    indexed = with_position(points.filter(is_long), ["user_id"], ["before"])
    chunks = indexed.withColumn("piece", F.explode(chunk_ids)).groupBy(
        *_STUDENT_COLUMNS, "piece"
    )
    changes = (
        _select_change_points(chunks.agg(point_list))
        .select(*_STUDENT_COLUMNS, F.inline("marks"))
        .distinct()
    )

    histories = (
        points.filter(~is_long)
        .unionByName(changes)
        .repartition("user_id")
        .groupBy(*_STUDENT_COLUMNS)
    )
    n_phases = F.size("marks") - 1
    starts = F.slice("marks", 1, n_phases)
    ends = F.slice("marks", 2, n_phases)

    def diff(field: str) -> Column:
        return F.zip_with(starts[field], ends[field], lambda start, end: end - start)

    return _select_change_points(histories.agg(point_list)).select(
        "user_id",
        "n_rows",
        starts["attempt_id"].alias("first_attempt_ids"),
        diff("before").alias("phase_sizes"),
        F.zip_with(diff("right"), diff("before"), lambda a, b: a / b).alias(
            "phase_rates"
        ),
    )


def find_optimal_change_points(
    right: np.ndarray, wrong: np.ndarray, penalty: float
) -> list[int]:
    """Return the optimal phase boundary indices, given cumulative answer counts per candidate."""
    costs = np.full(len(right), np.inf)
    previous = np.zeros(len(right), np.int64)
    costs[0], candidates = 0, np.zeros(1, np.int64)
    for start in range(1, len(right), _MARK_BATCH_SIZE):
        ends = np.arange(start, min(start + _MARK_BATCH_SIZE, len(right)))
        if start > 1:
            prune = partial(_hopeful, (right + wrong, right, costs), start - 1)
            remaining = prune(candidates[1:-1], candidates[:-2])
            candidates = np.r_[0, prune(remaining, previous[remaining]), start - 1]
        candidates = np.concatenate([candidates, ends])
        phase_costs = pooled_log_loss(
            *(count[ends] - count[candidates, None] for count in (right, wrong))
        )
        phase_costs = np.where(
            candidates[:, None] < ends, phase_costs + penalty, np.inf
        )
        # Each iteration allows one more change point in this batch; a second is rarely needed.
        totals = costs[candidates, None] + phase_costs
        while (totals.min(0) < costs[ends]).any():
            costs[ends] = totals.min(0)
            totals = costs[candidates, None] + phase_costs
        previous[ends] = candidates[totals.argmin(0)]
    boundaries = [len(right) - 1]
    while boundaries[-1]:
        boundaries.append(int(previous[boundaries[-1]]))
    return boundaries[::-1]


def _hopeful(
    totals: Sequence[np.ndarray], now: int, marks: np.ndarray, rivals: np.ndarray
) -> np.ndarray:
    """Prune ``marks`` to the candidates that could still start an optimal phase.

    A candidate is kept if, for some rate, it beats both its earlier counterpart in ``rivals`` and a
    change point at ``now``. ``totals`` holds the cumulative row count, correct count and minimum
    cost at each point. This dual test (Runge et al., "DUST", 2025) leaves few candidates even when
    the rate is constant, so the search runs in roughly linear time.
    """
    rows, *sums = totals
    rate, cost = (
        (total[now] - total[marks]) / (rows[now] - rows[marks]) for total in sums
    )
    prev_means = (
        (total[marks] - total[rivals]) / (rows[marks] - rows[rivals]) for total in sums
    )
    rate_delta = rate - next(prev_means)
    cost_delta = cost - next(prev_means)
    divisor = np.where(rate_delta == 0, _ROUNDING_TOLERANCE, rate_delta)
    multiplier = np.maximum((logistic(-cost_delta / divisor) - rate) / divisor, 0)
    dual_rate = rate + multiplier * rate_delta
    slack = cost + multiplier * cost_delta - pooled_log_loss(dual_rate, 1 - dual_rate)
    return marks[slack > _ROUNDING_TOLERANCE * (1 + multiplier) * cost]


def _build_candidate_points(log: DataFrame) -> DataFrame:
    """Return the candidate change points with their attempt IDs and cumulative counts.

    ``before`` counts the preceding answers and ``right`` counts the correct ones among them.
    """
    correct = F.col("correct")
    row_number = F.col("through")
    answers = with_window_columns(
        filter_labelled(log, "user_id").select("user_id", *TIME_ORDER, "correct"),
        ["user_id"],
        TIME_ORDER,
        previous=Previous(correct),
        through=Running(F.lit(1)),
        right=Running(correct),
        n_rows=Total(F.lit(1)),
    )
    is_change = ~correct.eqNullSafe(F.col("previous"))
    is_last = row_number == F.col("n_rows")
    offset = F.explode(
        F.array_compact(F.array(F.when(is_change, 1), F.when(is_last, 0)))
    )
    count_exprs = "through - back AS before", "right - back * correct AS right"
    points = answers.filter(is_change | is_last).withColumn("back", offset)
    return points.selectExpr("user_id", "n_rows", *count_exprs, "attempt_id")


def _select_change_points(histories: DataFrame) -> DataFrame:
    """Filter each row's ``marks`` to the boundaries of its minimum-cost segmentation."""
    return histories.mapInArrow(_select_change_points_in_batches, histories.schema)


def _select_change_points_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points, input_offsets = batch["marks"].flatten(), lengths_to_offsets(
            batch["marks"].value_lengths()
        )
        right = points.field("right").to_numpy()
        wrong = points.field("before").to_numpy() - right
        selected_indices = [
            start
            + np.array(
                find_optimal_change_points(right[start:end], wrong[start:end], penalty)
            )
            for (start, end), penalty in zip(
                pairwise(input_offsets), batch["penalty"].to_numpy()
            )
        ]
        offsets = lengths_to_offsets(list(map(len, selected_indices)))
        lists = pa.ListArray.from_arrays(
            offsets, points.take(np.concatenate(selected_indices))
        )
        yield batch.drop_columns("marks").append_column("marks", lists)
