"""Supervised binning of a numeric column into the classes that best predict a correct answer.

Each cut is a point on the curve of cumulative correct and incorrect counts, and a class's log loss
depends only on its two endpoints. Dynamic programming finds the optimal cuts, but there may be as
many candidates as rows, so Spark aggregates them into ranges, each with a bounding hexagon. The
loss is concave, so the best segmentation over the hexagons' vertices gives a lower bound on the
loss of any actual segmentation.

The search uses branch and bound: ranges whose bound can't beat the best segmentation so far are
pruned, and the most promising are split into finer ranges until none remain. Only the range
summaries are collected to the driver.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import lengths_to_offsets, pooled_log_loss
from studytrace.functions.values import is_finite, row_count_for_share
from studytrace.operators.logs import count_answers
from studytrace.operators.windows import Running, with_window_columns
from studytrace.sources.scratch import materialize, workspace

logger = logging.getLogger(__name__)

# Per iteration: the approximate number of new ranges, and the minimum to refine if available.
_NEW_RANGES = 512
_REFINED_RANGES = 64

# Cumulative (correct, incorrect) answer counts at a cut point.
Cut = tuple[int, int]


def fit_supervised_classes(
    df: DataFrame,
    column: str,
    max_classes: int = 8,
    min_share: float = 0.01,
    tolerance: float = 0.0005,
    max_ranges: int = 50_000,
) -> DataFrame:
    """Bin ``column`` into the classes that minimize log loss.

    Returns one row per zero-based ``class_no``, with its value range (``lo`` to ``hi``), ``n_rows``
    and ``answer_rate``. The classes cover the labelled rows with a finite value. Each holds at
    least ``min_share`` of those rows, and equal values are never split across classes.

    The log loss reduction over a single class is within a relative ``tolerance`` of the optimum.
    Raises ``RuntimeError`` if so many segmentations are nearly tied that proving this takes more
    than ``max_ranges`` range summaries; increase ``tolerance`` in that case.
    """
    if max_classes < 1 or not 0 <= min_share <= 1:
        raise ValueError("max_classes must be at least 1, and min_share from 0 to 1.")
    values = df.select(F.col(column).cast("double").alias("value"), "correct")
    running_sums = {
        "through": Running(F.col("n_rows")),
        "right": Running(F.col("n_correct")),
    }
    with workspace(df.sparkSession) as store:
        counts = store(
            count_answers(values.filter(is_finite(F.col("value"))), ["value"])
        )
        cumulative_df = store(
            with_window_columns(counts, [], ["value"], **running_sums)
        )
        cuts = _find_best_cuts(
            cumulative_df, max_classes, min_share, tolerance, max_ranges
        )
        class_no = sum(
            ((F.col("through") > sum(cut)).cast("int") for cut in cuts), F.lit(0)
        )
        classes = cumulative_df.withColumn("class_no", class_no).groupBy("class_no")
        return materialize(
            classes.agg(
                F.min("value").alias("lo"),
                F.max("value").alias("hi"),
                F.sum("n_rows").alias("n_rows"),
                (F.sum("n_correct") / F.sum("n_rows")).alias("answer_rate"),
            )
        )


class _CutRange(NamedTuple):
    """The cuts from ``first`` to ``last`` whose cumulative row count ``>> shift`` is ``index``.

    ``lead`` and ``lag`` are the maximum amounts by which the cumulative fraction of the range's
    correct answers exceeds or trails that of its incorrect answers.
    """

    first: Cut
    last: Cut
    lead: float
    lag: float
    shift: int
    index: int

    def corners(self) -> np.ndarray:
        leading = [(self.lead, 0), (1, 1 - self.lead)]
        lagging = [(0, self.lag), (1 - self.lag, 1)]
        fractions = np.array([(0, 0), *leading, *lagging, (1, 1)])
        return np.unique(
            self.first + fractions * np.subtract(self.last, self.first), axis=0
        )


def _find_best_cuts(
    cumulative_df: DataFrame,
    max_classes: int,
    min_share: float,
    tolerance: float,
    max_ranges: int,
) -> list[Cut]:
    n_rows, n_correct = cumulative_df.agg(F.max("through"), F.max("right")).first()
    if not n_rows:
        return []
    end = (n_correct, n_rows - n_correct)
    min_rows = max(row_count_for_share(n_rows, min_share), 1)
    segmentations = _Segmentations(end, min(max_classes, n_rows // min_rows), min_rows)
    feasible_df = cumulative_df.filter(
        F.col("through").between(min_rows, n_rows - min_rows)
    )
    cuts, ranges = [], _refine_ranges(
        feasible_df, [_CutRange((0, 0), end, 1, 1, n_rows.bit_length(), 0)]
    )
    while len(ranges) <= max_ranges:
        endpoints = (cut for r in ranges for cut in (r.first, r.last))
        cuts, loss = segmentations.best(sorted({*cuts, *endpoints}))
        threshold = (
            loss - tolerance * (pooled_log_loss(*end) - loss) - segmentations.rounding()
        )
        ranked = sorted(zip(segmentations.bounds(ranges), ranges, strict=True))
        candidates = [r for bound, r in ranked if bound < threshold]
        splittable = [r for r in candidates if r.first != r.last]
        logger.info(
            "%d of %d ranges may beat a log loss of %s",
            len(candidates),
            len(ranges),
            loss,
        )
        if not splittable:
            return cuts
        to_refine = splittable[: max(_REFINED_RANGES, len(splittable) // 4)]
        ranges = sorted(
            {*candidates, *_refine_ranges(feasible_df, to_refine)} - {*to_refine}
        )
    raise RuntimeError(
        f"Over {max_ranges} ranges of cuts are about as good; raise the tolerance."
    )


def _refine_ranges(
    cumulative_df: DataFrame, ranges: Sequence[_CutRange]
) -> list[_CutRange]:
    """Split ``ranges`` into finer ranges. Both joins broadcast only one row per range."""
    bits = max(int(math.log2(_NEW_RANGES / len(ranges))), 3)
    keys = ["shift", "index"]
    range_ids = pa.table({name: [getattr(r, name) for r in ranges] for name in keys})
    in_span = F.col("through").between(sum(min(ranges).first), sum(max(ranges).last))
    index = F.expr("shiftright(through, int(shift))")
    cuts = (
        cumulative_df.filter(in_span)
        .withColumn("shift", F.explode(F.lit(range_ids["shift"].unique().to_pylist())))
        .withColumn("index", index)
        .join(
            F.broadcast(cumulative_df.sparkSession.createDataFrame(range_ids)),
            keys,
            "left_semi",
        )
        .withColumn("shift", F.greatest(F.col("shift") - bits, F.lit(0)))
        .withColumns({"index": index, "wrong": F.col("through") - F.col("right")})
    )
    first, last = (
        F.array(agg_fn("right"), agg_fn("wrong")) for agg_fn in (F.min, F.max)
    )
    endpoints = cuts.groupBy(keys).agg(first.alias("first"), last.alias("last"))
    lead = F.expr(
        "zeroifnull(try_divide(right - first[0], last[0] - first[0])"
        " - try_divide(wrong - first[1], last[1] - first[1]))"
    )
    grouped = cuts.join(F.broadcast(endpoints), keys).groupBy(endpoints.columns)
    return [
        _CutRange(tuple(first), tuple(last), *deviations, shift, idx)
        for shift, idx, first, last, *deviations in grouped.agg(
            F.max(lead), F.max(-lead)
        ).collect()
    ]


class _Segmentations(NamedTuple):
    """Segmentations of the curve up to ``end``, subject to ``max_classes`` and ``min_rows``."""

    end: Cut
    max_classes: int
    min_rows: int

    def rounding(self) -> float:
        """Return the floating-point tolerance within which two losses are considered equal."""
        return 1e-15 * sum(self.end)

    def best(self, cuts: list[Cut]) -> tuple[list[Cut], float]:
        """Return the best subset of the sorted ``cuts`` and its log loss. Ties go to fewer cuts."""
        points = np.array([(0, 0), *cuts, self.end])
        losses = self._least_losses(list(points[:, None]))
        n_classes = int(np.argmax(losses[:, -1] <= losses[-1, -1] + self.rounding()))
        selected, position = [], len(points) - 1
        for n_remaining in reversed(range(1, n_classes)):
            class_counts = points[position] - points[:position]
            totals = losses[n_remaining, :position] + pooled_log_loss(*class_counts.T)
            position = int(
                np.where(class_counts.sum(1) >= self.min_rows, totals, np.inf).argmin()
            )
            if not position:
                break
            selected.insert(0, cuts[position - 1])
        return selected, float(losses[-1, -1])

    def bounds(self, ranges: list[_CutRange]) -> list[float]:
        """Return, per sorted range, a log loss lower bound for segmentations with a cut in it."""
        stages = [
            np.zeros((1, 2)),
            *(r.corners() for r in ranges),
            np.array([self.end]),
        ]
        forward = self._least_losses(stages)
        backward = self._least_losses(
            [self.end - corners[::-1] for corners in reversed(stages)]
        )
        totals = (forward + backward[::-1, ::-1]).min(0)
        return np.minimum.reduceat(
            totals, lengths_to_offsets(list(map(len, stages)))[:-1]
        )[1:-1].tolist()

    def _least_losses(self, stages: list[np.ndarray]) -> np.ndarray:
        """Compute the minimum log loss from the origin, indexed by class limit and end corner.

        Each stage is an array of corners. A class may connect two stages if it meets ``min_rows``
        for any pair of their cuts.
        """
        corners = np.concatenate(stages)
        offsets = lengths_to_offsets(list(map(len, stages)))
        min_counts = corners[offsets[:-1]].sum(1)
        max_counts = corners[offsets[1:] - 1].sum(1)
        n_predecessors = np.searchsorted(
            min_counts, max_counts - self.min_rows, "right"
        )
        losses = np.full((self.max_classes + 1, len(corners)), np.inf)
        losses[:, 0] = 0
        for i, stage in enumerate(stages[1:], 1):
            current = slice(*offsets[i : i + 2])
            limit = offsets[min(n_predecessors[i], i)]
            class_losses = pooled_log_loss(
                *(stage.T[:, :, None] - corners.T[:, None, :limit])
            )
            losses[1:, current] = (losses[:-1, None, :limit] + class_losses).min(
                2, initial=np.inf
            )
            if n_predecessors[i] > i:
                # An entire class fits within this stage, so the only lower bound on its loss is 0.
                losses[1:, current] = np.minimum(
                    losses[1:, current], losses[:-1, current].min(1)[:, None]
                )
        return losses
