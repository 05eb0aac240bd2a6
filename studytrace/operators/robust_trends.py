"""Theil-Sen regression, computing the median pairwise slope without materializing the pairs.

For a trial slope, a point's residual is ``y - trial * x``. The pairs with a smaller slope are those
whose residuals decrease as ``x`` increases: the inversions between the two orderings. To count them
in parallel, points are partitioned into blocks by ``x`` and into bands by residual. Pairs in the
same block or band are counted within a task, and all others from the (block, band) cell counts.

A few rounds of trials narrow a bracket around each target rank. Since the slopes nearest to a trial
come from points with adjacent residuals, the search converges to the slope of an actual pair.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions.values import is_finite
from studytrace.operators.quantiles import quantile_edges
from studytrace.operators.windows import Previous, Running, with_window_columns
from studytrace.sources.scratch import workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = (
    "n_points bigint, n_pairs bigint, slope double, intercept double, slope_low double, "
    "slope_high double, kendall_tau double"
)

# The sample only balances the bands and seeds the initial trials. It does not affect the result.
_MIN_SAMPLE = 4096
_SAMPLES_PER_BAND = 16
_TRIALS_EACH_SIDE = 6
_PRECISION = 1e-12


class RobustLine(NamedTuple):
    """A Theil-Sen fit. ``n_pairs`` counts pairs with distinct ``x``; if 0, estimates are None."""

    n_points: int
    n_pairs: int
    slope: float | None = None
    intercept: float | None = None
    slope_low: float | None = None
    slope_high: float | None = None
    kendall_tau: float | None = None


def theil_sen(
    df: DataFrame, x: str, y: str, confidence: float = 0.95, block_points: int = 250_000
) -> RobustLine:
    """Fit a Theil-Sen line to the rows with finite ``x`` and ``y``, including duplicate points.

    The intercept is the median of ``y - slope * x``. ``slope_low`` and ``slope_high`` are Sen's
    (1968) confidence interval, and ``kendall_tau`` is corrected for ties. Each task processes about
    ``block_points`` distinct points at a time.
    """
    finite = df.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    finite = finite.filter(is_finite(F.col("x")) & is_finite(F.col("y")))
    with workspace(df.sparkSession) as store:
        weighted = store(finite.groupBy("x", "y").agg(F.count("*").alias("weight")))
        overall, x_ties, y_ties, xy_ties = _compute_tie_stats(weighted)
        n_pairs = overall.pairs - x_ties.pairs
        if not n_pairs:
            return RobustLine(overall.points, 0)
        if n_pairs >= 2**63:
            raise ValueError("There are too many pairs of points to count in 64 bits.")

        variance = max(overall.spread - x_ties.spread - y_ties.spread, 0) / 18
        margin = NormalDist().inv_cdf((1 + confidence) / 2) * math.sqrt(variance)
        lo_rank = max(round((n_pairs - margin) / 2) - 1, 0)
        hi_rank = min(round((n_pairs + margin) / 2), n_pairs - 1)
        window_cols = {
            "position": Running(F.lit(1)),
            "previous_x": Previous(F.col("x")),
        }
        points = store(with_window_columns(weighted, [], ["x", "y"], **window_cols))
        slopes = _PairwiseSlopes(points, n_pairs, block_points)
        low, *middle, high = slopes.at_ranks(
            [lo_rank, (n_pairs - 1) // 2, n_pairs // 2, hi_rank]
        )

        slope = sum(middle) / 2
        n_untied = n_pairs - y_ties.pairs + xy_ties.pairs
        residuals = finite.select((F.col("y") - slope * F.col("x")).alias("height"))
        _, intercept, _ = quantile_edges(residuals, "height", 2)
        denominator = math.sqrt(n_pairs * (overall.pairs - y_ties.pairs))
        tau = (n_untied - 2 * slopes.n_falling) / denominator if denominator else None
        return RobustLine(overall.points, n_pairs, slope, intercept, low, high, tau)


def count_inversions(ranks: np.ndarray, weights: np.ndarray) -> int:
    """Count the inversions in ``ranks``, weighting each pair by the product of its weights.

    Each inversion is counted at the most significant bit in which its ranks differ.
    """
    total = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_set = (ranks >> bit & 1).astype(bool)
        prefix_sums = np.cumsum(weights * is_set) - weights * is_set
        is_group_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        group_prefix_sums = prefix_sums - np.maximum.accumulate(
            prefix_sums * is_group_start
        )
        total += int(np.sum(weights * group_prefix_sums, where=~is_set))
        order = np.argsort(is_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total


class _TieStats(NamedTuple):
    """Sums over groups of tied points. ``spread`` is their term in the variance of tau."""

    points: int = 0
    pairs: int = 0
    spread: int = 0


def _compute_tie_stats(points: DataFrame) -> list[_TieStats]:
    """Return tie statistics for all points as one group, then grouped by ``x``, ``y`` and both."""
    groups = points.cube("y", "x").agg(
        F.grouping_id().alias("kind"), F.sum("weight").alias("n")
    )
    n = F.col("n").cast("decimal(11,0)")
    sums = (
        groups.groupBy("kind").agg(F.sum(n), F.sum(n * n), F.sum(n * n * n)).collect()
    )
    ties = {}
    for grouping_id, *power_sums in sums:
        total, squares, cubes = map(int, power_sums)
        ties[grouping_id] = _TieStats(
            total, (squares - total) // 2, 2 * cubes + 3 * squares - 5 * total
        )
    return [ties.get(grouping_id, _TieStats()) for grouping_id in (3, 2, 1, 0)]


@dataclass
class _Bracket:
    """Bounds ``lo`` and ``hi`` on the slope at ``rank``, spanning ranks ``first`` to ``last``."""

    rank: int
    lo: float
    hi: float
    first: int
    last: int

    def is_open(self, slope_scale: float) -> bool:
        return self.hi - self.lo > _PRECISION * max(
            abs(self.lo), abs(self.hi), slope_scale / 1000
        )

    def trials(self, sample: Sequence[float] = ()) -> list[float]:
        """Return the midpoint and trials spaced geometrically around the interpolated estimate."""
        n_slopes = self.last - self.first + 1
        offsets = np.geomspace(1 / 3, 0.1 / math.sqrt(n_slopes), _TRIALS_EACH_SIDE)
        probs = (self.rank - self.first + 0.5) / n_slopes + np.r_[-offsets, 0, offsets]
        probs = probs[(probs > 0) & (probs < 1)]
        return [
            (self.lo + self.hi) / 2,
            *np.quantile([self.lo, *sample, self.hi], probs).tolist(),
        ]

    def narrow(self, trial: float, n_smaller: int, below: float, above: float) -> None:
        if n_smaller <= self.rank and max(trial, above) >= self.lo:
            self.lo, self.first = min(max(trial, above), self.hi), n_smaller
        elif n_smaller > self.rank and min(trial, below) <= self.hi:
            self.hi, self.last = max(min(trial, below), self.lo), n_smaller - 1


class _PairwiseSlopes:
    """Pairwise slopes of distinct points with a ``weight`` and a ``position`` in (x, y) order."""

    def __init__(self, points: DataFrame, n_pairs: int, block_points: int):
        gap = F.nullif(F.col("x") - F.col("previous_x"), F.lit(0))
        ranges = (F.max(name) - F.min(name) for name in ("x", "y"))
        n_points, x_range, y_range, min_gap = points.agg(
            F.count("*"), *ranges, F.min(gap)
        ).first()
        self.n_pairs = n_pairs
        self.typical = y_range / x_range
        self.steepest = y_range / min_gap
        self.n_bands = math.ceil(n_points / block_points)
        block = F.floor((F.col("position") - 1) / block_points).alias("block")
        self.points = points.select("x", "y", "weight", "position", block)
        sample_modulus = max(
            n_points // max(_MIN_SAMPLE, _SAMPLES_PER_BAND * self.n_bands), 1
        )
        self.sample = self.points.filter(
            F.xxhash64("position") % sample_modulus == 0
        ).toArrow()
        self.n_falling = 0

    def at_ranks(self, ranks: Sequence[int]) -> list[float]:
        """Return the slopes at the given 0-based ranks. The first round also sets ``n_falling``."""
        brackets = [
            _Bracket(n, -self.steepest, self.steepest, 0, self.n_pairs - 1)
            for n in ranks
        ]
        sample_slopes = self._some_slopes()
        trials = {
            0.0,
            *(trial for bracket in brackets for trial in bracket.trials(sample_slopes)),
        }
        while trials:
            for trial, n_smaller, below, above in self._compare_with(sorted(trials)):
                if trial == 0:
                    self.n_falling = n_smaller
                for bracket in brackets:
                    bracket.narrow(trial, n_smaller, below, above)
            unconverged = (
                bracket for bracket in brackets if bracket.is_open(self.typical)
            )
            trials = {trial for bracket in unconverged for trial in bracket.trials()}
        return [bracket.lo for bracket in brackets]

    def _some_slopes(self) -> np.ndarray:
        x, y, weights = (self.sample[name].to_numpy() for name in ("x", "y", "weight"))
        a, b = np.random.default_rng(0).choice(
            len(x), (2, _MIN_SAMPLE), p=weights / weights.sum()
        )
        a, b = a[x[a] != x[b]], b[x[a] != x[b]]
        return (y[a] - y[b]) / (x[a] - x[b])

    def _compare_with(
        self, trials: list[float]
    ) -> list[tuple[float, int, float, float]]:
        """Return, per trial, the count and max of the smaller slopes and the min of the rest."""
        tilts = {trial: _Tilt.of(trial, self.sample, self.n_bands) for trial in trials}
        schema = f"{self.points.schema.toDDL()}, trial double, band bigint"
        bands = self.points.mapInArrow(partial(_assign_bands, tilts), schema)

        def aggregate_band(points: pa.Table) -> pa.Table:
            return _summarize_band(tilts[points["trial"][0].as_py()], points)

        def aggregate_block(points: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _summarize_block(tilt, points) for tilt in tilts.values()
            )

        band_stats = bands.groupBy("trial", "band").applyInArrow(
            aggregate_band, "trial double, n bigint, below double, above double"
        )
        cells = self.points.groupBy("block").applyInArrow(
            aggregate_block,
            "trial double, block long, band long, weight long, higher long, n long",
        )
        band_window = Window.partitionBy("trial", "band").orderBy("block")
        preceding_higher = F.sum("higher").over(band_window) - F.col("higher")
        cross_band = cells.select(
            "trial", (F.col("n") + F.col("weight") * preceding_higher).alias("n")
        )
        counts = band_stats.unionByName(cross_band, allowMissingColumns=True).groupBy(
            "trial"
        )
        return counts.agg(F.sum("n"), F.max("below"), F.min("above")).collect()


class _Tilt(NamedTuple):
    """A trial slope and the lower boundary point of each residual band after the first."""

    trial: float
    origin: float
    openers: pa.Table

    @classmethod
    def of(cls, trial: float, sample: pa.Table, n_bands: int) -> "_Tilt":
        tilt = cls(trial, float(np.median(sample["x"])), sample)
        order = np.argsort(tilt.sort_keys(sample))
        split_indices = np.unique(np.arange(1, n_bands) * len(order) // n_bands)
        return tilt._replace(openers=sample.take(order[split_indices]))

    def sort_keys(self, points: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Encode (residual, position) as complex numbers, which NumPy sorts lexicographically."""
        x, y, positions = (points[name].to_numpy() for name in ("x", "y", "position"))
        return y - self.trial * (x - self.origin) + 1j * positions

    def bands(self, points: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.searchsorted(
            self.sort_keys(self.openers), self.sort_keys(points), "right"
        )


def _assign_bands(
    tilts: dict[float, _Tilt], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trial, tilt in tilts.items():
            trial_batch = batch.append_column(
                "trial", pa.array(np.full(len(batch), trial))
            )
            yield trial_batch.append_column("band", pa.array(tilt.bands(batch)))


def _summarize_band(tilt: _Tilt, points: pa.Table) -> pa.Table:
    """Count a band's inversions and find the nearest slopes on either side of the trial.

    Slopes are taken between adjacent points, up to and including the next band's boundary point.
    """
    points, band = (
        points.take(np.argsort(tilt.sort_keys(points))),
        points["band"][0].as_py(),
    )
    next_boundary = tilt.openers[band : band + 1]
    dx, dy = (
        np.diff(np.append(points[name], next_boundary[name])) for name in ("x", "y")
    )
    stats = {
        "trial": tilt.trial,
        "n": count_inversions(
            points["position"].to_numpy(), points["weight"].to_numpy()
        ),
        "below": np.max(dy[dx < 0] / dx[dx < 0], initial=-math.inf),
        "above": np.min(dy[dx > 0] / dx[dx > 0], initial=math.inf),
    }
    return pa.Table.from_pylist([stats])


def _summarize_block(tilt: _Tilt, points: pa.Table) -> pa.Table:
    """Sum a block's weight in and above each band. Row 0 holds its cross-band inversion count."""
    points = points.sort_by("position")
    band_ids = np.arange(len(tilt.openers) + 1)
    bands = tilt.bands(points)
    weights = points["weight"].to_numpy()
    band_weights = 0 * band_ids
    np.add.at(band_weights, bands, weights)
    return pa.table(
        {
            "trial": np.full(len(band_ids), tilt.trial),
            "block": pa.repeat(points["block"][0], len(band_ids)),
            "band": band_ids,
            "weight": band_weights,
            "higher": band_weights.sum() - band_weights.cumsum(),
            "n": (band_ids == 0) * count_inversions(bands, weights),
        }
    )
