"""Test the Theil-Sen estimator against brute-force pairwise slopes."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studytrace.operators.robust_trends import RobustLine, count_inversions, theil_sen
from tests.made_up import INFINITY, NAN, frame


def fit_robust_line(spark, points, **kwargs) -> RobustLine:
    return theil_sen(frame(spark, "a double, b double", points), "a", "b", **kwargs)


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 5)), min_size=1))
def test_weighted_inversions(pairs):
    expected = sum(v * w for (a, v), (b, w) in combinations(pairs, 2) if a > b)
    assert count_inversions(*np.array(pairs).T) == expected


def test_fit_is_robust_to_single_outlier(spark):
    points = [
        (1, 3),
        (2, 5),
        (3, 7),
        (4, 9),
        (1e6, -50),
        (None, 1),
        (NAN, 1),
        (5, INFINITY),
    ]
    fit = fit_robust_line(spark, points)
    assert fit[:4] == (5, 10, 2, 1)
    assert fit.kendall_tau == pytest.approx((6 - 4) / 10)


@pytest.mark.parametrize("has_ties", [False, True])
def test_slope_matches_pairwise_median_across_blocks(strained_spark, has_ties):
    rng = np.random.default_rng(0)
    x = rng.pareto(1, 900) * 20
    y = rng.normal(-0.01 * x)
    if has_ties:
        x = np.where(np.arange(900) % 3, x.round(), 1)
        y = y.round(1)
    fit = fit_robust_line(strained_spark, zip(x, y), block_points=70)

    dx = np.subtract.outer(x, x)
    dy = np.subtract.outer(y, y)
    slopes = np.sort(dy[dx > 0] / dx[dx > 0])
    assert fit.n_pairs == len(slopes)
    assert fit.slope == pytest.approx(np.median(slopes), rel=1e-10)
    assert fit.intercept == pytest.approx(np.median(y - fit.slope * x))
    tau = np.sign(slopes).sum() / np.sqrt(len(slopes) * (dy > 0).sum())
    assert fit.kendall_tau == pytest.approx(tau)
    if not has_ties:
        assert fit.slope_low < -0.01 < fit.slope_high
        margin = 1.959964 * np.sqrt(900 * 899 * 1805 / 18)
        ci_indices = round((len(slopes) - margin) / 2) - 1, round(
            (len(slopes) + margin) / 2
        )
        assert fit[4:6] == pytest.approx(slopes[list(ci_indices)], rel=1e-10)


def test_handles_vertical_and_horizontal_lines(spark):
    assert fit_robust_line(spark, [(1, 1), (1, 2), (1, 2)]) == RobustLine(3, 0)
    assert fit_robust_line(spark, [(1, 4), (2, 4), (2, 4)]) == RobustLine(
        3, 2, 0, 4, 0, 0, None
    )
