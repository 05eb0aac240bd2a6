"""Test supervised binning and change point detection against exhaustive search."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studytrace.operators import change_points, supervised_classes
from studytrace.operators.change_points import (
    find_optimal_change_points,
    detect_learning_phases,
)
from studytrace.operators.supervised_classes import fit_supervised_classes
from tests.comparing import rows
from tests.made_up import INFINITY, NAN, make_attempt, frame, make_log_df

RESPONSE_TIMES_SQL = """
    SELECT time_sec, correct FROM feature_rows
    WHERE correct IN (0, 1) AND isfinite(time_sec) AND time_sec >= 0
"""
HISTORIES_SQL = """
    SELECT user_id, list(attempt_id ORDER BY ts NULLS LAST, attempt_id) AS ids,
        list(correct ORDER BY ts NULLS LAST, attempt_id) AS answers
    FROM train_attempts WHERE correct IN (0, 1) AND user_id NOTNULL GROUP BY user_id
"""


def entropy_loss(n_rows, n_correct):
    def x_log_x(x):
        return x * np.log(np.maximum(x, 1))

    return x_log_x(n_rows) - x_log_x(n_correct) - x_log_x(n_rows - n_correct)


def assert_optimal_bins(
    bins, values, answers, max_bins: int, min_rows: int, tolerance: float
) -> None:
    bins = bins.sort_values("class_no")
    assert bins.class_no.tolist() == list(range(len(bins))) and len(bins) <= max_bins
    assert bins.n_rows.sum() == len(values) and bins.lo.is_monotonic_increasing
    for row in bins.itertuples():
        bin_answers = answers[(values >= row.lo) & (values <= row.hi)]
        assert (
            row.lo in values
            and row.hi in values
            and len(bin_answers) == row.n_rows >= min_rows
        )
        assert row.answer_rate == pytest.approx(bin_answers.mean())

    _, codes = np.unique(values, return_inverse=True)
    cum_rows, cum_correct = (
        np.r_[0, np.bincount(codes, weights).cumsum()] for weights in (None, answers)
    )
    sizes = cum_rows - cum_rows[:, None]
    bin_costs = np.where(
        sizes >= min_rows,
        entropy_loss(sizes, cum_correct - cum_correct[:, None]),
        np.inf,
    )
    np.fill_diagonal(bin_costs, 0)
    min_costs = bin_costs[0]
    for _ in range(max_bins - 1):
        min_costs = (min_costs[:, None] + bin_costs).min(0)
    actual_cost = entropy_loss(bins.n_rows, bins.n_rows * bins.answer_rate).sum()
    assert (
        actual_cost
        <= min_costs[-1] + tolerance * (bin_costs[0, -1] - min_costs[-1]) + 1e-9
    )


@pytest.mark.job("learned_time_classes", on="medium awkward empty")
def test_time_bins_maximise_information_gain(outcome):
    times, answers = outcome.sql(RESPONSE_TIMES_SQL).to_numpy(float).T
    assert_optimal_bins(outcome.frame, times, answers, 8, -(-len(times) // 100), 0.0005)


@pytest.mark.parametrize(
    ("swing", "most", "percent"), [(0.3, 8, 1), (0, 5, 7), (0.1, 4, 0)]
)
def test_coarse_ranges_preserve_optimal_splits(
    spark, monkeypatch, swing, most, percent
):
    monkeypatch.setattr(supervised_classes, "_NEW_RANGES", 32)
    rng = np.random.default_rng(most)
    values = rng.random(2000) * (np.arange(2000) % 3 > 0)
    answers = (rng.random(2000) < 0.5 + swing * np.sin(9 * values)).astype(int)
    df = frame(spark, "x double, correct int", zip(values, answers))
    bins = fit_supervised_classes(df, "x", most, percent / 100, tolerance=0).toPandas()
    assert_optimal_bins(bins, values, answers, most, max(20 * percent, 1), 0)


def test_finds_pure_bins_without_extra_splits(spark):
    data = [(n, int(7 <= n < 60)) for n in range(100)] + [
        (NAN, 1),
        (INFINITY, 1),
        (3, -1),
    ]
    bins_df = fit_supervised_classes(
        frame(spark, "x double, correct int", data), "x", min_share=0.07
    )
    assert rows(bins_df) == [(0, 0, 6, 7, 0), (1, 7, 59, 53, 1), (2, 60, 99, 40, 0)]


def compute_min_segmentation_cost(answers, penalty: float) -> float:
    cum_correct = np.r_[0, np.cumsum(answers)]
    min_costs = np.full(len(answers) + 1, -penalty)
    for end in range(1, len(cum_correct)):
        last_segment_costs = entropy_loss(
            end - np.arange(end), cum_correct[end] - cum_correct[:end]
        )
        min_costs[end] = (min_costs[:end] + last_segment_costs).min() + penalty
    return min_costs[-1]


def assert_optimal_segments(actual, attempt_ids, answers, tolerance: float) -> None:
    sizes = np.array(actual.phase_sizes)
    penalty = 1.5 * np.log(len(answers))
    starts = sizes.cumsum() - sizes
    n_correct = np.add.reduceat(answers, starts)
    assert sizes.sum() == actual.n_rows == len(answers) and sizes.min() > 0
    assert list(actual.first_attempt_ids) == list(attempt_ids[starts])
    assert list(actual.phase_rates) == list(n_correct / sizes)
    cost = entropy_loss(sizes, n_correct).sum() + penalty * (len(sizes) - 1)
    assert (
        cost <= compute_min_segmentation_cost(answers, penalty) * (1 + tolerance) + 1e-9
    )


@pytest.mark.job("learning_change_points", on="medium awkward empty")
def test_segmentation_minimises_cost_for_each_user(outcome):
    histories = outcome.sql(HISTORIES_SQL)
    assert sorted(outcome.frame.user_id) == sorted(histories.user_id)
    for row in outcome.frame.merge(histories).itertuples():
        assert_optimal_segments(row, np.array(row.ids), np.array(row.answers), 0)


@given(st.integers(0, 2**32), st.floats(0.2, 9), st.sampled_from([3, 40, 400]))
def test_pruning_preserves_optimal_cost(seed, penalty, phase_size):
    rng = np.random.default_rng(seed)
    answers = rng.random(400) < rng.beta(0.6, 0.6, 400).repeat(phase_size)[:400]
    cum_correct = np.r_[0, answers.cumsum()]
    boundaries = find_optimal_change_points(
        cum_correct, np.arange(401) - cum_correct, penalty
    )
    cost = entropy_loss(
        np.diff(boundaries), np.diff(cum_correct[boundaries])
    ).sum() + penalty * (len(boundaries) - 2)
    assert cost == pytest.approx(
        compute_min_segmentation_cost(answers, penalty), rel=1e-9, abs=1e-9
    )


@pytest.mark.parametrize("is_random", [True, False])
def test_candidate_set_stays_small_for_long_stationary_history(monkeypatch, is_random):
    original_check = change_points._hopeful
    candidate_counts = []

    def pruning_spy(totals, position, candidates, competitors):
        candidate_counts.append(len(candidates))
        return original_check(totals, position, candidates, competitors)

    monkeypatch.setattr(change_points, "_hopeful", pruning_spy)
    answers = (
        np.random.default_rng(0).random(30_000) < 0.6
        if is_random
        else np.arange(30_000) % 2
    )
    cum_correct = np.r_[0, answers.cumsum()]
    assert find_optimal_change_points(
        cum_correct, np.arange(30_001) - cum_correct, 15
    ) == [0, 30_000]
    assert max(candidate_counts) < 300


def test_chunking_long_histories_adds_no_spurious_change_points(strained_spark):
    rates = {
        1: np.repeat([0.3, 0.8, 0.5], [1500, 2000, 1000]),
        2: np.ones(3000),
        3: np.ones(1),
    }
    rng = np.random.default_rng(0)
    answers = {user: (rng.random(len(p)) < p).astype(int) for user, p in rates.items()}
    attempts = [
        make_attempt(10 * n + user, user, correct=answer, second=n // 700)
        for user, history in answers.items()
        for n, answer in enumerate(history)
    ]
    actual = sorted(
        detect_learning_phases(
            make_log_df(strained_spark, attempts), tolerance=0.1
        ).collect()
    )
    for row, (user, history) in zip(actual, answers.items(), strict=True):
        assert_optimal_segments(row, 10 * np.arange(len(history)) + user, history, 0.1)
    assert actual[0].phase_sizes == pytest.approx([1500, 2000, 1000], abs=100)
    assert actual[1].phase_sizes == [3000]
