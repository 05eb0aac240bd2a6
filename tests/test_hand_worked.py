"""Test jobs against hand-computed results on small tables."""

import numpy as np
import pytest

from studytrace.plans import curves, evaluation, rates
from studytrace.sources.tables import HOLDOUT_ATTEMPTS, MODEL_SCORES, TRAIN_ATTEMPTS
from tests.comparing import rows
from tests.made_up import make_attempt, write_tables

# Answers to items x, y and z, in that order, keyed by user ID.
ANSWERS = {1: [1, 1, 1], 2: [0, 1, 0], 3: [0, 0]}
PAPERS = ["A010000001", "A010000002", "A020000001"]
TAGS = [5, 6, 5]
LABELS = [1, 1, 0, 0]
SCORES = {"a": [0.9, 0.6, 0.6, 0.1], "b": [0.8, 0.2, 0.4, 0.3]}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    train_rows = [
        make_attempt(10 * user + n, user, "xyz"[n], PAPERS[n], answer, n, TAGS[n])
        for user, answers in ANSWERS.items()
        for n, answer in enumerate(answers)
    ]
    rows_by_table = {
        TRAIN_ATTEMPTS: train_rows,
        HOLDOUT_ATTEMPTS: [
            make_attempt(n, correct=label) for n, label in enumerate(LABELS)
        ],
        MODEL_SCORES: [
            (n, name, x)
            for name, scores in SCORES.items()
            for n, x in enumerate(scores)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), rows_by_table)


def assert_rows_approx_equal(result, expected: list[tuple]) -> None:
    assert sorted(rows(result)) == [pytest.approx(row) for row in expected]


def test_mean_learning_curve(spark, data_dir):
    expected = [
        (0, 3, 1 / 3, 1 / 3),
        (1, 3, 2 / 3, 1.5 / 3),
        (2, 2, 1 / 2, (1 + 1 / 3) / 2),
    ]
    assert_rows_approx_equal(curves.mean_learning_curve(spark, data_dir), expected)


def test_tag_practice_curve(spark, data_dir):
    expected = [(5, 1, 3, 1 / 3), (5, 2, 2, 1 / 2), (6, 1, 3, 2 / 3)]
    assert_rows_approx_equal(curves.tag_practice_curve(spark, data_dir), expected)


def test_rolling_window_comparison(spark, data_dir):
    """Only the second attempts of users 1 and 2 have both rolling rates and a next answer."""
    expected = [(1, 8, 3, 2, (0 + 1) / 2, 1 / 2), (2, 5, 3, 2, (0 + 1 / 4) / 2, 1 / 2)]
    assert_rows_approx_equal(
        curves.rolling_window_comparison(spark, data_dir, sizes=[1, 2]), expected
    )


def test_content_rollup(spark, data_dir):
    expected = [
        ("all", "all", 8, 3, 3, 1 / 2),
        ("group", "010", 6, 3, 2, 1 / 2),
        ("group", "020", 2, 2, 1, 1 / 2),
        ("paper", "A010000001", 3, 3, 1, 1 / 3),
        ("paper", "A010000002", 3, 3, 1, 2 / 3),
        ("paper", "A020000001", 2, 2, 1, 1 / 2),
    ]
    assert_rows_approx_equal(rates.content_rollup(spark, data_dir), expected)


def test_item_discrimination(spark, data_dir):
    """Leave-one-out user rates are (1, 1/2, 0) for x, (1, 0, 0) for y and (1, 1/2) for z."""
    expected = [("x", 3, 1 / 3, 1 / 2, 3**0.5 / 2), ("y", 3, 2 / 3, 1 / 3, 1 / 2)]
    assert_rows_approx_equal(
        rates.item_discrimination(spark, data_dir),
        [*expected, ("z", 2, 1 / 2, 3 / 4, 1)],
    )


def test_roc_curve(spark, data_dir):
    curve_df = (
        evaluation.roc_curve(spark, data_dir)
        .filter("model_name = 'a'")
        .drop("model_name")
    )
    expected = [
        (0.1, 2, 2, 1, 1, 1 / 2),
        (0.6, 2, 1, 1, 1 / 2, 3 / 4),
        (0.9, 1, 0, 0.5, 0, 3 / 4),
    ]
    assert_rows_approx_equal(curve_df, expected)


def test_model_pair_comparison(spark, data_dir):
    """DeLong placement values are (1, 3/4, 3/4, 1) for model a and (1, 0, 1/2, 1/2) for b."""
    std_error = np.sqrt((9 / 32 + 1 / 32) / 2)
    expected = [("a", "b", 4, 2, 7 / 8, 1 / 2, std_error)]
    assert_rows_approx_equal(
        evaluation.model_pair_comparison(spark, data_dir), expected
    )
