"""Test score calibration against the closed-form solution of isotonic regression."""

import numpy as np
import pandas as pd
import pytest

from studytrace.models import calibration
from studytrace.sources.scratch import materialize
from tests.comparing import rows
from tests.made_up import frame

SCORED_SCHEMA = "attempt_id bigint, model_name string, score double, label int"
VALID_SCORES_SQL = """
    SELECT DISTINCT model_name, attempt_id, score, if(correct IN (0, 1), correct, NULL) AS label
    FROM model_scores LEFT JOIN holdout_attempts USING (attempt_id) WHERE score BETWEEN 0 AND 1
"""


def assert_calibrated(scored: pd.DataFrame) -> None:
    """Assert that calibrated scores match the max-min formula for isotonic regression."""
    for _, group in scored.groupby("model_name"):
        stats = group.dropna(subset="label").groupby("score").label.agg(["size", "sum"])
        if stats.empty:
            assert group.calibrated.isna().all()
            continue
        n, n_correct = (
            np.r_[0, stats[name].to_numpy(float).cumsum()] for name in stats
        )
        means = (n_correct[1:] - n_correct[:-1, None]) / np.maximum(
            n[1:] - n[:-1, None], 1
        )
        fitted = np.triu(np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]).max(0)
        step_indices = np.maximum(
            np.searchsorted(stats.index, group.score, "right") - 1, 0
        )
        np.testing.assert_allclose(group.calibrated, fitted[step_indices], 0, 1e-12)


@pytest.mark.job("recalibrate_scores", on="medium awkward empty")
def test_valid_scores_are_calibrated_per_model(outcome):
    expected = outcome.sql(VALID_SCORES_SQL)
    scored = outcome.frame.merge(expected)
    assert len(scored) == len(expected) == len(outcome.frame)
    assert (scored.is_example == scored.label.notna()).all()
    assert_calibrated(scored)
    assert outcome.written("mapping").n_rows.sum() == scored.is_example.sum()
    assert outcome.written("brier").eval("after <= before").all()


def test_calibration_matches_worked_example(spark):
    labelled = [(0.2, 0), (0.3, 1), (0.4, 1), (0.4, 0), (0.5, 0), (0.8, 1)]
    unlabelled = [(-0.0, None), (0.3, None), (0.79, None), (1.0, None)]
    data = [(n, "a", *row) for n, row in enumerate([*labelled, *unlabelled])] + [
        (10, "b", 0.5, None)
    ]
    scored = frame(spark, SCORED_SCHEMA, data)
    mapping = materialize(calibration.fit(scored, ["model_name"]))
    assert rows(mapping.select("lo", "hi", "calibrated")) == [
        (0.2, 0.2, 0),
        (0.3, 0.5, 0.5),
        (0.8, 0.8, 1),
    ]
    actual = [
        row[-1]
        for row in rows(calibration.apply_calibration(scored, mapping, ["model_name"]))
    ]
    assert actual == [0, 0.5, 0.5, 0.5, 0.5, 1, 0, 0.5, 0.5, 1, None]


def test_steps_are_pooled_across_score_ranges_and_merge_levels(strained_spark):
    rng = np.random.default_rng(0)
    scores = np.where(np.arange(1500) % 3, rng.random(1500), 0.5)
    probs_by_model = {
        "rising": scores**2,
        "falling": 1 - scores,
        "wavy": np.sin(8 * scores) ** 2,
    }
    data = [
        (n, name, score, int(rng.random() < probs[n]) if n % 7 else None)
        for name, probs in probs_by_model.items()
        for n, score in enumerate(scores)
    ]
    scored = frame(strained_spark, SCORED_SCHEMA, data)
    mapping = materialize(
        calibration.fit(scored, ["model_name"], range_scores=40, fan_in=5)
    )
    assert_calibrated(
        calibration.apply_calibration(scored, mapping, ["model_name"]).toPandas()
    )
