"""Test Bayesian knowledge tracing against a reference forward algorithm."""

import numpy as np
import pandas as pd
import pytest

from studytrace.models import mastery
from studytrace.models.mastery import BOUNDS
from tests.made_up import make_attempt, make_log_df

HISTORIES_SQL = """
    SELECT user_id, tag, list(correct ORDER BY ts NULLS LAST, attempt_id) AS answers
    FROM train_attempts WHERE correct IN (0, 1) AND user_id NOTNULL AND tag NOTNULL GROUP BY ALL
"""


def forward(answers, prior, learn, slip, guess) -> tuple:
    """Return the log-likelihood of the answers and the final mastery probability."""
    p_mastery, log_likelihood = prior, 0
    for is_correct in answers:
        p_joint = p_mastery * (1 - slip if is_correct else slip)
        likelihood = p_joint + (1 - p_mastery) * (guess if is_correct else 1 - guess)
        p_mastery = 1 - (1 - p_joint / likelihood) * (1 - learn)
        log_likelihood = log_likelihood + np.log(likelihood)
    return log_likelihood, p_mastery


def assert_params_locally_optimal(
    actual: pd.DataFrame, histories: pd.DataFrame
) -> None:
    joined = actual.merge(histories, validate="1:1")
    assert len(joined) == len(actual) == len(histories)
    assert joined.n_rows.tolist() == joined.answers.map(len).tolist()
    perturbations = 0.01 * np.vstack([np.zeros(4), np.eye(4), -np.eye(4)])
    for _, skill in joined.groupby("tag"):
        [params] = skill[list(BOUNDS)].drop_duplicates().to_numpy()
        candidates = np.clip(params + perturbations, *zip(*BOUNDS.values()))
        assert (candidates[0] == params).all()
        log_likelihoods, p_mastery = np.stack(
            [forward(answers, *candidates.T) for answers in skill.answers], axis=1
        )
        assert (
            log_likelihoods.sum(0).max() - log_likelihoods[:, 0].sum()
            <= 0.01 + 0.0001 * skill.n_rows.sum()
        )
        assert skill.mastery.tolist() == pytest.approx(p_mastery[:, 0], abs=1e-9)


def test_recovers_true_params_from_segmented_histories(spark):
    rng, (prior, learn, slip, guess) = np.random.default_rng(0), (0.3, 0.15, 0.1, 0.25)
    mastery_steps = rng.geometric(learn, (600, 1)) * (rng.random((600, 1)) > prior)
    answers = rng.random((600, 17)) < np.where(
        np.arange(17) >= mastery_steps, 1 - slip, guess
    )
    attempts = [
        make_attempt(n, n // 17, correct=int(is_correct))
        for n, is_correct in enumerate(answers.ravel())
    ]
    segments = mastery.build_practice_segments(make_log_df(spark, attempts), length=5)
    actual = mastery.mastery(segments, mastery.fit(segments)).toPandas()
    assert_params_locally_optimal(
        actual, pd.DataFrame({"user_id": range(600), "answers": answers.tolist()})
    )
    fitted_params = actual[list(BOUNDS)].iloc[0].tolist()
    assert fitted_params == pytest.approx([prior, learn, slip, guess], abs=0.07)
