"""Approximate jobs stay within their error bounds, measured against exact counts and ranks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from studytrace.operators import sketches
from studytrace.operators.metrics import evaluate
from tests.comparing import pairwise_auroc, rows
from tests.made_up import frame

ALL_DATASETS = "medium awkward empty"
SCORED_SQL = """
    SELECT DISTINCT attempt_id, model_name, score, correct
    FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
"""


def assert_counts_close(
    actual: pd.DataFrame, exact: pd.DataFrame, approx_cols: list[str]
) -> None:
    actual, exact = (
        table.set_index(table.columns[0]).sort_index() for table in (actual, exact)
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns=approx_cols), exact.drop(columns=approx_cols)
    )
    tolerance = np.maximum(0.05 * exact[approx_cols], 3) * (exact[approx_cols] > 0)
    assert ((actual[approx_cols] - exact[approx_cols]).abs() <= tolerance).all(
        axis=None
    )


def assert_near_rank(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    tolerance = rank_error + 1 / len(values)
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


@pytest.mark.job("approx_log_profile", on=ALL_DATASETS)
def test_monthly_profile(outcome):
    exact = outcome.sql("""
        WITH kept AS (
            SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period
            FROM train_attempts WHERE correct IS DISTINCT FROM -1
        )
        SELECT period, count(attempt_id) AS n_rows,
            count(*) FILTER (correct = 1) / nullif(n_rows, 0) AS answer_rate,
            count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
            count(DISTINCT test_id) AS n_tests, count(DISTINCT tag) AS n_tags,
            count(DISTINCT user_id || ',' || item_id) AS n_pairs
        FROM (FROM kept UNION ALL BY NAME SELECT 'all' AS period)
        WHERE period IS NOT NULL
        GROUP BY period
    """)
    assert_counts_close(
        outcome.frame, exact, ["n_users", "n_items", "n_tests", "n_tags", "n_pairs"]
    )


@pytest.mark.job("approx_tag_reach", on=ALL_DATASETS)
def test_tag_reach(outcome):
    exact = outcome.sql("""
        SELECT tag, count(*) AS n_attempts,
            count(DISTINCT user_id) FILTER (is_train) AS train_users,
            count(DISTINCT user_id) FILTER (NOT is_train) AS holdout_users,
            count(DISTINCT user_id) AS all_users
        FROM (
            SELECT *, true AS is_train FROM train_attempts
            UNION ALL SELECT *, false FROM holdout_attempts
        )
        WHERE tag IS NOT NULL AND user_id IS NOT NULL
        GROUP BY tag
    """)
    assert_counts_close(
        outcome.frame, exact, ["train_users", "holdout_users", "all_users"]
    )


def test_tag_reach_ignores_duplicates_above_sketch_capacity(spark):
    def make_log(start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").alias("user_id"), F.lit(1).alias("tag")
        )

    train_df = make_log(0, 200_000)
    holdout_df = make_log(150_000, 250_000)
    [(_, _, *estimates)] = rows(sketches.estimate_tag_reach(train_df, holdout_df))
    [(_, _, *estimates_with_duplicates)] = rows(
        sketches.estimate_tag_reach(
            train_df.union(train_df).coalesce(3), holdout_df.coalesce(1)
        )
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx([200_000, 100_000, 250_000], rel=0.03)
    )


@pytest.mark.job("approx_feature_quantiles", on=ALL_DATASETS)
def test_feature_quantiles(outcome):
    assert len(outcome.frame) == 7
    for row in outcome.frame.itertuples():
        min_time_filter = "AND x > 5" if row.feature == "time_sec" else ""
        values = outcome.sql(
            f"SELECT {row.feature} AS x FROM feature_rows WHERE isfinite(x) {min_time_filter}"
        ).x
        assert row.n_values == len(values)
        if len(values):
            assert_near_rank(row.cut_point, values, row.percent / 100, 0.001)
        else:
            assert np.isnan(row.cut_point)


@pytest.mark.job("approx_item_elapsed", on=ALL_DATASETS)
def test_item_elapsed_quartiles(outcome):
    elapsed_by_item = outcome.sql("""
        SELECT item_id, epoch(ts - lag(ts) OVER history) AS elapsed
        FROM train_attempts WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
        WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
        QUALIFY elapsed > 5
    """).groupby("item_id")["elapsed"]
    assert len(outcome.frame) == elapsed_by_item.ngroups
    for item in outcome.frame.itertuples():
        values = elapsed_by_item.get_group(item.item_id)
        assert item.n_values == len(values)
        for quantile, estimate in {
            0.25: item.q25,
            0.5: item.q50,
            0.75: item.q75,
        }.items():
            assert_near_rank(estimate, values, quantile, 0.01)


@pytest.mark.job("approx_auroc", on=ALL_DATASETS)
def test_estimated_auroc(outcome):
    scores_by_model = outcome.sql(SCORED_SQL).groupby("model_name")
    assert rows(outcome.table) == [
        (
            name,
            len(scored),
            pytest.approx(pairwise_auroc(scored.correct, scored.score), abs=0.002),
        )
        for name, scored in scores_by_model
    ]


def test_estimated_auroc_above_sketch_capacity(spark):
    label = (F.col("id") % 50 == 0).cast("int")
    scored_df = spark.range(300_000).select(
        F.lit("m").alias("model"),
        label.alias("label"),
        (F.rand(1) ** 9 + label / 100).alias("score"),
    )
    exact = evaluate(scored_df, ["model"]).first()["auroc"]
    estimate = sketches.estimated_auroc(scored_df, ["model"]).first()["auroc"]
    assert estimate == pytest.approx(exact, abs=0.0012)


def assert_band_matches_resampling(
    band: pd.DataFrame, x: np.ndarray, y: np.ndarray
) -> None:
    """Compare the confidence band with a standard bootstrap (n points drawn with replacement)."""
    band = band.sort_values("step")
    assert band.x.to_numpy() == pytest.approx(np.linspace(x.min(), x.max(), 100))
    assert band.fit.to_numpy() == pytest.approx(np.polyval(np.polyfit(x, y, 1), band.x))
    assert (band.lo <= band.hi).all()
    if len(x) < 100:
        return
    sample_indices = np.random.default_rng(0).integers(len(x), size=(20_000, len(x)))
    xs, ys = x[sample_indices], y[sample_indices]
    centred = xs - xs.mean(1, keepdims=True)
    slopes = (centred * ys).sum(1) / (centred**2).sum(1)
    fits = ys.mean(1) + slopes * (band.x.to_numpy()[:, None] - xs.mean(1))
    for bound, percentiles in ((band.lo, [0.5, 6]), (band.hi, [94, 99.5])):
        assert bound.between(*np.percentile(fits, percentiles, axis=1)).all()


@pytest.mark.job("ability_difficulty_fit", on=ALL_DATASETS)
def test_ability_fit_converges(outcome):
    log = outcome.sql("""
        SELECT user_id::VARCHAR AS user, item_id AS item, correct FROM train_attempts
        WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
    """)
    users, items = (
        outcome.frame.query(f"node_type == '{node_type}'").set_index("node_id")
        for node_type in ("user", "item")
    )
    logits = log.user.map(users.estimate) - log.item.map(items.estimate)
    log["residual"] = log.correct - 1 / (1 + np.exp(-logits))
    for nodes, key, sign in ((users, "user", 1), (items, "item", -1)):
        groups = log.groupby(key)
        assert nodes.n_rows.to_dict() == groups.size().to_dict()
        assert nodes.n_correct.to_dict() == groups.correct.sum().to_dict()
        gradient = sign * groups.residual.sum() - nodes.estimate
        assert (gradient.abs() / (1 + nodes.n_rows) <= 0.001).all()


@pytest.mark.job("learned_blend_weights", on=ALL_DATASETS)
def test_blend_weights_minimise_regularised_loss(outcome):
    scored = outcome.sql(SCORED_SQL)
    fitted = outcome.frame.set_index("model_name").sort_index()
    assert fitted.n_scored.to_dict() == scored.model_name.value_counts().to_dict()
    if scored.empty:
        return
    pivoted = scored.pivot(
        index=["attempt_id", "correct"], columns="model_name", values="score"
    )
    inputs = (pivoted - 0.5).fillna(0)
    x = np.c_[np.ones(len(inputs)), inputs]
    y = inputs.index.get_level_values("correct").to_numpy()

    def objective(weights: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + weights @ weights / 2
        )

    optimum = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimum))
        optimum -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + np.eye(len(optimum)), x.T @ (p - y) + optimum
        )
    assert objective(
        np.r_[fitted.intercept.iloc[0], fitted.weight]
    ) <= 1.0001 * objective(optimum)
