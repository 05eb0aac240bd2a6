"""Test item recommendations against brute-force scoring of all user-item pairs."""

import numpy as np
import pyarrow as pa
import pytest

from studytrace.functions.arrays import matrix_to_lists
from studytrace.operators import recommendation
from studytrace.operators.recommendation import group_recommendations, recommend_items
from tests.comparing import pairwise_auroc

ATTEMPTS_SQL = """
    SELECT user_id::VARCHAR AS student, item_id AS question, correct, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, attempt_id DESC
    ) = 1 AS is_target
    FROM train_attempts WHERE correct IN (0, 1) AND user_id NOTNULL AND item_id NOTNULL
"""


def assert_nearest_to_target(
    selected, selected_probs, probs, is_attempted, k: int, target_prob: float
) -> None:
    """Assert that ``selected`` indexes the k unattempted items closest to ``target_prob``."""
    assert len(set(selected)) == len(selected) and not is_attempted[selected].any()
    np.testing.assert_allclose(selected_probs, probs[selected], 0, 1e-11)
    expected_distances = np.sort(np.abs(probs[~is_attempted] - target_prob))[:k]
    np.testing.assert_allclose(
        np.abs(probs[selected] - target_prob), expected_distances, 0, 1e-11
    )


@pytest.mark.job("recommend_next_questions", on="medium awkward empty")
def test_recommends_unattempted_items_nearest_to_target(outcome):
    attempts = outcome.sql(ATTEMPTS_SQL)
    nodes = outcome.frame.set_index("node_id")
    users, items = (
        nodes[nodes.node_type == node_type] for node_type in ("user", "item")
    )
    assert sorted(users.index) == sorted({*attempts.student})
    assert sorted(items.index) == sorted({*attempts.question})
    assert items[["next_items", "chances"]].isna().all(axis=None)
    assert len(outcome.written("recommendations")) == sum(map(len, users.next_items))
    if attempts.empty:
        return

    probs = 1 / (1 + np.exp(-np.stack(users.vector) @ np.stack(items.vector).T))
    pair_indices = users.index.get_indexer(attempts.student), items.index.get_indexer(
        attempts.question
    )
    is_attempted = np.zeros(probs.shape, bool)
    is_attempted[pair_indices] = True
    for user, *probs_and_mask in zip(
        users.itertuples(), probs, is_attempted, strict=True
    ):
        selected = items.index.get_indexer(user.next_items)
        assert_nearest_to_target(selected, user.chances, *probs_and_mask, 10, 0.7)

    training = attempts[~attempts.is_target]
    targets = attempts[attempts.is_target]
    auroc = pairwise_auroc(
        targets.correct, probs[pair_indices][attempts.is_target].round(12)
    )
    assert outcome.written("validation").auroc.item() == pytest.approx(auroc)
    if len(targets) >= 300:
        baseline = targets.question.map(training.groupby("question").correct.mean())
        assert (
            auroc
            > pairwise_auroc(targets.correct, baseline.fillna(training.correct.mean()))
            + 0.02
        )


@pytest.mark.parametrize(("k", "wished", "shard_size"), [(5, 0.7, 200), (90, 1.0, 400)])
def test_sharded_search_matches_brute_force(strained_spark, k, wished, shard_size):
    rng = np.random.default_rng(k)
    user_vectors = rng.normal(size=(450, 3))
    item_vectors = rng.normal(size=(700, 3))
    user_vectors[:150], item_vectors[:230], user_vectors[-1] = (
        user_vectors[0],
        item_vectors[0],
        0,
    )
    is_attempted = rng.random((450, 700)) < rng.choice([0, 0.2, 0.995, 1], (450, 1))
    item_ids = np.arange(700).astype(str)
    tables = (
        {"user_id": np.arange(450), "vector": matrix_to_lists(user_vectors)},
        {"item_id": item_ids, "vector": matrix_to_lists(item_vectors)},
        {
            "user_id": is_attempted.nonzero()[0],
            "item_id": item_ids[is_attempted.nonzero()[1]],
        },
    )
    input_dfs = (strained_spark.createDataFrame(pa.table(table)) for table in tables)
    actual = group_recommendations(
        recommend_items(*input_dfs, k, wished, shard_size)
    ).collect()
    recs_by_user = {
        user: (list(map(int, items)), probs) for user, items, probs in actual
    }
    for user, probs in enumerate(1 / (1 + np.exp(-user_vectors @ item_vectors.T))):
        assert_nearest_to_target(
            *recs_by_user.get(user, ([], [])), probs, is_attempted[user], k, wished
        )


def test_bounds_prune_most_candidate_pairs(monkeypatch):
    original_compare = recommendation._TopKCandidates._compare
    pair_counts = []

    def compare_spy(self, start, end, rows):
        pair_counts.append((end - start) * len(rows))
        original_compare(self, start, end, rows)

    monkeypatch.setattr(recommendation._TopKCandidates, "_compare", compare_spy)
    rng = np.random.default_rng(0)
    slots = np.arange(60_000)
    vectors = matrix_to_lists(
        rng.normal([1, 0, 0, 0], [0, 1, 0.2, 0.2], (len(slots), 4))
    )
    items = pa.table({"item_id": slots.astype(str), "slot": slots, "vector": vectors})
    users = {
        "user_id": np.arange(200),
        "vector": matrix_to_lists(rng.normal([0, 1, 0, 0], [1, 0, 0.3, 0.3], (200, 4))),
        "to_beat": np.full(200, np.inf),
        "tried": pa.nulls(200, pa.list_(pa.int64())),
    }
    scales = np.array([1, 1, 0.3, 0.3])
    assert (
        len(recommendation._search_shard(scales, 10, 0.7, items, pa.table(users)))
        == 2000
    )
    assert sum(pair_counts) < 0.05 * 200 * len(slots)
