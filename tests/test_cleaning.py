"""Test log preprocessing for model input and score postprocessing for submission."""

import pytest

from studytrace.plans.evaluation import postprocess_predictions
from studytrace.plans.model_inputs import preprocess_log
from studytrace.sources import tables
from studytrace.sources.outputs import find_latest_run
from tests.comparing import BOTH_LOGS_SQL, pairwise_auroc, rows
from tests.made_up import NAN, make_attempt, write_tables


def test_preprocessing_repairs_encodes_and_quarantines_rows(spark, tmp_path):
    # The malformed IDs are synthetic test data.
    train = [
        make_attempt(1, second=0),
        make_attempt(2, second=0),
        make_attempt(
            3, item_id=" a010001001", test_id="A090000009", second=20, tag=None
        ),
        make_attempt(4, item_id="Ａ010001001", test_id=None, second=50, tag=99),
        make_attempt(5, item_id="A020002001", second=-5, tag=3),
        make_attempt(6, user_id=None),
        make_attempt(7, item_id="A01"),
        make_attempt(8, correct=2),
        make_attempt(9, second=None),
    ]
    holdout = [
        make_attempt(1, item_id="A030003001", second=60),
        make_attempt(2, None, None, None, -1, None, None),
    ]
    data_dir = write_tables(
        tmp_path, {tables.TRAIN_ATTEMPTS: train, tables.HOLDOUT_ATTEMPTS: holdout}
    )
    preprocessed = preprocess_log(spark, data_dir, f"{tmp_path}/output")

    columns = "split attempt_id test_id tag item_code test_code tag_code position elapsed".split()
    assert rows(preprocessed.select(columns)) == [
        ("holdout", 1, "A030000003", 10, 0, 0, 1, 4, 10.0),
        ("holdout", 2, None, None, 0, 0, 0, 0, 0.0),
        ("train", 1, "A010000001", 10, 1, 1, 1, 1, 5.0),
        ("train", 3, "A010000001", 10, 1, 1, 1, 2, 20.0),
        ("train", 4, "A010000001", 10, 1, 1, 1, 3, 30.0),
        ("train", 5, "A020000002", 3, 2, 2, 2, 0, 0.0),
    ]
    assert rows(
        find_latest_run(spark, f"{tmp_path}/output")
        .read_table("set_aside")
        .drop("split")
    ) == [
        (2, "double_submit"),
        (6, "no_student"),
        (7, "no_question"),
        (8, "no_answer"),
        (9, "no_time"),
    ]


@pytest.mark.job("preprocess_log", on="small awkward empty")
def test_preprocessing_accounts_for_every_row(outcome):
    logs = outcome.sql(BOTH_LOGS_SQL)
    preprocessed = outcome.frame
    quarantined = outcome.written("set_aside")
    keys = [
        list(zip(df.split, df.attempt_id, strict=True))
        for df in (preprocessed, quarantined, logs)
    ]
    assert sorted(keys[0] + keys[1]) == sorted(keys[2])
    assert (preprocessed.correct == -1).sum() == (logs.correct == -1).sum()

    encoded = preprocessed.query("item_code > 0")
    items = encoded.drop_duplicates(["item_id", "item_code", "test_code", "tag_code"])
    assert items.sort_values("item_id").item_code.tolist() == list(
        range(1, len(items) + 1)
    )
    time_ordered = preprocessed.dropna(subset="user_id").sort_values(
        ["ts", "split", "attempt_id"], ascending=[True, False, True]
    )
    assert (
        time_ordered.position.tolist()
        == time_ordered.groupby("user_id").cumcount().tolist()
    )


def test_postprocessing_repairs_ensembles_and_imputes_scores(spark, tmp_path):
    scores = [
        *[(30, "a", 0.8), (30, "a", 0.8), (30, "b", 50.0), (30, "constant", 0.1)],
        *[(10, "a", NAN), (10, "b", 0.2), (10, "constant", 10.0)],
        *[(20, "a", None), (20, "b", -1.0), (20, "constant", 0.1)],
        *[(40, "a", 0.0), (40, "b", 1.0)],
    ]
    actual = rows(
        postprocess_predictions(
            spark, write_tables(tmp_path, {tables.MODEL_SCORES: scores})
        )
    )
    assert [row[2] for row in actual] == pytest.approx(
        [0.2, (0.2 + 2 / 3 + 0.5) / 3, 2 / 3, 0.5]
    )
    assert [row[:2] + row[3:] for row in actual[:3]] == [
        (0, 10, 0, 1, False),
        (1, 20, 0, 0, True),
        (2, 30, 1, 2, False),
    ]


@pytest.mark.job("postprocess_predictions", on="medium awkward empty")
def test_submission_has_one_row_per_scored_attempt(outcome):
    submission = outcome.written_csv("submission")
    assert submission.attempt_id.tolist() == sorted(
        set(outcome.sql("FROM model_scores").attempt_id)
    )
    assert submission.id.tolist() == list(range(len(submission)))
    assert submission.score.between(0, 1).all()


@pytest.mark.job("postprocess_predictions", on="medium")
def test_final_predictions_exceed_median_model_auroc(outcome):
    labelled = outcome.frame.merge(
        outcome.sql(
            "SELECT attempt_id, correct FROM holdout_attempts WHERE correct IN (0, 1)"
        )
    )
    median_auroc = outcome.expected("model_leaderboard").auroc.median()
    assert pairwise_auroc(labelled.correct, labelled.score) > median_auroc
