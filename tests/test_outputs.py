"""Test job outputs, including behaviour on interrupted runs and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from studytrace import catalog
from studytrace.plans import loading
from studytrace.sources import scratch, tables
from studytrace.sources.outputs import find_latest_run, publish
from tests.comparing import BOTH_LOGS_SQL, assert_same_table, rows, run_duckdb_sql
from tests.made_up import (
    LOG_HEADER,
    START,
    add_file,
    make_attempt,
    make_edge_case_tables,
    frame,
    write_tables,
)


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    def publish_rows(n_rows: int, after_write=lambda: None) -> None:
        with publish(spark, str(tmp_path)) as run:
            run.write_table("numbers", spark.range(n_rows))
            after_write()

    def count_published_rows() -> int:
        return find_latest_run(spark, str(tmp_path)).read_table("numbers").count()

    (tmp_path / "run-notes.txt").write_text("not a run")
    assert find_latest_run(spark, str(tmp_path)) is None
    publish_rows(1)
    with pytest.raises(ZeroDivisionError):
        publish_rows(2, after_write=lambda: 1 / 0)
    assert count_published_rows() == 1
    publish_rows(3)
    assert count_published_rows() == 3
    assert (tmp_path / "run-notes.txt").exists()


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    values = [(' a,"b" \\', 0.1 + 0.2), ("", 1e-300), (None, None), ("é😀", -2.5)]
    df = frame(spark, "text string, number double", values)
    with publish(spark, str(tmp_path)) as run:
        assert rows(run.write_csv("values", df)) == rows(df)


def test_materialize_writes_to_shared_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        scratch.shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("job", [loading.merge_log_updates, loading.refresh_item_stats])
def test_handles_overlapping_out_of_order_feed_batches(spark, tmp_path, data_dirs, job):
    rows_by_table = make_edge_case_tables()
    feed = sorted(rows_by_table[tables.ATTEMPT_FEED], key=lambda delivery: delivery[0])
    for name, batch in {"newer": feed[250:], "older": feed[:300]}.items():
        data_dir = write_tables(
            tmp_path / name, {**rows_by_table, tables.ATTEMPT_FEED: batch}
        )
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert_same_table(
        result_df,
        run_duckdb_sql(
            catalog.load_reference_queries()[job.__name__], data_dirs["awkward"]
        ),
    )


def test_refresh_after_merge_matches_full_recompute(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", make_edge_case_tables())
    output_dir = f"{tmp_path}/output"
    columns = ["item_id", "n_after", "rate_after"]
    expected = run_duckdb_sql(
        catalog.load_reference_queries()["refresh_item_stats"], data_dir
    ).select(columns)
    loading.refresh_item_stats(spark, data_dir, output_dir)
    loading.merge_log_updates(spark, data_dir, f"{data_dir}/train_attempts")
    refreshed_df = loading.refresh_item_stats(spark, data_dir, output_dir)
    assert_same_table(refreshed_df.select(columns), expected.drop_null())


@pytest.mark.parametrize("job", [loading.merge_log_updates, loading.refresh_item_stats])
def test_rerun_includes_appended_log_rows(spark, tmp_path, job):
    rows_by_table = make_edge_case_tables()
    attempts = rows_by_table[tables.TRAIN_ATTEMPTS]
    data_dir = write_tables(
        tmp_path, {**rows_by_table, tables.TRAIN_ATTEMPTS: attempts[0::2]}
    )
    job(spark, data_dir, f"{tmp_path}/output")
    add_file(tmp_path, tables.TRAIN_ATTEMPTS, attempts[1::2])
    expected = run_duckdb_sql(catalog.load_reference_queries()[job.__name__], data_dir)
    assert_same_table(job(spark, data_dir, f"{tmp_path}/output"), expected)


def test_load_and_merge_can_alternate_in_same_output_dir(spark, tmp_path):
    def run_load(*user_ids: int) -> None:
        lines = [
            f"{user},A010001001,A010000001,0,2024-01-01 08:00:00,10"
            for user in user_ids
        ]
        (tmp_path / "export.csv").write_text("\n".join([LOG_HEADER, *lines]))
        loading.load_answer_log(
            spark, str(tmp_path), f"{tmp_path}/train_attempts", "*.csv"
        )

    def run_merge() -> list[tuple]:
        merged_df = loading.merge_log_updates(
            spark, str(tmp_path), f"{tmp_path}/train_attempts"
        )
        return rows(merged_df.select("attempt_id", "correct", "origin"))

    add_file(
        tmp_path,
        tables.ATTEMPT_FEED,
        [(1, *make_attempt(2), START), (2, *make_attempt(9), START)],
    )
    run_load(1)
    assert run_merge() == run_merge() == [(2, 1, "updated"), (9, 1, "inserted")]
    run_load(1, 2)
    assert run_merge() == [(2, 1, "updated"), (3, 0, "kept"), (9, 1, "inserted")]


def test_workspace_is_deleted_on_exit(spark):
    with scratch.workspace(spark) as materialize:
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).parents[1].exists()


@pytest.mark.job("feature_exploration_report", on="small awkward")
def test_feature_report_contains_columns_bin_edges_and_counts(outcome):
    assert outcome.written("columns").column_name.tolist() == list(
        outcome.sql("FROM feature_rows LIMIT 0")
    )
    quartiles = outcome.expected("time_quartiles")
    edges = sorted(outcome.written("time_quartile_edges").edge)
    assert edges == pytest.approx(sorted({*quartiles.lo, *quartiles.hi}))
    expected_counts = outcome.sql(
        "SELECT retry, count(*) FROM feature_rows WHERE retry NOTNULL GROUP BY 1 ORDER BY 2 DESC"
    )
    assert (
        outcome.written("retry_counts").to_numpy().tolist()
        == expected_counts.to_numpy().tolist()
    )
    assert sorted(outcome.written("time_class_hist").n_rows) == sorted(
        outcome.expected("time_class_hist").n_rows
    )


@pytest.mark.job("build_feature_table", on="awkward")
def test_feature_csv_matches_returned_rows(outcome):
    written, returned = (
        table.sort_values("attempt_id", ignore_index=True)
        for table in (outcome.written_csv("features"), outcome.frame)
    )
    pd.testing.assert_frame_equal(
        written, returned, check_dtype=False, check_exact=True
    )


@pytest.mark.job("build_memory_features", on="awkward")
def test_memory_features_are_partitioned_by_use(outcome):
    for partition, labels in {"training": "0, 1", "to_score": "-1"}.items():
        predicate = f"user_id IS NOT NULL AND correct IN ({labels})"
        expected = run_duckdb_sql(
            f"SELECT split, attempt_id FROM ({BOTH_LOGS_SQL}) WHERE {predicate}",
            outcome.data_dir,
        )
        assert_same_table(
            outcome.run.read_table(f"features/use={partition}").select(
                "split", "attempt_id"
            ),
            expected,
        )


@pytest.mark.job("mask_last_attempt", on="awkward")
def test_masked_log_does_not_leak_labels(outcome):
    assert_same_table(
        outcome.run.read_table("log"), outcome.table.drop_columns("hidden_answer")
    )
    hidden_answers = outcome.table.select(
        ["attempt_id", "user_id", "hidden_answer"]
    ).drop_null()
    assert rows(outcome.run.read_table("hidden_answers").drop("ts")) == rows(
        hidden_answers
    )


@pytest.mark.job("model_leaderboard", on="awkward")
def test_score_audit_accounts_for_all_rows(outcome):
    expected_sql = """
        SELECT model_name, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
            count(*) FILTER (is_valid AND copy > 1) AS n_repeated,
            count(*) FILTER (is_valid AND copy = 1 AND NOT is_known) AS n_unlabelled,
            count(*) FILTER (is_valid AND copy = 1 AND is_known) AS n_used
        FROM (
            SELECT model_name, (score BETWEEN 0 AND 1) IS TRUE AS is_valid,
                (correct IN (0, 1)) IS TRUE AS is_known,
                row_number() OVER (PARTITION BY attempt_id, model_name) AS copy
            FROM model_scores LEFT JOIN holdout_attempts USING (attempt_id)
        )
        GROUP BY model_name
    """
    assert_same_table(
        outcome.run.read_table("score_audit"),
        run_duckdb_sql(expected_sql, outcome.data_dir),
    )
