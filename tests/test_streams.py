"""Tests that streams match batch results across micro-batch sizes and after crash recovery."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from studytrace.plans import loading, streams
from studytrace.sources import tables
from studytrace.streaming import daily, feed, progress
from studytrace.streaming.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from studytrace.streaming.repeats import deduplicate_within_batches
from tests.comparing import rows
from tests.made_up import LOG_HEADER, START, add_file, make_attempt, frame

STREAM_INPUT_TABLES = {
    streams.stream_feed_ingest: [tables.ATTEMPT_FEED],
    streams.stream_paper_stats: [tables.ATTEMPT_FEED],
    streams.stream_rule_based_scores: [tables.ATTEMPT_FEED],
    streams.stream_daily_tag_rates: [tables.TRAIN_ATTEMPTS],
    streams.stream_student_progress: [tables.TRAIN_ATTEMPTS],
    streams.stream_study_sessions: [tables.TRAIN_ATTEMPTS],
    streams.stream_model_accuracy: [tables.MODEL_SCORES, tables.HOLDOUT_ATTEMPTS],
}


def delete_last_commit(output_dir) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_paper_ids_differing_only_after_nul_byte_are_distinct(
    spark, tmp_path, files_per_batch
):
    papers = ["A1", "A1\0", "A1\0x", "A1\0x"]
    initial_rows = [
        (n, *make_attempt(n, test_id=paper), START) for n, paper in enumerate(papers)
    ]
    add_file(tmp_path, tables.ATTEMPT_FEED, initial_rows)
    add_file(
        tmp_path,
        tables.ATTEMPT_FEED,
        [(9, *make_attempt(3, test_id="A1\0y", correct=0), START)],
    )
    stats_df = streams.stream_paper_stats(
        spark, str(tmp_path), files_per_batch=files_per_batch
    )
    assert rows(stats_df) == [
        *((paper, 1, 1, 1.0) for paper in papers[:3]),
        ("A1\0y", 1, 0, 0.0),
    ]


def test_late_attempt_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*seconds: float) -> list[tuple]:
        add_file(
            tmp_path,
            tables.TRAIN_ATTEMPTS,
            [make_attempt(int(second), second=second) for second in seconds],
        )
        df = streams.stream_study_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [
            ((start_ts - START) / timedelta(seconds=1), n)
            for _, start_ts, _, n, _ in rows(df)
        ]

    assert ingest_and_get_sessions(0, 3600, 5400.000001) == [
        (0, 1),
        (3600, 1),
        (5400.000001, 1),
    ]
    assert ingest_and_get_sessions(1800, -10) == [(-10, 4), (5400.000001, 1)]


def test_running_query_processes_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    add_file(tmp_path, tables.TRAIN_ATTEMPTS, [make_attempt(1)])
    job = daily.tag_rates(
        tables.TRAIN_ATTEMPTS.stream(spark, str(tmp_path)), str(tmp_path / "output")
    )
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            tables.TRAIN_ATTEMPTS,
            [make_attempt(2, correct=0)],
            modified=START,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert rows(job.read()) == [(START.date(), 10, 2, 1, 0.5)]


def test_keyed_table_handles_batch_replays_deletes_and_snapshots(spark, tmp_path):
    schema = "key string, n bigint"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_interval=2)
    table.add(frame(spark, schema, [("a", 1), ("a", 2), ("b", 5)]), 0)
    for _ in range(2):
        table.add(frame(spark, schema, [("a", 10), ("c", 1)]), 1)
    table.upsert(
        frame(spark, schema, [("b", 0)]).withColumn(TOMBSTONE_COLUMN, F.lit(True)), 2
    )
    (tmp_path / "batch-000000000003-snapshot-unfinished").mkdir()

    assert rows(table.read()) == [("a", 13), ("c", 1)]
    assert rows(table.read(before_batch=1)) == [("a", 3), ("b", 5)]
    assert not any("batch-000000000000" in path for path in table.read().inputFiles())


def test_later_batches_update_and_delete_snapshot_rows(spark, tmp_path):
    schema = "key string, n bigint"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_interval=4)
    for batch_id, key in enumerate("abcdab"):
        batch_df = frame(spark, schema, [(key, batch_id)])
        table.upsert(
            batch_df.withColumn(TOMBSTONE_COLUMN, F.lit(batch_id == 4)), batch_id
        )

    assert rows(table.read()) == [("b", 5), ("c", 2), ("d", 3)]
    dir_prefixes = {
        path.split("/")[-2].rpartition("-")[0] for path in table.read().inputFiles()
    }
    kinds = {3: "snapshot", 4: "changes", 5: "changes"}
    assert dir_prefixes == {
        f"batch-{number:012d}-{kind}" for number, kind in kinds.items()
    }


@pytest.mark.parametrize("build", [feed.paper_stats, progress.student_progress])
def test_small_batch_updates_state_only_for_its_keys(spark, tmp_path, build):
    def ingest_and_count_state_updates(ids: range, delivery_offset: int) -> int:
        feed_rows = [
            (delivery_offset + n, *make_attempt(n, n, test_id=str(n)), START)
            for n in ids
        ]
        add_file(tmp_path, tables.ATTEMPT_FEED, feed_rows)
        job = build(
            tables.ATTEMPT_FEED.stream(spark, str(tmp_path)), f"{tmp_path}/output"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert ingest_and_count_state_updates(range(0, 40_000, 2000), 0) == 20
    assert ingest_and_count_state_updates(range(1), 50_000) == 1
    [changes_dir] = (tmp_path / "output" / "table").glob("batch-*1-changes-*")
    assert spark.read.parquet(str(changes_dir)).count() == 1


def test_stream_reflects_reloaded_log_without_double_counting(spark, tmp_path):
    def load_and_count_attempts(n_lines: int) -> int:
        line = "3,A010001001,A010000001,1,2024-01-01 08:00:00,10"
        (tmp_path / "export.csv").write_text("\n".join([LOG_HEADER, *[line] * n_lines]))
        loading.load_answer_log(
            spark, str(tmp_path), f"{tmp_path}/train_attempts", "*.csv"
        )
        daily_rates_df = streams.stream_daily_tag_rates(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return daily_rates_df.first()["n_attempts"]

    assert load_and_count_attempts(2) == 2
    assert load_and_count_attempts(3) == 3


def test_deduplication_keeps_latest_row_per_key(spark):
    df = frame(
        spark, "key int, version int", [(n % 2, n * 7 % 1000) for n in range(1000)]
    )
    assert rows(deduplicate_within_batches(df.coalesce(1), ["key"], "version")) == [
        (0, 998),
        (1, 999),
    ]
