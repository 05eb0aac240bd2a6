"""Test CSV ingestion: quoting, line numbers, quarantine and type inference."""

import csv
import io
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studytrace.functions.csv import split_fields
from studytrace.plans import loading
from studytrace.plans.features import loaded_feature_rates
from studytrace.plans.reports import feature_exploration_report
from studytrace.sources import csv_lines
from studytrace.sources.outputs import find_latest_run
from studytrace.sources.tables import FEATURE_ROWS
from tests.comparing import rows
from tests.made_up import LOG_HEADER, frame

CSV_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('ab ,"\\é😀', max_size=5), min_size=1, max_size=4),
    min_size=20,
    max_size=40,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    records=CSV_RECORDS_STRATEGY,
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = frame(
        spark, "n int, line string", enumerate(buffer.getvalue().splitlines())
    )
    assert rows(lines_df.select("n", split_fields(F.col("line")))) == list(
        enumerate(records)
    )


def test_line_numbers_are_preserved_across_file_splits(strained_spark, tmp_path):
    line_counts = {"a.csv": 400, "b.csv": 1, "c.csv": 90}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "﻿" + "".join(f"{name} {n + 1}\r\n" for n in range(n_lines))
        )
    session = strained_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual = [
        (line_id, line_no, text)
        for line_id, _, line_no, text in rows(
            csv_lines.read_lines(session, str(tmp_path))
        )
    ]
    expected = [
        (n + 1, f"{name} {n + 1}")
        for name, n_lines in line_counts.items()
        for n in range(n_lines)
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_loading_is_independent_of_column_order(spark, tmp_path):
    record = ["3", "A010001001", "A010000001", "1", "2024-01-01 08:00:00", "10"]
    for name, step in {"forward.csv": 1, "backward.csv": -1}.items():
        lines = (",".join(fields[::step]) for fields in (LOG_HEADER.split(","), record))
        (tmp_path / name).write_text("\n".join(lines))
    log_df = loading.load_answer_log(spark, str(tmp_path), files="*.csv")
    assert [list(map(str, row[2:])) for row in rows(log_df)] == [record, record]


@pytest.mark.job("load_answer_log", on="small awkward")
def test_writes_sorted_log_and_quarantines_invalid_lines(outcome):
    part_files = sorted(Path(outcome.run.path("log")).glob("*.parquet"))
    stored = pd.concat(map(pd.read_parquet, part_files))
    assert stored.row_index.tolist() == list(range(len(outcome.frame)))

    lines = outcome.sql("FROM log_lines WHERE line_no <> 1 AND line_text <> ''")
    rejected = lines[~lines.line_id.isin(outcome.frame.attempt_id)]
    quarantine = outcome.written("quarantine")
    assert len(quarantine.merge(rejected)) == len(quarantine) == len(rejected)
    assert quarantine.reason.notna().all()


@pytest.mark.job("load_answer_log", on="awkward")
def test_quarantine_records_first_rejection_reason(outcome):
    reasons = (
        outcome.written("quarantine").groupby("file_name").reason.agg(set).to_dict()
    )
    assert reasons == {
        "dirty.csv": {"unclosed_quote", "field_count", "bad_number", "bad_time"},
        "wrong_case.csv": {"missing_column"},
        **dict.fromkeys(
            ["headless.csv", "null_header.csv", "open_header.csv"], {"no_header"}
        ),
    }


@pytest.mark.job("load_feature_table", on="awkward")
def test_merges_feature_files_with_inferred_schema(outcome):
    loaded_df = outcome.run.read_table("features")
    assert loaded_df.columns == [
        *("line_id", "unnamed", "Room", "a.b`c", "big", "line_id_"),
        *("retry", "room_", "spare", "time", "unused", "userID"),
    ]
    assert rows(loaded_df.select("userID", "time", "retry", "room_", "big")) == [
        (1, 2.5, 0.0, "101", 1.0),
        (2, -500.0, 1.0, "102", 2.0**63),
        (3, None, None, None, None),
        (4, None, 2.0, " 103", None),
    ]
    assert sorted(outcome.written("quarantine").reason) == [
        "field_count",
        "no_header",
        "no_header",
        "unclosed_quote",
    ]

    conformed_df = FEATURE_ROWS.conform(loaded_df)
    assert ", ".join(map(" ".join, conformed_df.dtypes)) == FEATURE_ROWS.schema
    assert rows(conformed_df.select("user_id", "retry", "wday"))[-1] == (4, 2, None)


def test_invalid_values_are_skipped_individually_and_reported(spark, tmp_path):
    lines = ["answerCode,wday", "0,2", "1,2.0", "1,2.0", "1,n/a", "1,2.5"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    rates_df = loaded_feature_rates(spark, str(tmp_path), f"{tmp_path}/output", "*.csv")
    assert rows(rates_df.drop("lo", "hi")) == [("wday", 2, 3, pytest.approx(2 / 3))]
    cast_failures_df = find_latest_run(spark, f"{tmp_path}/output").read_table(
        "misfits"
    )
    assert rows(cast_failures_df) == [("wday", 2, "2.5")]


def test_feature_report_preserves_source_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("answerCode,room.no\n1,B12")
    loading.load_feature_table(
        spark, str(tmp_path), f"{tmp_path}/feature_rows", "*.csv"
    )
    feature_exploration_report(spark, str(tmp_path), f"{tmp_path}/report")
    report = find_latest_run(spark, f"{tmp_path}/report")
    column_names = [name for _, name, _ in rows(report.read_table("columns"))]
    assert column_names == ["line_id", "answerCode", "room.no"]
    assert rows(report.read_table("preview")) == [(0, 2, 1, "B12")]


def test_profile_handles_extreme_and_non_numeric_values(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "answerCode,x\n0,1.5e308\n1.0,1.7e308\n1,1e999\n0,n/a\n1,"
    )
    profile_df = loading.feature_file_profile(
        spark, str(tmp_path), f"{tmp_path}/output", "*.csv"
    )
    *stats, preview = rows(profile_df)[1]
    assert stats == [
        "x",
        4,
        2,
        1.5e308,
        1.7e308,
        pytest.approx(1.6e308),
        pytest.approx(1),
    ]
    assert preview == ["1.5e308", "1.7e308", "1e999", "n/a", None]
    preview_df = find_latest_run(spark, f"{tmp_path}/output").read_table("preview")
    assert [x for _, _, x in rows(preview_df)] == preview
