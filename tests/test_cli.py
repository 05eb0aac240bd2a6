"""Test the command-line interface."""

import re

import pytest

from studytrace import catalog, cli
from studytrace.plans.rates import user_stats
from studytrace.sources.outputs import find_latest_run
from tests.comparing import rows
from tests.made_up import LOG_HEADER


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert (
        set(catalog.load_reference_queries())
        <= set(catalog.discover_jobs())
        <= set(help_tokens)
    )


def test_passes_options_to_job_and_writes_result(spark, data_dirs, tmp_path, capsys):
    cli.main(
        ["log_preview", data_dirs["small"], "--n", "2", "--output-dir", str(tmp_path)]
    )
    assert "row_index" in capsys.readouterr().out
    assert find_latest_run(spark, str(tmp_path)).read_table("result").count() == 4


def test_passes_rolling_window_sizes_to_job(spark, data_dirs, capsys):
    cli.main(
        ["learning_curves", data_dirs["small"], "--sizes", "5", "30", "--show", "1"]
    )
    assert re.findall(r"rate_\d+", capsys.readouterr().out) == ["rate_5", "rate_30"]


def test_passes_output_dir_to_job_that_writes_tables(spark, data_dirs, tmp_path):
    cli.main(
        [
            "build_sequences",
            data_dirs["small"],
            "--max-length=3",
            "--show=0",
            f"--output-dir={tmp_path}",
        ]
    )
    sequences = find_latest_run(spark, str(tmp_path)).read_table("sequences").toPandas()
    assert (
        sequences.answers.map(len).tolist() == sequences.n_rows.clip(upper=3).tolist()
    )


def test_ingested_log_is_readable_by_downstream_jobs(spark, tmp_path):
    lines = [
        f"3,A010001001,A010000001,{answer},2024-01-01 08:00:00,10" for answer in (0, 1)
    ]
    (tmp_path / "export.csv").write_text("\n".join([LOG_HEADER, *lines]))
    data_dir = tmp_path / "tables"
    cli.main(
        [
            "load_answer_log",
            str(tmp_path),
            "--files=*.csv",
            f"--output-dir={data_dir}/train_attempts",
        ]
    )
    assert rows(user_stats(spark, str(data_dir))) == [(3, 2, 1, 0.5)]


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="no input at .*train_attempts.parquet"):
        cli.main(["user_stats", str(tmp_path)])
