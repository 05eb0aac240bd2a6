"""Shared fixtures for Spark sessions, data directories and job results."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from inspect import signature
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from studytrace import catalog
from studytrace.operators.pieces import MIN_HOT_ROWS_SETTING
from studytrace.session import get_session
from studytrace.sources.outputs import Run, find_latest_run
from studytrace.sources.tables import TABLES
from tests.comparing import run_duckdb_sql
from tests.made_up import make_edge_case_tables, write_tables
from tests.recording import recorded_plans


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The tests run many short queries, which don't benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session with skew handling forced, auto-broadcast disabled and a DST time zone.

    This exercises the large-table code paths on small test data.
    """
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ())
        ),
    }


@dataclass(frozen=True)
class JobResult:
    """A job's executed query plans, returned table and published output."""

    job: str
    data_dir: str
    output_dir: str
    plans: list[str]
    table: pa.Table
    run: Run | None

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def sql(self, query: str) -> pd.DataFrame:
        """Query the job's input tables with DuckDB."""
        return run_duckdb_sql(query, self.data_dir).to_pandas()

    def expected(self, job_name: str) -> pd.DataFrame:
        """Run the reference SQL for ``job_name`` on the same input."""
        return self.sql(catalog.load_reference_queries()[job_name])

    def written(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.run.path(name))

    def written_csv(self, name: str) -> pd.DataFrame:
        part_files = sorted(Path(self.run.path(name)).glob("*.csv"))
        return pd.concat(
            (pd.read_csv(path, float_precision="round_trip") for path in part_files),
            ignore_index=True,
        )


@pytest.fixture(scope="session")
def outcomes(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    strained_spark: SparkSession,
    data_dirs: dict[str, str],
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[str, Future]:
    """Run the job/dataset pairs required by the selected tests concurrently, once each.

    For the edge-case dataset (``awkward``), every executed query plan is recorded.
    """
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(case: str) -> JobResult:
        job_name, dataset = case.split("/")
        job = catalog.discover_jobs()[job_name]
        output_dir = str(output_root / case)
        job_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in signature(job).parameters
            else {}
        )
        with (
            recorded_plans(spark) if dataset == "awkward" else nullcontext([])
        ) as plans:
            result_df = job(
                strained_spark if dataset == "awkward" else spark,
                data_dirs[dataset],
                **job_kwargs,
            )
            table = result_df.toArrow()
            latest_run = find_latest_run(spark, output_dir)
        return JobResult(
            job_name, data_dirs[dataset], output_dir, plans, table, latest_run
        )

    cases = [
        item.callspec.params["outcome"]
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {case: pool.submit(run_job, case) for case in dict.fromkeys(cases)}


@pytest.fixture
def outcome(request: pytest.FixtureRequest, outcomes: dict[str, Future]) -> JobResult:
    """The outcome of a job, chosen with ``@pytest.mark.job("name", on="small awkward")``."""
    return outcomes[request.param].result()


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    for mark in metafunc.definition.iter_markers("job"):
        cases = [
            f"{job_name}/{dataset}"
            for job_name in mark.args
            for dataset in mark.kwargs["on"].split()
        ]
        metafunc.parametrize("outcome", cases, indirect=True)
