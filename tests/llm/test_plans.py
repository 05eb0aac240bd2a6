"""The shape of the corpus jobs' physical plans."""

import re
from functools import partial

import pytest

from studytrace.llm import jobs
from studytrace.session import run_concurrently
from tests.recording import recorded_plans


@pytest.fixture(scope="module")
def plans(strained_spark, data_dirs) -> dict[str, str]:
    """All that each job executes, in a session that broadcasts nothing of its own accord."""

    def executed(job) -> tuple[str, str]:
        with recorded_plans(strained_spark) as recorded:
            job(strained_spark, data_dirs["small"]).toArrow()
        return job.__name__, "\n".join(recorded)

    return dict(
        run_concurrently(strained_spark, [partial(executed, job) for job in jobs.JOBS])
    )


def test_no_job_has_a_cross_join(plans):
    crossed = re.compile("CartesianProduct|BroadcastNestedLoopJoin")
    assert [
        name for name, plan in plans.items() if not plan or crossed.search(plan)
    ] == []


def test_mixing_needs_no_python_worker(plans):
    assert not re.search("Python|InArrow|InPandas", plans["source_mix"])


@pytest.mark.parametrize(
    "name",
    "quality_scores toxicity_scores document_fingerprints near_duplicates source_mix token_digests "
    "importance_sample".split(),
)
def test_a_job_that_needs_no_language_does_not_read_it(plans, name):
    assert not re.search(r"FileScan parquet \[[^]]*\blang#", plans[name])
