"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from studytrace import plans
from studytrace.plans import (
    curves,
    evaluation,
    features,
    graph,
    loading,
    model_inputs,
    prediction,
    profiling,
    rates,
    reports,
    streams,
    trends,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    profiling,
    reports,
    rates,
    trends,
    curves,
    features,
    model_inputs,
    graph,
    prediction,
    evaluation,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function defined in a ``plans`` module."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB query that defines the expected result for each job that has one."""
    files = sorted(resources.files(plans).joinpath("sql").iterdir(), key=str)
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
