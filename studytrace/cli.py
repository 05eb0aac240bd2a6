"""Command-line interface: ``python -m studytrace <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from studytrace import catalog
from studytrace.session import get_session
from studytrace.sources.outputs import publish


def build_parser(
    jobs: Mapping[str, catalog.Job], program: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("--output-dir", help="the folder to write to")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        _spark, _data_dir, *options = inspect.signature(job).parameters.values()
        for parameter in options:
            if parameter.name != "output_dir":
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Literal:
        subparser.add_argument(flag, choices=get_args(annotation), **default_kwargs)
    elif get_origin(annotation) is Sequence:
        subparser.add_argument(
            flag, type=get_args(annotation)[0], nargs="+", **default_kwargs
        )
    else:
        subparser.add_argument(
            flag,
            type=annotation if annotation in (int, float) else str,
            **default_kwargs,
        )


def _run_job(
    job: catalog.Job, data_dir: str, output_dir: str | None, **options: object
) -> DataFrame:
    """Run a job and return its result.

    If ``output_dir`` is set and the job doesn't write its own output, publish a ``result`` table.
    """
    spark = get_session()
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **options)
    if not output_dir:
        return job(spark, data_dir, **options)
    with publish(spark, output_dir) as run:
        return run.write_table("result", job(spark, data_dir, **options))


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, catalog.Job] | None = None,
    program: str = "studytrace",
) -> None:
    """Run one of ``jobs`` (default: all catalog jobs) and print the first rows of its result."""
    jobs = jobs or catalog.discover_jobs()
    options = vars(build_parser(jobs, program).parse_args(argv))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("studytrace").setLevel(logging.INFO)
    try:
        result = _run_job(jobs[name], **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"{name}: no input at {error.getMessageParameters()['path']}"
        ) from None
    if rows_to_show:
        result.orderBy(result.columns).show(rows_to_show, truncate=40)
