"""Command-line interface: ``python -m studytrace.llm <job> <data_dir> [options]``."""

from studytrace.cli import main
from studytrace.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS}, program="studytrace.llm")
