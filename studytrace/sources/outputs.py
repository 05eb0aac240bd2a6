"""Atomic publishing of job outputs.

Each run of a job writes its tables to a numbered subdirectory of the output directory and marks it
complete at the end. Readers use the latest complete run. A rerun therefore replaces the previous
output atomically, an interrupted run leaves the previous output readable, and a job can read its
previous output while writing the next. Superseded runs are left to the storage retention policy.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studytrace.session import run_concurrently
from studytrace.sources.folders import Folder
from studytrace.sources.scratch import new_scratch_dir

logger = logging.getLogger(__name__)

_RUN_NAME_PATTERN = r"run-\d{8}-\w+"
_CSV_OPTIONS: Mapping[str, object] = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Run:
    """The output tables of one job run. Write methods return the data read back from storage."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by))
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written_df.select(df.columns) if partition_by else written_df

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, so that small ones share the cluster."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        written_dfs = run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, written_dfs, strict=True))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV, with a header in every file."""
        df.write.options(**_CSV_OPTIONS).csv(self.path(name))
        # With the default nullValue, a quoted empty string would also be read as null.
        reader = self.spark.read.schema(df.schema).options(
            **_CSV_OPTIONS, nullValue="\0"
        )
        return reader.csv(self.path(name))

    def write_text(self, name: str, lines_df: DataFrame) -> DataFrame:
        """Write a single string column as lines of text."""
        lines_df.write.text(self.path(name))
        return self.spark.read.text(self.path(name))

    def record_source(self, version: str) -> None:
        """Write a marker recording the ``version`` of this run's source table."""
        self._source_note(version).mark_complete()

    def was_made_from(self, version: str) -> bool:
        return self._source_note(version).is_complete()

    def _source_note(self, version: str) -> Folder:
        return Folder(self.spark, self.path(f"_made-from-{version}"))


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[Run]:
    """Open the next run of ``output_dir``, or of a fresh folder under ``spark.checkpoint.dir``."""
    output_root = Folder(spark, output_dir or new_scratch_dir(spark, "output"))
    run_number = 1 + max(
        (int(name.split("-")[1]) for name in output_root.children(_RUN_NAME_PATTERN)),
        default=0,
    )
    run_folder = output_root / f"run-{run_number:08d}-{uuid.uuid4().hex[:8]}"
    yield Run(spark, run_folder.path)
    run_folder.mark_complete()
    logger.info("Wrote %s", run_folder.path)


def find_latest_run(
    spark: SparkSession, output_dir: str | None, having: str = ""
) -> Run | None:
    """Return the latest complete run in ``output_dir``, or ``None`` if there is none.

    If ``having`` is set, only runs that contain that table are considered.
    """
    if output_dir is None:
        return None
    output_root = Folder(spark, output_dir)
    folders = (
        output_root / name for name in reversed(output_root.children(_RUN_NAME_PATTERN))
    )
    candidates = (
        folder
        for folder in folders
        if folder.is_complete() and (folder / having).exists()
    )
    return next((Run(spark, folder.path) for folder in candidates), None)
