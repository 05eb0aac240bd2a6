"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of
files. Jobs can also be chained: when a job that loads, merges or masks a table is given
``<data_dir>/<name>`` as its output directory, downstream jobs read the table from that output.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from studytrace.sources.folders import Folder
from studytrace.sources.outputs import Run, find_latest_run

# Default maxFilesPerTrigger, which limits the micro-batch size when processing a backlog.
FILES_PER_BATCH = 1000

ATTEMPT_FIELDS = {
    "user_id": "bigint",
    "item_id": "string",
    "test_id": "string",
    "correct": "int",
    "ts": "timestamp_ntz",
    "tag": "int",
}
_ATTEMPT_SCHEMA = "attempt_id bigint, " + ", ".join(
    map(" ".join, ATTEMPT_FIELDS.items())
)
_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"


@dataclass(frozen=True, eq=False)
class Table:
    """An input table in a data directory.

    ``written_as`` is the table's name in the output of an upstream job. ``written_names`` maps
    declared column names to their upstream names, where they differ.
    """

    name: str
    schema: str
    written_as: str | None = None
    written_names: Mapping[str, str] = field(default_factory=dict)

    def supplier(self, spark: SparkSession, data_dir: str) -> Run | None:
        """Return the table's upstream run, if any. It takes precedence over plain Parquet files."""
        return (
            find_latest_run(spark, f"{data_dir}/{self.name}")
            if self.written_as
            else None
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        if upstream_run := self.supplier(spark, data_dir):
            return self.conform(upstream_run.read_table(self.written_as))
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return spark.read.parquet(self._path(spark, data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 0
    ) -> DataFrame:
        """Read the same files as ``read``, as a streaming source."""
        if upstream_run := self.supplier(spark, data_dir):
            path = upstream_run.path(self.written_as)
            schema = self.as_stored(spark, data_dir).schema
            return self.conform(stream_parquet(spark, path, schema, files_per_batch))
        name = f"{self.name}.parquet"
        # The streaming file source accepts a single file only as a glob pattern.
        pattern = f"{{{name}}}" if (Folder(spark, data_dir) / name).is_file() else name
        return stream_parquet(
            spark, f"{data_dir}/{pattern}", self.schema, files_per_batch
        )

    def version(self, spark: SparkSession, data_dir: str) -> str:
        """Return a hash of the file metadata, without opening any files.

        The hash changes when a file is added, removed or rewritten.
        """
        files_df = spark.read.format("binaryFile").load(self._path(spark, data_dir))
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(F.zeroifnull(digest))).first()[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema. Missing columns and uncastable values become null."""
        return df.select([cast_col.alias(name) for name, _, cast_col in self._fit(df)])

    def misfits(self, df: DataFrame) -> DataFrame:
        """Return a count and an ``example`` of the values ``conform`` can't cast, per column.

        Columns with no cast failures are omitted.
        """
        failure_cols = [
            F.when(cast_col.isNull(), source_col.cast("string")).alias(name)
            for name, source_col, cast_col in self._fit(df)
        ]
        failures_df = (
            df.select(failure_cols).unpivot([], None, "column_name", "value").dropna()
        )
        agg_exprs = F.count("*").alias("n_values"), F.min("value").alias("example")
        return failures_df.groupBy("column_name").agg(*agg_exprs)

    def _path(self, spark: SparkSession, data_dir: str) -> str:
        upstream_run = self.supplier(spark, data_dir)
        return (
            upstream_run.path(self.written_as)
            if upstream_run
            else f"{data_dir}/{self.name}.parquet"
        )

    def _fit(self, df: DataFrame) -> Iterator[tuple[str, Column, Column]]:
        """Yield each field's name, its source column, and that column cast to the declared type."""
        source_types = dict(df.dtypes)
        for target_field in StructType.fromDDL(self.schema):
            source_name = self.written_names.get(target_field.name, target_field.name)
            source_col = parsed_col = (
                F.col(source_name) if source_name in source_types else F.lit(None)
            )
            if isinstance(target_field.dataType, IntegralType):
                # Accept whole numbers such as 2 or 2.0, but reject fractional values.
                if source_types.get(source_name) == "string":
                    parsed_col = source_col.try_cast("decimal(38,18)")
                if source_types.get(source_name) in ("string", "double"):
                    parsed_col = F.when(parsed_col % 1 == 0, parsed_col)
            yield target_field.name, source_col, parsed_col.try_cast(
                target_field.dataType
            )


TRAIN_ATTEMPTS = Table("train_attempts", _ATTEMPT_SCHEMA, written_as="log")
HOLDOUT_ATTEMPTS = Table("holdout_attempts", _ATTEMPT_SCHEMA, written_as="log")
ATTEMPT_FEED = Table(
    "attempt_feed", f"delivery_id bigint, {_ATTEMPT_SCHEMA}, received_at timestamp_ntz"
)
MODEL_SCORES = Table(
    "model_scores", "attempt_id bigint, model_name string, score double"
)
FEATURE_ROWS = Table(
    "feature_rows",
    "row_id bigint, user_id bigint, test_id string, correct int, time_sec double, time_class int, "
    "user_lvl double, test_lvl_cat int, wday int, month_no int, retry int",
    written_as="features",
    # A loaded table keeps the column names from the export's header.
    written_names={
        "row_id": "line_id",
        "user_id": "userID",
        "test_id": "testId",
        "correct": "answerCode",
        "time_sec": "time",
        "month_no": "month",
    },
)
LOG_LINES = Table("log_lines", _LINE_SCHEMA)
FEATURE_LINES = Table("feature_lines", _LINE_SCHEMA)

TABLES = (
    TRAIN_ATTEMPTS,
    HOLDOUT_ATTEMPTS,
    ATTEMPT_FEED,
    MODEL_SCORES,
    FEATURE_ROWS,
    LOG_LINES,
    FEATURE_LINES,
)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and holdout logs."""
    return TRAIN_ATTEMPTS.read(spark, data_dir), HOLDOUT_ATTEMPTS.read(spark, data_dir)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int = 0
) -> DataFrame:
    """Stream Parquet files, including those the default one-week ``maxFileAge`` would skip."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option(
        "maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH
    ).parquet(path)
