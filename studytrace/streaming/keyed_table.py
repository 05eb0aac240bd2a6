"""A merge-on-read Parquet table that supports upserts from micro-batches.

Each batch writes only its changed rows to a separate directory, and readers take each key's row
from the latest batch. A directory is visible only once it is complete, and a batch reads only from
earlier batches, so retrying a batch after a failure is idempotent.

A full snapshot is written every ``snapshot_interval`` batches, so a reader opens at most that many
directories.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytrace.sources.folders import Folder
from studytrace.sources.scratch import workspace

TOMBSTONE_COLUMN = "_removed"
_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with the given ``schema`` and ``keys`` as its primary key."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    snapshot_interval: int = 20

    def __post_init__(self) -> None:
        if self.snapshot_interval < 2:
            raise ValueError("snapshot_interval must be at least 2.")

    def read(
        self,
        before_batch: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before_batch``.

        ``prefilter`` filters the stored row versions before the shuffle. If it keeps a version of a
        key, it must also keep all later versions.
        """
        table_schema = StructType.fromDDL(self.schema)
        paths = self._live_paths(before_batch)
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table_schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean, {_BATCH_COLUMN} bigint"
        )
        df = prefilter(reader.parquet(*paths))
        if len(paths) > 1:
            value_struct = F.struct(
                *(name for name in df.columns if name not in self.keys)
            )
            latest_df = df.groupBy(*self.keys).agg(
                F.max_by(value_struct, _BATCH_COLUMN).alias("latest")
            )
            df = latest_df.select(*self.keys, "latest.*")
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(table_schema.names)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df`` by key. A row with ``TOMBSTONE_COLUMN`` true deletes its key."""
        self._write(updates_df, batch_id, "changes")
        if (batch_id + 1) % self.snapshot_interval == 0:
            self._write(self.read(batch_id + 1), batch_id, "snapshot")

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add ``deltas_df``, which may have multiple rows per key, to the stored totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        keys = list(self.keys)
        with workspace(self.spark) as materialize:
            batch_sums_df = materialize(deltas_df.groupBy(keys).agg(*sum_exprs))
            stored_df = self.read(
                batch_id, lambda df: df.join(batch_sums_df, keys, "left_semi")
            )
            self.upsert(
                stored_df.unionByName(batch_sums_df).groupBy(keys).agg(*sum_exprs),
                batch_id,
            )

    def _write(self, df: DataFrame, batch_id: int, commit_type: str) -> None:
        name = f"batch-{batch_id:012d}-{commit_type}-{uuid.uuid4().hex[:8]}"
        folder = Folder(self.spark, self.path) / name
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.parquet(
            folder.path
        )
        if not folder.is_complete():
            folder.mark_complete()

    def _live_paths(self, before_batch: int | None) -> list[str]:
        """Return one complete directory per batch, from the newest back to the latest snapshot."""
        root, paths = Folder(self.spark, self.path), []
        upper_bound = math.inf if before_batch is None else before_batch
        for name in reversed(root.children(r"batch-\d{12}-(changes|snapshot)-\w+")):
            _, batch_id, commit_type, _ = name.split("-")
            if int(batch_id) < upper_bound and (root / name).is_complete():
                paths.append((root / name).path)
                upper_bound = 0 if commit_type == "snapshot" else int(batch_id)
        return paths
