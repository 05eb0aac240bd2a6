"""Stream deduplication, with a map-side pass to avoid skew from heavily duplicated keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(
    stream_df: DataFrame, keys: Sequence[str], version_col: str | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch, choosing the highest ``version_col`` if given.

    Stateful operators other than aggregations shuffle every input row to the task that owns its
    key. This provides the map-side combine that they lack.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered_batch = batch.sort_by(version_col) if version_col else batch
            indexed_keys = pa.table(ordered_batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "max")]
            )
            yield ordered_batch.take(last_indices["_row_max"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key when it is first seen, dropping duplicates however late they arrive."""
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(list(keys))
