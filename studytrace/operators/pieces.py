"""Range partitioning of skewed groups into contiguous pieces that each fit in one task.

Split points come from a bounded sample and use the full sort key, so a group is split evenly even
if most of its rows share one timestamp. They are fixed before rows are assigned, which keeps the
assignment deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from studytrace.functions.values import sort_fields
from studytrace.session import max_task_rows, shuffle_partitions

PIECE = "_piece"

# Groups with fewer rows than this are not split, regardless of their share of the table.
MIN_HOT_ROWS_SETTING = "spark.studytrace.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 50_000
MAX_PIECES = 100_000
_PIECES_PER_TASK = 4
_SAMPLES_PER_PIECE = 64
_TAILS_PER_PIECE = 4
_MAX_PUSHED_KEYS = 1000


def ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order``, ascending with nulls last."""
    return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))


@dataclass(frozen=True, eq=False)
class Pieces:
    """Range partition boundaries for a table's skewed groups.

    ``cuts`` holds the split points: the first sort key of every piece except the first. For each
    split point, ``tails`` holds the sort key at which the preceding piece's tail begins.
    """

    spark: SparkSession
    keys: Sequence[str]
    order: Sequence[str]
    sort_key: Column
    sort_key_type: StructType
    cuts: pa.StructArray
    tails: pa.StructArray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        tail_rows: int = 0,
        n_rows: int | None = None,
    ) -> "Pieces | None":
        """Choose up to about ``MAX_PIECES`` split points, or return None if none are needed.

        Each tail spans ``tail_rows`` sampled rows, so it has at least that many in the full table.
        Counts the table unless ``n_rows`` is given.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        min_hot_rows = int(
            spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
        )
        rows_per_task = max(
            min(n_rows / shuffle_partitions(spark), max_task_rows(spark)), min_hot_rows
        )
        stride = max(_SAMPLES_PER_PIECE, _TAILS_PER_PIECE * tail_rows)
        rows_per_piece = max(
            rows_per_task / _PIECES_PER_TASK, n_rows / MAX_PIECES, stride
        )
        if n_rows <= max(min_hot_rows, rows_per_piece):
            return None
        sort_key = F.struct(*keys, *sort_fields(order))
        window = ordered_window(keys, order)
        sample = _sample_large_groups(df, window, stride / rows_per_piece, min_hot_rows)
        boundaries = _compute_boundaries(sample, window, sort_key, stride, tail_rows)
        cuts, tails = (
            column.combine_chunks() for column in boundaries.toArrow().columns
        )
        if not cuts:
            return None
        return cls(
            spark, keys, order, sort_key, boundaries.schema["cut"].dataType, cuts, tails
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``PIECE``, the number of split points at or before each row, using binary search.

        Each search step is a projection with its own array of candidate pivots. Don't filter on
        the result, since predicate pushdown would inline all steps into one expression.
        """
        piece = F.col(PIECE)
        assigned = df.withColumns({PIECE: F.lit(0), "_sort_key": self.sort_key})
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self._as_array(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            next_bit = F.when(F.get(pivots, piece) <= F.col("_sort_key"), 1).otherwise(
                0
            )
            assigned = assigned.withColumn(PIECE, 2 * piece + next_bit)
        return assigned.drop("_sort_key")

    def is_in_tail(self) -> Column:
        """Return whether an assigned row is in the tail preceding a split point."""
        return self.sort_key >= F.get(self._as_array(self.tails), PIECE)

    def run_columns(self, subgroup_cols: Sequence[str]) -> tuple[str, ...]:
        """Return the key columns of the shortest contiguous runs that keep subgroups intact.

        Each subgroup is itself contiguous if ``subgroup_cols`` is a prefix of the order columns.
        """
        is_prefix = list(subgroup_cols) == list(self.order[: len(subgroup_cols)])
        return (*self.keys, *subgroup_cols) if is_prefix else tuple(self.keys)

    def rows_of_cut_runs(self, df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
        """Return the rows that match a split point on ``run_keys``, as given by ``run_columns``."""
        if not run_keys:
            return df
        hot_keys = self.cuts.field(run_keys[0]).unique()
        if pa.types.is_integer(hot_keys.type) and len(hot_keys) <= _MAX_PUSHED_KEYS:
            # Unlike the join, a filter is pushed down, so the scan can skip data with no hot keys.
            df = df.filter(
                F.col(run_keys[0]).isin(hot_keys.drop_null().to_pylist())
                | F.isnull(run_keys[0])
            )
        cuts = self.spark.createDataFrame(
            pa.Table.from_struct_array(self.cuts), self.sort_key_type
        )
        join_condition = [df[name].eqNullSafe(cuts[name]) for name in run_keys]
        return df.join(F.broadcast(cuts), join_condition, "left_semi")

    def _as_array(self, sort_keys: pa.StructArray) -> Column:
        """Return a constant array as a scalar subquery, which keeps the query plan small."""
        one_row = pa.table(
            {"sort_keys": pa.ListArray.from_arrays([0, len(sort_keys)], sort_keys)}
        )
        schema = StructType().add("sort_keys", ArrayType(self.sort_key_type))
        return self.spark.createDataFrame(one_row, schema).scalar()


def _sample_large_groups(
    df: DataFrame, window: WindowSpec, fraction: float, min_rows: int
) -> DataFrame:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample = df.sample(fraction, seed=0).withColumn(
        "_sampled", F.count("*").over(full_window)
    )
    return sample.filter(F.col("_sampled") > fraction * min_rows)


def _compute_boundaries(
    sample: DataFrame, window: WindowSpec, sort_key: Column, stride: int, tail_rows: int
) -> DataFrame:
    """Return sorted ``cut`` and ``tail`` start keys, one pair every ``stride`` rows of a group."""
    tail_start = F.lag(sort_key, tail_rows).over(window)
    boundary = F.struct(sort_key.alias("cut"), tail_start.alias("tail"))
    return (
        sample.select(
            boundary.alias("boundary"), F.row_number().over(window).alias("nth")
        )
        .filter((F.col("nth") > 1) & (F.col("nth") % stride == 1))
        .agg(F.sort_array(F.collect_list("boundary")).alias("boundaries"))
        .select(F.inline("boundaries"))
    )
