"""Row numbering and selection of first, last or middle rows. Sorts are ascending, nulls last."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions.values import sort_fields
from studytrace.operators.windows import Running, Total, with_window_columns

_SALT_BUCKETS = 256
# Up to this k, each input task emits too few rows to justify a second shuffle.
_SMALL_K_THRESHOLD = 4
# Maximum number of hot keys to broadcast. Any remaining group is too small to overload a task.
_MAX_SALTED_GROUPS = 10_000


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
    first: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the table if ``keys`` is empty."""
    numbered = with_window_columns(df, keys, order, **{output_col: Running(F.lit(1))})
    return numbered.withColumn(output_col, F.col(output_col) + (first - 1))


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``."""
    if _is_pruned_before_shuffle(df, k):
        return _top_k_per_group(df, keys, order, F.asc_nulls_last, k)
    return with_position(df, keys, order, "rank", first=1).filter(F.col("rank") <= k)


def get_last_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the last ``k`` rows of each group, with a reverse ``rank`` where 1 is the last row.

    If ``sizes`` provides ``n_rows`` per group, all but the hot groups are shuffled only once. If
    there are hot groups, ``df`` is scanned a second time for them.
    """
    if _is_pruned_before_shuffle(df, k):
        return _top_k_per_group(df, keys, order, F.desc_nulls_first, k, sizes)
    numbered = with_window_columns(
        df, keys, order, _seen=Running(F.lit(1)), rank=Total(F.lit(1))
    )
    ranked = numbered.withColumn("rank", F.col("rank") - F.col("_seen") + 1).drop(
        "_seen"
    )
    return ranked.filter(F.col("rank") <= k)


def _is_pruned_before_shuffle(df: DataFrame, k: int) -> bool:
    """Return whether Spark limits each input task to its top ``k`` rows per group pre-shuffle."""
    return k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
    k: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group, using salting to handle skew.

    A hot group has ``k`` rows in every input task, so it is first pruned within salt buckets. Its
    final task then receives at most ``k`` rows per bucket, regardless of the number of input tasks.
    """

    def take_top_k(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*map(direction, order))
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    def take_salted_top_k(input_df: DataFrame) -> DataFrame:
        salted = input_df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
        return take_top_k(salted, *keys, "_lane").drop("_lane", "rank")

    if k <= _SMALL_K_THRESHOLD:
        return take_top_k(df, *keys)
    if sizes is None:
        return take_top_k(take_salted_top_k(df), *keys)
    hot_groups = sizes.filter(F.col("n_rows") > _SALT_BUCKETS * k).orderBy(
        F.desc("n_rows"), *keys
    )
    hot_keys = F.broadcast(
        hot_groups.limit(_MAX_SALTED_GROUPS).select(F.struct(*keys).alias("_hot"))
    )
    is_hot = F.struct(*keys) == F.col("_hot")
    hot_rows, other_rows = (
        df.join(hot_keys, is_hot, how) for how in ("left_semi", "left_anti")
    )
    return take_top_k(other_rows.unionByName(take_salted_top_k(hot_rows)), *keys)


def get_middle_rows(
    df: DataFrame, order: Sequence[str], k: int, population: int | None = None
) -> DataFrame:
    """Return the ``k`` rows around the median, or all rows if there are fewer than ``k``.

    ``population`` overrides the row count used to locate the median.
    """
    numbered = with_window_columns(
        df, [], order, _seen=Running(F.lit(1)), _n=Total(F.lit(1))
    )
    n_rows = F.col("_n") if population is None else F.lit(population)
    offset = F.greatest(F.floor(n_rows / 2) - k // 2, F.lit(0))
    return numbered.filter((F.col("_seen") - offset).between(1, k)).drop("_seen", "_n")


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows with their ``row_index``, without a global sort."""

    def take_with_index(sorted_df: DataFrame) -> DataFrame:
        entry = F.struct(*sort_fields(order), F.struct("*").alias("_row"))
        entries = sorted_df.limit(n).agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )
        return entries.select(F.posexplode("entries._row")).select(
            F.col("pos").cast("bigint").alias("row_index"), "col.*"
        )

    head = take_with_index(df.orderBy(*map(F.asc_nulls_last, order)))
    tail = take_with_index(df.orderBy(*map(F.desc_nulls_first, order))).withColumn(
        "row_index", F.col("row_index") + df.agg(F.count("*")).scalar() - n
    )
    return head.unionByName(tail.filter(F.col("row_index") >= n))
