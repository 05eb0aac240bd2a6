"""Distributed quickselect: find the k-th smallest key without sorting or shuffling rows."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytrace.sources.scratch import workspace


def kth_smallest(
    df: DataFrame, columns: Sequence[str], k: int, n_pivots: int = 24
) -> Row:
    """Return the ``k``-th smallest key (1-based, counting duplicates) of the non-null ``columns``.

    Each iteration samples about ``n_pivots`` pivots and computes their exact ranks by counting the
    smaller and equal keys. If no pivot is the answer, the search narrows to the keys between the
    two nearest pivots. Sampling affects only the runtime, not the result.
    """
    keys, key = df.select(*columns), F.struct(*columns)
    n_keys = keys.count()
    if not 1 <= k <= n_keys:
        raise ValueError(f"There is no key number {k} among {n_keys}.")
    with workspace(df.sparkSession) as store:
        for seed in count():
            pivots = list({*keys.sample(min(n_pivots / n_keys, 1.0), seed).collect()})
            if not pivots:
                continue
            literals = [key_literal(pivot, keys.schema) for pivot in pivots]
            count_exprs = (
                F.array(F.count_if(key < literal), F.count_if(key == literal))
                for literal in literals
            )
            n_skipped, lower_filter, upper_filter = 0, F.lit(True), F.lit(True)
            for pivot, literal, (n_smaller, n_equal) in zip(
                pivots, literals, keys.agg(*count_exprs).first()
            ):
                if n_smaller < k <= n_smaller + n_equal:
                    return pivot
                if n_skipped < n_smaller + n_equal < k:
                    n_skipped, lower_filter = n_smaller + n_equal, key > literal
                if k <= n_smaller < n_keys:
                    n_keys, upper_filter = n_smaller, key < literal
            keys, k, n_keys = (
                store(keys.filter(lower_filter & upper_filter)),
                k - n_skipped,
                n_keys - n_skipped,
            )


def key_literal(values: Row, schema: StructType) -> Column:
    """Build a struct literal that is comparable with a struct of the key columns."""
    fields = (
        F.lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return F.struct(*fields)
