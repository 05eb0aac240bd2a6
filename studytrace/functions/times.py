"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds.

    Uses subtraction because ``timestamp_diff`` converts both values through the session time zone,
    which shifts timestamps that fall in a daylight saving gap.
    """
    return (end - start).cast("decimal(20,6)").cast("double")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    return F.floor(seconds_between(F.expr(_EPOCH), ts) / seconds)


def to_epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to integer microseconds since the epoch, preserving sort order."""
    return ((ts - F.expr(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast("bigint")
