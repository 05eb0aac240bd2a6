"""Helper expressions for numeric values and null handling."""

import math
import operator
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that allows Parquet predicate pushdown."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither infinite nor NaN, which Spark sorts above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def zero_if_tiny(value: Column, tolerance: float) -> Column:
    """Replace values of magnitude below ``tolerance`` with zero to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column, eps: float = 1e-6) -> Column:
    """Return the log odds, clipping ``probability`` to ``[eps, 1 - eps]`` to keep them finite."""
    clipped = clip(probability, eps, 1 - eps)
    return F.log(clipped / (1 - clipped))


def inner_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if either array is null."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def row_count_for_share(n_rows: int, fraction: float) -> int:
    """Return ``ceil(fraction * n_rows)`` in exact decimal arithmetic, so 7% of 100 is 7, not 8."""
    return math.ceil(Fraction(str(fraction)) * n_rows)


def double_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single call, regardless of length."""
    literals = ", ".join(f"{float(number)!r}D" for number in numbers)
    return F.expr(f"array({literals})") if literals else F.array().cast("array<double>")


def sort_fields(order_by: Sequence[str]) -> list[Column]:
    """Return the fields of a struct sort key for ``order_by``, ascending with nulls last."""
    return [
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
