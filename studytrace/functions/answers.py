"""Expressions for the ``correct`` column: 1 is correct, 0 is incorrect and -1 is withheld.

The column may also be null or hold another value, so there are two rates. ``answer_rate`` counts
unlabelled rows as incorrect; ``labelled_correct_rate`` excludes them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WITHHELD_LABEL = -1


def is_labelled() -> Column:
    """Return whether the answer is labelled as correct or incorrect."""
    return F.col("correct").isin(0, 1)


def is_withheld() -> Column:
    """Return whether the label is withheld for prediction; false for null."""
    return F.col("correct").eqNullSafe(WITHHELD_LABEL)


def is_correct_answer() -> Column:
    """Return whether the answer is correct; false for null."""
    return F.col("correct").eqNullSafe(1)


def right() -> Column:
    """Return 1 for a correct answer and 0 otherwise."""
    return is_correct_answer().cast("int")


def label() -> Column:
    """Return the binary label, or null if the answer is unlabelled."""
    return F.when(is_labelled(), F.col("correct"))


def answer_rate() -> Column:
    """Return an aggregate for the fraction of all rows that are correct."""
    return F.avg(right())


def labelled_correct_rate() -> Column:
    """Return an aggregate for the fraction of labelled rows that are correct."""
    return F.avg(label())
