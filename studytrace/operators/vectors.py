"""Aggregate the fixed-size arrays that tasks produce during model fitting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_arrays(df: DataFrame, column: str) -> np.ndarray:
    """Sum an array column element-wise, returning an empty array if there are no rows.

    Only the result is collected to the driver.
    """
    elements = df.select(F.posexplode(column).alias("index", "value"))
    sums = elements.groupBy("index").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("index")["value"].to_numpy()
