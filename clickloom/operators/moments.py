"""Second moments of a small set of columns: the sufficient statistics for a least-squares fit."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_sums(df: DataFrame, columns: Sequence[Column | str]) -> np.ndarray:
    """Compute the Gram matrix: entry (i, j) is the sum of column i times column j over all rows.

    Aggregation runs in Spark; only the k * k entries are collected to the driver.
    """
    names = [f"value_{index}" for index in range(len(columns))]
    values_df = df.select(*columns).toDF(*names)
    gram_df = (
        values_df.select(*names, F.posexplode(F.array(*names)).alias("line", "factor"))
        .groupBy("line")
        .agg(*(F.expr(f"sum(factor * {name})") for name in names))
    )
    matrix = np.zeros((len(columns), len(columns)))
    for row_index, *sums in gram_df.collect():
        matrix[row_index] = sums
    return matrix
