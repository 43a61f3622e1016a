"""Column expressions for row-wise linear algebra."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(columns: Sequence[Column], weights: Iterable[float]) -> Column:
    """Compute the row-wise dot product of `columns` and constant `weights`."""
    terms = (
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(0.0))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two array columns."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
