"""Bounded-size HyperLogLog sketches for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.1%. It uses at most
# 8 KB, and only a few dozen bytes at low cardinality.
SKETCH_PRECISION = 13


def user_sketch_agg() -> Column:
    """Aggregate `user_id` into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(F.col("user_id").cast("bigint"), SKETCH_PRECISION)
