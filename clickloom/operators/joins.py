"""Many-to-one joins against lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys` using null-safe equality.

    Use this when the join keys may be skewed. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle. A plain join with an aggregate over
    the same keys does not qualify, because it reuses the aggregate's partitioning. Null-safe keys
    are hashed differently, so both sides are shuffled and skew join optimization applies.
    A lookup table found to be small at runtime is still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _ROWS_PER_TASK(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the per-group sum of `column` as `total`, without shuffling a whole group to one task."""
    return lookup_join(df, df.groupBy(*keys).agg(F.sum(column).alias("total")), keys)
