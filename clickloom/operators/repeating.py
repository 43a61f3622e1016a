"""Expand aggregated counts into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import get_shuffle_partitions

MIN_CHUNK_SIZE = 1024


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing the count with a 1-based `copy` index.

    Counts must be positive. Large counts are split into chunks and repartitioned so that no single
    task generates every copy. Chunk size grows with the square root of the count, which keeps both
    the number and the size of the chunks small.
    """
    chunk_start = F.col("_first")
    copy_count = F.col(count_col)
    chunk_size = F.greatest(F.lit(MIN_CHUNK_SIZE), F.ceil(F.sqrt(copy_count)))
    chunk_starts = F.sequence(F.lit(1), copy_count, chunk_size)
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + chunk_size - 1, copy_count)
    )
    return (
        df.withColumn("_first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .withColumn("copy", F.explode(copy_indices))
        .drop("_first", count_col)
    )
