"""Map-side partial aggregation for streaming operators that lack it in Spark."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrow batches have 10,000 rows. This bounds task memory and the length of collected lists.
BATCHES_PER_CHUNK = 20


def pre_aggregate_in_partition(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate rows by `keys` within each chunk of a partition, without a shuffle or state.

    Streaming deduplication and joins shuffle every row, so all rows for a hot key reach one task.
    This step reduces them to one row per chunk. The output can still contain duplicate keys.
    `aggregates` maps each output column to (input column, function), using min, max or list.
    """
    keys, agg_specs = list(keys), list(aggregates.values())
    arrow_names = [*keys, *(f"{column}_{function}" for column, function in agg_specs)]
    output_names = [*keys, *aggregates]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            yield from groups.aggregate(agg_specs).select(arrow_names).rename_columns(
                output_names
            ).to_batches()

    schema_columns = [
        (F.array(column) if function == "list" else F.col(column)).alias(name)
        for name, (column, function) in aggregates.items()
    ]
    input_df = df.select(*keys, *dict.fromkeys(column for column, _ in agg_specs))
    return input_df.mapInArrow(
        aggregate_batches, input_df.select(*keys, *schema_columns).schema
    )
