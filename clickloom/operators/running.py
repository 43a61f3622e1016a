"""Running totals and maxima over ordered groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup_join
from clickloom.scratch import materialize
from clickloom.session import get_shuffle_partitions

FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named running `totals` and `maxima` per group, up to and including the current row.

    A plain window would process each group in one task. Instead, rows are range-partitioned into
    slices of similar size. Each slice is scanned independently and combined with the aggregate of
    the preceding slices. The slices are materialized because range boundaries are sampled and both
    passes must see the same ones. `order_by` should uniquely order the rows within a group.
    """
    totals, maxima = totals or {}, maxima or {}
    value_exprs = {**totals, **maxima}
    agg_funcs = {name: F.sum if name in totals else F.max for name in value_exprs}
    slice_keys = [*group_cols, "_slice"]

    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    prefix_aggs = (
        sliced.groupBy(*slice_keys)
        .agg(*(agg_funcs[name](expr).alias(name) for name, expr in value_exprs.items()))
        .select(
            *slice_keys,
            F.count("*").over(preceding_window).alias("_slices_before"),
            *(
                agg_funcs[name](name).over(preceding_window).alias(f"_carried_{name}")
                for name in value_exprs
            ),
        )
        .filter(F.col("_slices_before") > 0)
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    )

    def build_running_aggregate(name: str) -> Column:
        local_agg = agg_funcs[name](value_exprs[name]).over(running_window)
        prefix_agg = F.col(f"_carried_{name}")
        if name in totals:
            return (F.zeroifnull(local_agg) + F.zeroifnull(prefix_agg)).alias(name)
        return F.greatest(local_agg, prefix_agg).alias(name)

    # Hash partitioning on the slice id would give some tasks several slices and others none.
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    # The broadcast has at most one row per slice: only a slice's first group can span earlier slices.
    joined = lookup_join(repartitioned, F.broadcast(prefix_aggs), slice_keys, "left")
    return joined.select(*df.columns, *map(build_running_aggregate, value_exprs))
