"""Delete user data from the warehouse to fulfill data protection erasure requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.messages import parse_messages
from clickloom.operators.joins import lookup_join
from clickloom.plans import layers
from clickloom.plans.warehouse import Warehouse
from clickloom.scratch import materialize
from clickloom.session import scoped_settings, small_partition_settings, small_tasks
from clickloom.sinks.tables import collect_partition_values


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete raw and detail rows for each `user_id` in `requests` and recompute the aggregates.

    Returns `raw_removed` and `detail_removed` for each affected `event_date`; other partitions are
    not rewritten. A raw payload is deleted only if it parses as a message from a requested user.

    The detail layer is rewritten last, so a retry after any failure still finds the dates to
    recompute.
    """
    users = materialize(
        requests.select(F.col("user_id").cast("bigint")).dropna().distinct()
    )

    def filter_raw(dates: list[str] | None, how: str) -> DataFrame:
        raw = warehouse.raw.read_for_update(dates)
        messages = parse_messages(raw, "raw_json", keep=raw.columns).select(
            *raw.columns, "user_id"
        )
        return lookup_join(messages, users, ["user_id"], how).drop("user_id")

    def filter_detail(dates: list[str] | None, how: str) -> DataFrame:
        return lookup_join(
            warehouse.detail.read_for_update(dates), users, ["user_id"], how
        )

    with scoped_settings(
        requests.sparkSession, _shuffled_hash_join_settings(requests.sparkSession)
    ):
        raw_counts = _count_by_date(filter_raw(None, "left_semi"), "raw_removed")
        if dates := collect_partition_values(raw_counts):
            warehouse.raw.rewrite(filter_raw(dates, "left_anti"), dates)

        detail_counts = _count_by_date(
            filter_detail(None, "left_semi"), "detail_removed"
        )
        if dates := collect_partition_values(detail_counts):
            remaining = filter_detail(dates, "left_anti")
            with small_tasks(warehouse.detail.read(dates)):
                warehouse.summary.replace(layers.summarize(remaining), dates)
                warehouse.hot_list.replace(
                    layers.hot_list(warehouse.summary.read(dates)), dates
                )
            warehouse.detail.rewrite(remaining, dates)
    return raw_counts.join(detail_counts, "event_date", "full").fillna(0)


def _shuffled_hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that avoid a sort-merge join when the user list is too large to broadcast.

    AQE uses a shuffled hash join instead, provided runtime statistics show that every partition
    of the user list is small enough.
    """
    settings = small_partition_settings(spark)
    partition_size = settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    return settings | {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size
    }


def _count_by_date(df: DataFrame, count_column: str) -> DataFrame:
    return materialize(df.groupBy("event_date").agg(F.count("*").alias(count_column)))
