"""Tests that loading warehouse layers and erasing users from them buffer few rows per task."""

import pytest

from clickloom.plans import layers
from clickloom.plans.erasure import erase_users
from clickloom.plans.warehouse import Warehouse
from clickloom.session import scoped_settings
from clickloom.sinks.tables import MAX_OPEN_PARTITIONS
from clickloom.sources.snapshot import event_history
from tests.building import (
    make_detail_df,
    make_event,
    make_df,
    make_message,
    make_raw_df,
    collect_sorted_rows,
)
from tests.measuring import measured

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_layer_writes_do_not_sort_by_date(spark, database):
    days = [f"2026-03-{day:02}" for day in range(1, 6)]
    raw = make_raw_df(
        spark, [(make_message(user), day) for user in range(50) for day in days]
    )
    warehouse = Warehouse(database)
    with measured(spark) as usage:
        warehouse.raw.append(raw)
        warehouse.detail.rewrite(layers.clean(raw), days)
    assert collect_sorted_rows(warehouse.row_counts()) == [
        (day, 50, 50, 0, 0) for day in days
    ]
    assert usage.task_bytes == 0


def test_user_aggregation_bounds_rows_per_task(spark, database, long_history):
    requests = make_df(
        spark, [(user,) for user in range(0, 15_000, 3)], "user_id bigint"
    )
    history = event_history(spark, long_history)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark
    ) as usage:
        warehouse = Warehouse(database)
        warehouse.detail.append(history)
        warehouse.publish(["2026-03-30"])
        erase_users(warehouse, requests)
    assert collect_sorted_rows(warehouse.contents()) == [
        ("2026-03-30", 0, 20_000, 10_000, 10, 10_000, 10)
    ]
    assert usage.task_rows <= 4000


def test_large_erasure_list_uses_hash_join_and_preserves_edge_case_rows(
    spark, database
):
    days = ["", *(f"2026-03-{day + 1:02}" for day in range(MAX_OPEN_PARTITIONS))]
    # The malformed and wrongly typed payloads are synthetic test data.
    payloads = [
        make_message(2),
        make_message(2),
        make_message(1),
        make_message(1),
        make_message("2"),
        "cut {",
        "",
        None,
    ]
    visits = [(2, "a"), (2, "a"), (0, "b"), (1, "a"), (1, "a"), (1, None), (None, "")]
    warehouse = Warehouse.holding(
        database,
        make_raw_df(
            spark, [(payload, day) for payload in payloads for day in days]
        ).coalesce(1),
        make_detail_df(
            spark, [make_event(*v, date=day) for v in visits for day in days]
        ).coalesce(1),
    )
    requests = make_df(spark, [(0,), (2,), (2,), (None,)], "user_id bigint")
    with scoped_settings(spark, NO_BROADCASTS), measured(spark) as usage:
        removed = erase_users(warehouse, requests)
    assert collect_sorted_rows(removed) == [(day, 2, 3) for day in days]
    assert collect_sorted_rows(warehouse.contents()) == [
        (day, 6, 4, 3, 3, 2, 4) for day in days
    ]
    assert usage.hashed_joins
