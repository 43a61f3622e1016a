"""Test compaction, erasure, the quality gate and the user dimension, including failure recovery."""

import random
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from clickloom.plans.compaction import compact_finished_days
from clickloom.plans.erasure import erase_users
from clickloom.plans.gate import publish_checked_days
from clickloom.plans.user_status import UserStatusHistory
from clickloom.plans.warehouse import Warehouse
from clickloom.sinks.tables import Database, Table
from tests.building import (
    make_detail_df,
    make_event,
    make_df,
    make_message,
    make_raw_df,
    collect_sorted_rows,
)

MONDAY = "2026-03-30"
TUESDAY = "2026-03-31"
WEDNESDAY = "2026-04-01"


def list_partition_files(table: Table, day: str) -> set[str]:
    return set(table.read([day]).inputFiles())


@pytest.fixture
def scattered(spark, database) -> Table:
    """Return an externally created table with 12 files of about 65 KB in each of two partitions."""
    day_col = F.when(F.col("id") % 2 == 0, MONDAY).otherwise(TUESDAY).alias("day")
    df = spark.range(0, 24_000, 1, 12).select(
        F.sha2(F.col("id").cast("string"), 256), day_col
    )
    df.toDF("text", "day").write.partitionBy("day").saveAsTable(
        f"{database.name}.scattered"
    )
    return database.existing_table("scattered")


def test_compaction_meets_target_file_size_and_skips_latest_and_compacted_partitions(
    scattered,
):
    original_rows = collect_sorted_rows(scattered.read())
    latest_partition_files = list_partition_files(scattered, TUESDAY)
    assert compact_finished_days(scattered, 300_000) == [
        (MONDAY, 12, 12_000, 3, 12_000)
    ]
    compacted_files = list_partition_files(scattered, MONDAY)
    assert compact_finished_days(scattered, 300_000) == [(MONDAY, 3, 12_000, 3, 12_000)]
    assert (
        list_partition_files(scattered, MONDAY),
        list_partition_files(scattered, TUESDAY),
    ) == (compacted_files, latest_partition_files)
    assert collect_sorted_rows(scattered.read()) == original_rows


def test_compaction_interrupted_during_swap_loses_no_rows(scattered, monkeypatch):
    def clear_partition_and_fail(table, *args):
        table.clear([(MONDAY,)])
        raise InterruptedError

    original_rows = collect_sorted_rows(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", clear_partition_and_fail)
        compact_finished_days(scattered)
    assert compact_finished_days(scattered)[0].files_after == 1
    assert collect_sorted_rows(scattered.read()) == original_rows


@pytest.fixture
def warehouse(spark, database) -> Warehouse:
    payloads_by_day = {
        MONDAY: [
            make_message(1),
            make_message(2),
            make_message(2, action="odd"),
            make_message("2"),
            "cut {",
        ],
        TUESDAY: [make_message(2, "b")],
        WEDNESDAY: [make_message(3, "c")],
    }
    warehouse = Warehouse(database)
    warehouse.load_raw(
        make_raw_df(
            spark,
            [
                (payload, day)
                for day in payloads_by_day
                for payload in payloads_by_day[day]
            ],
        )
    )
    return warehouse


@pytest.mark.parametrize("stop_at", [None, "hot_list", "detail"])
def test_erasure_removes_only_requested_users_and_completes_on_retry(
    spark, warehouse, monkeypatch, stop_at
):
    requests_df = make_df(spark, [(2,), (2,), (None,), (2**40,)], "user_id bigint")
    layers = (warehouse.raw, warehouse.detail, warehouse.summary, warehouse.hot_list)
    unaffected_files = [list_partition_files(layer, WEDNESDAY) for layer in layers]
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                getattr(warehouse, stop_at),
                "_write",
                Mock(side_effect=InterruptedError),
            )
            erase_users(warehouse, requests_df)
    else:
        assert collect_sorted_rows(erase_users(warehouse, requests_df)) == [
            (MONDAY, 2, 1),
            (TUESDAY, 1, 1),
        ]
    erase_users(warehouse, requests_df)

    assert warehouse.hot_videos().collect() == [
        (MONDAY, "a", 1, 1),
        (WEDNESDAY, "c", 1, 1),
    ]
    assert collect_sorted_rows(warehouse.row_counts()) == [
        (MONDAY, 3, 1, 1, 1),
        (WEDNESDAY, 1, 1, 1, 1),
    ]
    assert [
        list_partition_files(layer, WEDNESDAY) for layer in layers
    ] == unaffected_files


def test_quality_gate_publishes_only_passing_days(spark, database, warehouse, tmp_path):
    reloaded_rows = [
        (make_message(video="new"), day) for day in (TUESDAY, TUESDAY, WEDNESDAY)
    ]
    warehouse.raw.replace(make_raw_df(spark, reloaded_rows))
    for _ in range(2):
        gate_results_df = publish_checked_days(
            database, [MONDAY, TUESDAY, WEDNESDAY], str(tmp_path)
        )
        assert collect_sorted_rows(gate_results_df) == [
            ("held", ["rejected_rows"], MONDAY),
            ("held", ["repeated_rows"], TUESDAY),
            ("published", [], WEDNESDAY),
        ]
        assert [row.video_id for row in warehouse.hot_videos().collect()] == [
            "a",
            "b",
            "new",
        ]
        exported_partitions = [file.parent.name for file in tmp_path.glob("*/*.csv")]
        assert exported_partitions == [f"event_date={WEDNESDAY}"]


def test_inactive_users_become_idle_then_lost(spark, database):
    history = UserStatusHistory(database)
    for user, day in (
        (1, "2026-01-01"),
        (2, "2026-01-08"),
        (2, "2026-01-31"),
        (2, "2026-01-31"),
    ):
        history.merge(make_detail_df(spark, [make_event(user, date=day)]), [day])
    assert collect_sorted_rows(history.read()) == [
        (1, "active", date(2026, 1, 1), date(2026, 1, 7)),
        (1, "idle", date(2026, 1, 8), date(2026, 1, 30)),
        (1, "lost", date(2026, 1, 31), None),
        (2, "active", date(2026, 1, 8), date(2026, 1, 14)),
        (2, "active", date(2026, 1, 31), None),
        (2, "idle", date(2026, 1, 15), date(2026, 1, 30)),
    ]
    with pytest.raises(ValueError, match="rebuild"):
        history.merge(
            make_detail_df(spark, [make_event(date="2026-01-02")]), ["2026-01-02"]
        )


def test_incremental_merge_matches_full_rebuild(spark):
    rng = random.Random(1)
    days = [f"2026-01-{day:02}" for day in (1, 2, 4, 5, 8, 13)]
    events = [
        make_event(user, date=day)
        for user in range(200)
        for day in days
        if rng.random() < 0.4
    ]
    incremental_history, full_history = (
        UserStatusHistory(Database.scratch(spark, "test"), 2, 4) for _ in range(2)
    )
    for day in days:
        incremental_history.merge(make_detail_df(spark, events), [day])
    full_history.merge(make_detail_df(spark, events), days)
    assert collect_sorted_rows(incremental_history.read()) == collect_sorted_rows(
        full_history.read()
    )
    incremental_history.rebuild(make_detail_df(spark, events))
    assert collect_sorted_rows(incremental_history.read()) == collect_sorted_rows(
        full_history.read()
    )
