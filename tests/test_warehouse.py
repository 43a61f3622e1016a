"""Tests for daily loads, reruns, backfills, repairs, incremental merges and exports."""

import csv
import json
import logging
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from clickloom.functions.times import DAY
from clickloom.plans import audits, exports, jobs, layers, quality, window_rebuild
from clickloom.plans.incremental import EVENT_DAY_LEDGER, EventDaySummary, VideoTotals
from clickloom.plans.run_dates import InvalidRunDate
from clickloom.plans.warehouse import LoadReport, Warehouse, clean_into_detail
from clickloom.sinks.tables import Database, Table
from clickloom.sources import snapshot
from clickloom.sources.day_folders import read_json_lines
from tests.building import (
    NOON,
    FakeTopic,
    make_detail_df,
    make_event,
    make_message,
    make_raw_df,
    collect_sorted_rows,
    to_epoch_seconds,
)
from tests.comparing import assert_same_table, run_sql
from tests.odd_snapshot import EDGE_CASE_VIDEOS

MONDAY = "2026-03-30"
TUESDAY = "2026-03-31"
WEDNESDAY = "2026-04-01"


@pytest.fixture
def inbox(spark, tmp_path) -> FakeTopic:
    inbox = FakeTopic(spark, tmp_path)
    inbox.deliver(
        make_message(1, "a"),
        make_message(1, "a"),
        "cut {",
        None,
        arrived=to_epoch_seconds(MONDAY),
    )
    inbox.deliver(
        make_message(2, "a", "like"),
        make_message(2, 7, "share"),
        arrived=to_epoch_seconds(TUESDAY) - 1,
    )
    inbox.deliver(make_message(3, "b"), arrived=to_epoch_seconds(TUESDAY))
    return inbox


def collect_all_layers(warehouse: Warehouse) -> list[list[tuple]]:
    tables = (warehouse.raw, warehouse.detail, warehouse.summary, warehouse.hot_list)
    return [collect_sorted_rows(table.read()) for table in tables]


def test_run_day_partitions_by_arrival_date_and_is_idempotent(database, inbox):
    warehouse = Warehouse(database)
    assert warehouse.run_day(inbox.topic, MONDAY) == LoadReport(6, 4, 2, 2)
    assert warehouse.run_day(inbox.topic, TUESDAY) == LoadReport(1, 1, 1, 1)
    assert warehouse.hot_videos().collect() == [
        (MONDAY, "a", 2, 1),
        (MONDAY, "7", 0, 2),
        (TUESDAY, "b", 1, 1),
    ]
    layers_before_rerun = collect_all_layers(warehouse)
    assert ("a", 2, 2, 1, 0, 0, MONDAY) in layers_before_rerun[2]

    Warehouse(database).run_day(inbox.topic, MONDAY)
    assert collect_all_layers(warehouse) == layers_before_rerun


def test_appending_same_day_twice_duplicates_rows(database, inbox):
    warehouse = Warehouse(database)
    assert warehouse.append_day(inbox.topic, MONDAY) == 6
    assert warehouse.run_day(inbox.topic, MONDAY, append_raw=True) == LoadReport(
        6, 8, 2, 2
    )


def test_invalid_run_date_fails_before_any_write(database, inbox):
    warehouse = Warehouse(database)
    with pytest.raises(InvalidRunDate):
        warehouse.run_days(inbox.topic, [MONDAY, "2026-02-30"])
    assert warehouse.row_counts().isEmpty()


def test_interrupted_run_skips_downstream_layers_and_retry_adds_no_duplicates(
    database, inbox
):
    def interrupt_after_detail(layer, rows):
        if layer == layers.DETAIL:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Warehouse(database, interrupt_after_detail).run_day(inbox.topic, MONDAY)
    warehouse = Warehouse(database)
    assert warehouse.row_counts().collect() == [(MONDAY, 6, 4, 0, 0)]
    warehouse.run_day(inbox.topic, MONDAY)
    assert warehouse.row_counts().collect() == [(MONDAY, 6, 4, 2, 2)]


def test_range_backfill_matches_single_day_backfills(spark):
    days = (MONDAY, TUESDAY, WEDNESDAY)
    stale_df = make_detail_df(
        spark, [make_event(video="old", date=day) for day in days]
    )
    raw_df = make_raw_df(
        spark, [(make_message(video="new"), MONDAY), ("nothing valid", TUESDAY)]
    )
    range_warehouse, daily_warehouse = (
        Warehouse(Database.scratch(spark, "test")) for _ in range(2)
    )
    for warehouse in (range_warehouse, daily_warehouse):
        warehouse.load_detail(stale_df)
        warehouse.raw.append(raw_df)

    range_warehouse.backfill(MONDAY, WEDNESDAY)
    for day in days:
        daily_warehouse.backfill(day, day)
    assert range_warehouse.hot_videos().collect() == [
        (MONDAY, "new", 1, 1),
        (WEDNESDAY, "old", 1, 1),
    ]
    assert collect_all_layers(range_warehouse) == collect_all_layers(daily_warehouse)


def test_quarantine_and_detail_are_overwritten_together(spark, database):
    quality.clean_with_quarantine(
        database, make_raw_df(spark, [("{", MONDAY), (make_message(), TUESDAY)])
    )
    corrected_df = make_raw_df(
        spark, [(make_message(), MONDAY), (make_message(user=None), TUESDAY)]
    )
    quarantine_table = quality.clean_with_quarantine(database, corrected_df)
    assert collect_sorted_rows(quarantine_table.read()) == [
        (make_message(user=None), "no_user", TUESDAY)
    ]
    assert collect_sorted_rows(database.table(layers.DETAIL).read()) == [
        (1, "a", "click", NOON, NOON, MONDAY)
    ]


def test_repair_deduplicates_each_raw_partition_and_logs_removed_count(
    spark, database, caplog
):
    distinct_rows = [("", MONDAY), ("x", MONDAY), ("x", TUESDAY), (None, MONDAY)]
    raw_table = database.table(layers.RAW)
    raw_table.append(
        make_raw_df(spark, distinct_rows + [("x", MONDAY), (None, MONDAY)] * 2)
    )
    with caplog.at_level(logging.INFO, "clickloom"):
        quality.remove_repeats(raw_table)
    assert f"removed 4 repeated rows of {MONDAY}" in caplog.messages
    assert collect_sorted_rows(raw_table.read()) == distinct_rows
    assert {row.copies for row in quality.remove_repeats(raw_table).collect()} == {1}


def test_load_audit_distinguishes_duplicate_load_from_event_burst(spark):
    def make_hourly_events(day: str) -> list[tuple]:
        return [
            make_event(hour, second=to_epoch_seconds(day) + hour * 3600, date=day)
            for hour in range(24)
        ]

    burst_day_events = make_hourly_events(MONDAY) + [make_event()] * 500
    events = (
        burst_day_events
        + make_hourly_events(WEDNESDAY) * 2
        + make_hourly_events("2026-04-02")[:13]
    )
    audit_rows = (
        audits.audit_daily_loads(make_detail_df(spark, events)).orderBy("day").collect()
    )
    assert [row.status for row in audit_rows] == [
        "ok",
        "missing",
        "doubled",
        "cut_short",
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_load_audit_flags_faulty_sample_days_despite_clock_skew(
    spark, sample_dir, scale
):
    evening_ts = to_epoch_seconds("2026-03-22 22:00")
    clock_skew_events = [
        make_event(-user, second=evening_ts, date="2026-03-22") for user in (1, 2, 3)
    ]
    history_df = snapshot.event_history(spark, str(Path(sample_dir).with_name(scale)))
    audit_rows = audits.audit_daily_loads(
        history_df.union(make_detail_df(spark, clock_skew_events))
    ).collect()
    assert {str(row.day): row.status for row in audit_rows if row.status != "ok"} == {
        "2026-02-18": "missing",
        "2026-02-25": "doubled",
        "2026-03-22": "cut_short",
    }


def test_repair_normalizes_whitespace_padded_actions(spark):
    raw_df = make_raw_df(
        spark,
        [(make_message(action=action), MONDAY) for action in ("\tlike", "Share\r\n")],
    )
    assert collect_sorted_rows(
        quality.repair_rejected_rows(raw_df).select("action")
    ) == [("like",), ("share",)]


def test_window_rebuild_includes_late_events_and_preserves_other_days(spark, database):
    last_second = to_epoch_seconds(TUESDAY) - 1
    on_time_events = [
        make_event(second=last_second),
        make_event(video="b", second=last_second + 1, date=TUESDAY),
    ]
    window_rebuild.rebuild_days(
        database, make_detail_df(spark, on_time_events), [MONDAY, TUESDAY], [10]
    )
    events_with_late_arrival = [
        on_time_events[0],
        make_event(2, second=last_second, date=WEDNESDAY),
    ]
    window_rebuild.rebuild_days(
        database, make_detail_df(spark, events_with_late_arrival), [MONDAY], [10]
    )
    assert collect_sorted_rows(
        database.table(window_rebuild.WINDOW_TRAFFIC).read(), since=last_second
    ) == [
        (10, "a", 2, 2, 1, MONDAY),
        (10, "b", 1, 1, 11, TUESDAY),
    ]


def test_late_load_rewrites_only_affected_partitions(spark, database):
    summary = EventDaySummary(database)
    detail_df = make_detail_df(
        spark,
        [
            make_event(1, second=NOON - DAY, date=MONDAY),
            make_event(1, second=NOON, date=MONDAY),
            make_event(1, second=NOON, date=TUESDAY),
            make_event(2, action="like", second=NOON, date=TUESDAY),
            make_event(2, second=NOON + DAY, date=TUESDAY),
        ],
    )
    summary.merge(detail_df, [MONDAY])
    unaffected_files = [
        file for file in summary.read().inputFiles() if "2026-03-29" in file
    ]
    for _ in range(2):
        assert summary.merge(detail_df, [TUESDAY]) == [MONDAY, TUESDAY]
    assert unaffected_files and set(unaffected_files) <= set(
        summary.read().inputFiles()
    )
    assert (date(2026, 3, 30), "a", 2, 2, 1, 0, 0) in collect_sorted_rows(
        summary.read()
    )

    summary.merge(detail_df.filter("user_id = 1"), [TUESDAY])
    assert collect_sorted_rows(summary.read()) == [
        (date(2026, 3, 29), "a", 1, 1, 0, 0, 0),
        (date(2026, 3, 30), "a", 2, 1, 0, 0, 0),
    ]


def test_merge_reads_only_affected_ledger_partitions(spark, database):
    summary = EventDaySummary(database)
    ts_by_load_date = {MONDAY: NOON, TUESDAY: NOON + DAY}
    events = [
        make_event(second=ts, date=day)
        for day in ts_by_load_date
        for ts in (ts_by_load_date[day], -1)
    ]
    summary.merge(make_detail_df(spark, events), [MONDAY])
    ledger_dir = Path(database.folder.uri.removeprefix("file:"), EVENT_DAY_LEDGER.name)
    (part_file,) = ledger_dir.glob(f"own_date={MONDAY}/*/part-*")
    part_file.write_text("corrupted on purpose: reading this file would fail")

    assert summary.merge(make_detail_df(spark, events), [TUESDAY]) == [
        "1969-12-31",
        TUESDAY,
    ]
    assert (date(1969, 12, 31), "a", 2, 1, 0, 0, 0) in collect_sorted_rows(
        summary.read()
    )
    assert summary.loads_for([TUESDAY], [MONDAY, TUESDAY, WEDNESDAY]) == [
        TUESDAY,
        WEDNESDAY,
    ]


def test_totals_merge_dates_out_of_order_and_recover_from_interruption(
    spark, database, monkeypatch
):
    totals = VideoTotals(database)
    summary_df = layers.summarize(
        make_detail_df(spark, [make_event(date=MONDAY), make_event(date=TUESDAY)])
    )
    totals.merge(summary_df, [TUESDAY])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", Mock(side_effect=InterruptedError))
        totals.merge(summary_df, [MONDAY])
    assert totals.merge(summary_df, [MONDAY, TUESDAY]) == [MONDAY]
    assert collect_sorted_rows(totals.read()) == [
        ("a", MONDAY, TUESDAY, 2, 2, 0, 0, 0, 1, MONDAY)
    ]


def test_totals_merge_is_idempotent_and_keeps_earliest_peak(spark, database):
    totals = VideoTotals(database)
    totals.merge(
        layers.summarize(make_detail_df(spark, [make_event(date=MONDAY)])), [MONDAY]
    )
    tuesday_df = make_detail_df(
        spark, [make_event(date=TUESDAY), make_event(1, "b", "like", date=TUESDAY)]
    )
    assert totals.merge(layers.summarize(tuesday_df), [TUESDAY]) == [TUESDAY]
    assert totals.merge(layers.summarize(tuesday_df), [TUESDAY]) == []
    assert collect_sorted_rows(totals.read()) == [
        ("a", MONDAY, TUESDAY, 2, 2, 0, 0, 0, 1, MONDAY),
        ("b", TUESDAY, TUESDAY, 1, 0, 1, 0, 0, 0, TUESDAY),
    ]


def test_exported_json_lines_match_detail_rows(spark, data_dir):
    exported_table = jobs.export_events_json(spark, data_dir).toArrow()
    history_sql = (
        "SELECT event_date, user_id, video_id, action, event_ts FROM event_history"
    )
    assert_same_table(
        exported_table.drop_columns("raw_json"), run_sql(history_sql, data_dir)
    )
    for row in exported_table.to_pylist():
        assert list(json.loads(row["raw_json"]).items()) == [
            ("user_id", row["user_id"]),
            ("video_id", row["video_id"]),
            ("action", row["action"]),
            ("timestamp", row["event_ts"]),
        ]


def test_export_overwrites_its_partitions_and_round_trips(spark, database, tmp_path):
    events = [make_event(video=video) for video in EDGE_CASE_VIDEOS]
    detail_df = make_detail_df(spark, [*events, make_event(second=None)])
    (tmp_path / "_notes.txt").write_text("not part of the export")
    for _ in range(2):
        exports.export_messages(detail_df, str(tmp_path))
        reloaded_table = clean_into_detail(
            database, read_json_lines(spark, str(tmp_path))
        )
    assert collect_sorted_rows(reloaded_table.read()) == collect_sorted_rows(detail_df)
    assert (tmp_path / "_notes.txt").exists()


def test_export_report_writes_standard_csv_in_rank_order(spark, tmp_path):
    videos = [
        'a,"b\\',
        " padded ",
        "two\nlines",
        "car\rriage",
        "both\r\nends",
        "#7",
        "\U0001f39e",
    ]
    clicks = [
        make_event(video=video)
        for index, video in enumerate(videos)
        for _ in range(9 - index)
    ]
    for _ in range(2):
        exports.export_report(
            layers.summarize(make_detail_df(spark, clicks)), str(tmp_path)
        )
    (csv_path,) = (tmp_path / f"event_date={MONDAY}").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["video_id"] for row in csv.DictReader(csv_file)] == videos
