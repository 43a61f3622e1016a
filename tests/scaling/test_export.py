"""Tests that exports stream JSON lines into date-partitioned files."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickloom.plans.exports import export_messages
from clickloom.sources.day_folders import read_json_lines
from clickloom.sources.snapshot import event_history
from tests.building import (
    make_arrow_table,
    make_detail_df,
    make_event,
    collect_sorted_rows,
)
from tests.measuring import measured


def test_export_does_not_buffer_rows_with_interleaved_dates(spark, tmp_path):
    days = [f"2026-03-{day:02}" for day in range(1, 11)]
    detail = make_detail_df(
        spark, [make_event(user, date=day) for user in range(50) for day in days]
    )
    with measured(spark) as usage:
        export_messages(detail, str(tmp_path))
    daily_counts = read_json_lines(spark, str(tmp_path)).groupBy("event_date").count()
    assert collect_sorted_rows(daily_counts) == [(day, 50) for day in days]
    assert usage.task_bytes == 0


def test_export_sorts_in_small_tasks_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch
):
    days = [
        f"2025-{month:02}-{day:02}" for month in range(1, 6) for day in range(1, 27)
    ]
    events = [make_event(user, date=day) for user in range(20) for day in days]
    history_path = tmp_path / "event_history.parquet"
    output_path = str(tmp_path / "lines")
    pq.write_table(
        make_arrow_table("event_history", events),
        history_path,
        row_group_size=len(days),
    )
    monkeypatch.setattr(
        "clickloom.session.TASK_BYTES", history_path.stat().st_size // 4
    )

    export_messages(event_history(spark, str(tmp_path)), output_path)
    lines = read_json_lines(spark, output_path)
    task_ids = lines.select(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")
    )
    assert collect_sorted_rows(lines.groupBy("event_date").count()) == [
        (day, 20) for day in days
    ]
    assert (
        max(count for _, count in collect_sorted_rows(task_ids.groupBy("task").count()))
        <= len(events) / 2
    )
