"""Task failures and killed applications do not cause missing or duplicate rows."""

import shutil
from pathlib import Path

import pytest

from clickloom.plans.warehouse import LoadReport, Warehouse
from clickloom.sinks.tables import Database, Layout
from clickloom.sinks.targets import TableTarget
from clickloom.streaming.traffic import VideoTraffic
from tests.building import (
    NOON,
    FakeTopic,
    make_df,
    fail_first_task_attempts,
    make_message,
    make_raw_df,
    collect_sorted_rows,
)

RESULTS = Layout("results", "second bigint, name string", sort_by=("second", "name"))
ROWS = [(5, "a"), (6, "b")]


def results_table_path(database: Database) -> Path:
    return Path(database.folder.uri.removeprefix("file:"), RESULTS.name)


@pytest.fixture
def results(spark, database):
    table = TableTarget(database).open(RESULTS)
    table.add(make_df(spark, ROWS, RESULTS.columns))
    return table


def test_load_does_not_double_count_rows_on_task_retry(spark, database):
    raw_df = make_raw_df(
        spark, [(make_message(user), "2026-03-30") for user in range(40)]
    ).repartition(2)
    warehouse = Warehouse(database)
    report = warehouse.load_raw(fail_first_task_attempts(raw_df), ["2026-03-30"])
    assert report == LoadReport(40, 40, 1, 1)
    assert warehouse.row_counts().collect() == [("2026-03-30", 40, 40, 1, 1)]


def test_streaming_job_does_not_double_count_clicks_on_task_retry(
    spark, database, tmp_path
):
    class FlakyVideoTraffic(VideoTraffic):
        def store(self, batch_df, delivery):
            super().store(fail_first_task_attempts(batch_df), delivery)

    source = FakeTopic(spark, tmp_path)
    job = FlakyVideoTraffic(TableTarget(database))
    source.deliver(
        make_message(1),
        make_message(1),
        make_message(2),
        make_message(second=NOON + 15),
    )
    job.catch_up(source.topic, source.progress)
    assert collect_sorted_rows(job.results(), since=NOON) == [("a", 3, 2, 10)]


def test_write_does_not_commit_stale_task_output_from_interrupted_write(
    spark, database, results
):
    committed_task_dir = (
        results_table_path(database) / "_temporary/0/task_1_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    shutil.move(
        results_table_path(database) / "event_date=1970-01-01", committed_task_dir
    )
    spark.sql(f"MSCK REPAIR TABLE {database.name}.results DROP PARTITIONS")

    results.add(make_df(spark, ROWS, RESULTS.columns))
    assert collect_sorted_rows(results.read().drop("event_date")) == ROWS


def test_write_recovers_unregistered_partition_from_interrupted_write(
    spark, database, results
):
    spark.sql(
        f"ALTER TABLE {database.name}.results DROP PARTITION (event_date = '1970-01-01')"
    )
    assert results.read().isEmpty() and list(
        results_table_path(database).glob("*/part-*")
    )

    results.add(make_df(spark, ROWS, RESULTS.columns))
    assert collect_sorted_rows(results.read().drop("event_date")) == ROWS
