"""End-to-end CLI tests, from argument parsing to output tables."""

from datetime import date

import pytest

from clickloom.analytics.jobs import active_users
from clickloom.cli import build_parser, main
from clickloom.plans import layers
from clickloom.plans.incremental import VideoTotals
from clickloom.plans.user_status import UserStatusHistory
from clickloom.plans.warehouse import Warehouse
from tests.building import (
    NOON,
    FakeTopic,
    make_detail_df,
    make_event,
    make_message,
    make_raw_df,
    collect_sorted_rows,
)

DAY = "2026-03-30"
DATE_RANGE_ARGS = ["--first", DAY, "--last", DAY]


@pytest.fixture
def inbox(spark, tmp_path) -> FakeTopic:
    source = FakeTopic(spark, tmp_path)
    source.deliver(
        make_message(1, "a"),
        make_message(2, "a"),
        make_message(2, "b", second=NOON + 15),
    )
    return source


@pytest.fixture
def run(database):
    return lambda *args: main([*map(str, args), "--database", database.name])


@pytest.fixture
def stored(spark, database):
    return lambda table, *columns: collect_sorted_rows(
        spark.table(f"{database.name}.{table}").select(*columns)
    )


@pytest.mark.parametrize(
    "line",
    [
        "daily --topic-files t",
        "daily --date 2026-03-30",
        "daily --topic-files t --date 2026-3-30",
        "backfill --first 2026-03-30 --last 2026-03-29",
        "rebuild-windows --first 2026-03-30 --last 2026-03-30 --widths 7",
        "--hive report active_users --snapshot s",
        "stream no_such_job --topic-files t --progress p",
        "stream video_daily --topic-files t --progress p --jdbc-url u",
        "stream distinct_events --topic-files t --progress p --allowance 9",
        "stream user_sessions --topic-files t --progress p --step 9",
        "stream hot_videos --topic-files t --progress p --jdbc-options /no/such/file",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2


def test_nightly_pipeline_end_to_end(run, stored, inbox, tmp_path, capsys):
    assert run("daily", "--date", DAY, "--topic-files", inbox.folder) == 0
    assert f"|{DAY}|a       |2  |1   |" in capsys.readouterr().out
    assert run("check", *DATE_RANGE_ARGS) == 0
    run("merge", "--date", DAY)
    assert stored("dws_video_totals", "video_id", "pv") == [("a", 2), ("b", 1)]
    assert stored("dws_video_own_day", "video_id", "uv") == [("a", 2), ("b", 1)]
    run("rebuild-windows", *DATE_RANGE_ARGS, "--widths", 60)
    assert stored("hot_videos_topn_rebuilt", "rank", "video_id") == [(1, "a"), (2, "b")]
    run("export-report", *DATE_RANGE_ARGS, "--path", tmp_path / "report")
    assert list((tmp_path / "report" / f"event_date={DAY}").glob("*.csv"))


def test_late_arriving_partition_is_merged_into_totals(spark, database, run, stored):
    for day in (DAY, "2026-03-29"):
        Warehouse(database).load_detail(make_detail_df(spark, [make_event(date=day)]))
        run("merge", "--date", day)
    assert stored("dws_video_totals", "first_date", "last_date", "pv") == [
        ("2026-03-29", DAY, 2)
    ]
    assert stored("dim_user_status", "status", "valid_from") == [
        ("active", date(2026, 3, 29))
    ]


def test_merge_rebuilds_only_when_partition_changes(
    spark, database, run, stored, monkeypatch
):
    for users in ([1], [1, 2]):
        Warehouse(database).load_detail(
            make_detail_df(spark, [make_event(user) for user in users])
        )
        run("merge", "--date", DAY)
    for table_cls in (VideoTotals, UserStatusHistory):
        monkeypatch.delattr(table_cls, "rebuild")
    run("merge", "--date", DAY)
    assert stored("dws_video_totals", "pv") == [(2,)]
    assert stored("dim_user_status", "user_id") == [(1,), (2,)]


def test_publishes_streamed_partition_and_erases_user(
    spark, run, stored, inbox, tmp_path
):
    stream_args = [
        "--topic-files",
        inbox.folder,
        "--progress",
        inbox.progress,
        "--once",
    ]
    run("stream", "land_and_clean", *stream_args, "--start", "oldest")
    run("publish", *DATE_RANGE_ARGS)
    assert stored("ads_hot_videos", "video_id", "pv") == [("a", 2), ("b", 1)]
    spark.range(2, 3).toDF("user_id").write.parquet(str(tmp_path / "users"))
    run("erase", "--users", tmp_path / "users")
    assert stored("ods_user_behavior", "msg_offset") == [(0,)]
    assert run("publish-checked", *DATE_RANGE_ARGS, "--path", tmp_path / "report") == 0
    assert stored("ads_hot_videos", "video_id", "pv") == [("a", 1)]


def test_detects_and_repairs_duplicate_load(run, stored, inbox, capsys):
    for _ in range(2):
        run("land", "--date", DAY, "--topic-files", inbox.folder)
    assert run("check", *DATE_RANGE_ARGS) == 1
    assert run("reconcile", *DATE_RANGE_ARGS, "--topic-files", inbox.folder) == 1
    assert f"|{DAY}|3|6|0|3|" in capsys.readouterr().out.replace(" ", "")
    assert run("reconcile-detail", *DATE_RANGE_ARGS) == 1
    run("remove-repeats", *DATE_RANGE_ARGS)
    assert run("reconcile-detail", *DATE_RANGE_ARGS) == 0
    assert stored("ads_hot_videos", "video_id", "pv") == [("a", 2), ("b", 1)]


def test_loads_files_quarantines_invalid_rows_and_exports_messages(
    run, stored, tmp_path
):
    partition_dir = tmp_path / "dump" / f"event_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "events.jsonl").write_text(f'{{"cut\n{make_message()}\n\n')
    run("load-files", "--path", partition_dir.parent)
    assert stored("ads_hot_videos", "video_id", "pv") == [("a", 1)]
    run("quarantine", *DATE_RANGE_ARGS)
    assert stored("dq_quarantine", "raw_json") == [("",), ('{"cut',)]
    run("export-messages", *DATE_RANGE_ARGS, "--path", tmp_path / "out")
    (part_file,) = (tmp_path / "out" / partition_dir.name).glob("part-*")
    assert part_file.read_text() == make_message().replace(" ", "") + "\n"


def test_repairs_rejected_rows_and_exports_them_as_messages(
    spark, database, run, tmp_path
):
    payloads = [
        make_message(user="1", action="Click "),
        make_message(),
        make_message(user="one"),
    ]
    database.table(layers.RAW).append(
        make_raw_df(spark, [(payload, DAY) for payload in payloads])
    )
    run("mend", *DATE_RANGE_ARGS, "--path", tmp_path)
    (part_file,) = tmp_path.glob("*/part-*")
    assert part_file.read_text() == make_message().replace(" ", "") + "\n"


def test_compaction_preserves_rows_and_writes_one_file(database, run, inbox):
    for _ in range(3):
        run("land", "--date", DAY, "--topic-files", inbox.folder)
    raw_table = database.table(layers.RAW)
    rows_before = collect_sorted_rows(raw_table.read())
    run("compact", "ods_user_behavior", *DATE_RANGE_ARGS)
    assert collect_sorted_rows(raw_table.read()) == rows_before
    assert len(raw_table.read().inputFiles()) == 1


def test_reports_and_models_read_from_warehouse_and_topic(
    spark, database, run, inbox, tmp_path, capsys
):
    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name)).select(*columns)
        )

    Warehouse(database).run_day(inbox.topic, DAY)
    run(
        "analyze", "hot_list_movement", *DATE_RANGE_ARGS, "--output", tmp_path / "lists"
    )
    assert read_output("lists", "video_id", "days_in_a_row") == [("a", 1), ("b", 1)]
    run(
        "predict", "recommend_videos", *DATE_RANGE_ARGS, "--output", tmp_path / "unseen"
    )
    assert read_output("unseen", "user_id", "video_id") == [(1, "b")]

    io_args = ["--topic-files", str(inbox.folder), "--output", str(tmp_path / "delays")]
    main(["analyze-topic", "arrival_delay_quantiles", *DATE_RANGE_ARGS, *io_args])
    assert read_output("delays", "percentile", "delay_ms") == [
        (50, 0),
        (90, 0),
        (95, 0),
        (99, 0),
    ]

    assert run("calendar", "--first", DAY, "--last", "2026-03-31") == 1
    assert "|ok|\n|2026-03-31|0|0|0|NULL|missing|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_runs_streaming_job_by_name(run, stored, inbox):
    stream_args = [
        "--topic-files",
        inbox.folder,
        "--progress",
        inbox.progress,
        "--once",
    ]
    run("stream", "video_traffic", *stream_args, "--start", "oldest")
    assert stored("video_pv", "video_id", "pv", "uv") == [("a", 2, 2)]
    run("stream", "hot_videos", *stream_args)
    assert stored("hot_videos_topn", "video_id") == []
    run(
        "stream",
        "site_traffic",
        *stream_args,
        "--start",
        "oldest",
        "--step",
        15,
        "--allowance",
        0,
    )
    assert stored("site_traffic", "window_end", "pv") == [(NOON + 15, 2)]


def test_reads_jdbc_options_from_file(tmp_path):
    # The password is a dummy test value.
    (tmp_path / "options").write_text("# access\nuser = app\n\npassword=made=up\n")
    command = f"stream hot_videos --kafka-servers h:1 --progress p --jdbc-options {tmp_path}/options"
    args = build_parser().parse_args(command.split())
    assert args.jdbc_options == {"user": "app", "password": "made=up"}


def test_report_writes_all_rows(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "report",
                "active_users",
                "--snapshot",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        active_users(spark, sample_dir)
    )
