"""Test streaming jobs across micro-batches, restarts and replays."""

import time
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, HOUR
from clickloom.plans.warehouse import Warehouse
from clickloom.session import scoped_settings
from clickloom.sinks.jdbc import JdbcTarget
from clickloom.sinks.parts import MicroBatch
from clickloom.sinks.targets import TableTarget
from clickloom.sources import snapshot
from clickloom.sources.topic import KafkaTopic
from clickloom.specs import load_spec_sql
from clickloom.streaming.behaviour import (
    DistinctEvents,
    NewUsers,
    ReactionsAfterClick,
    UserSessions,
)
from clickloom.streaming.combining import pre_aggregate_in_partition
from clickloom.streaming.event_clock import EventClock
from clickloom.streaming.landing import CorrectedTraffic, LandAndClean
from clickloom.streaming.monitoring import MessageQuality
from clickloom.streaming.running_day import DailyHotVideos, DailyReach, VideoDaily
from clickloom.streaming.traffic import (
    HotVideos,
    SiteTraffic,
    SlidingHotVideos,
    SpikeAlerts,
    VideoTraffic,
)
from tests.building import (
    NOON,
    FakeTopic,
    make_df,
    make_message,
    collect_sorted_rows,
    to_epoch_seconds,
)
from tests.comparing import assert_same_table, run_sql

TODAY, A_MONTH_ON = "2026-03-30", "2026-04-29"


@pytest.fixture
def inbox(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path)


@pytest.fixture
def target(database) -> TableTarget:
    return TableTarget(database)


def message_at(offset_seconds: int, user=1, video="a", action="click") -> str:
    return make_message(user, video, action, NOON + offset_seconds)


def deliver_and_run(job, inbox: FakeTopic, *payloads: str, **options) -> list[tuple]:
    """Deliver messages, run the job from its checkpoint, and return all rows in its sink."""
    if payloads:
        inbox.deliver(*payloads)
    job.catch_up(inbox.topic, inbox.progress, **options)
    return collect_sorted_rows(job.results(), since=NOON)


def list_table_files(database, table_name: str) -> set[Path]:
    return set(
        Path(database.folder.uri.removeprefix("file:"), table_name).glob("*/part-*")
    )


def test_window_is_emitted_once_when_click_watermark_reaches_its_end(inbox, target):
    job = VideoTraffic(target)
    assert (
        deliver_and_run(
            job,
            inbox,
            message_at(0),
            message_at(9, user=2),
            message_at(14),
            message_at(99, action="like"),
            "broken {",
        )
        == []
    )
    first_window = ("a", 3, 2, 10)
    assert deliver_and_run(job, inbox, message_at(3), message_at(15)) == [first_window]
    late_messages = [message_at(9, user=3), message_at(-5, video="never seen")]
    assert deliver_and_run(job, inbox, *late_messages, message_at(25)) == [
        ("a", 2, 1, 20),
        first_window,
    ]


def test_restart_does_not_reread_messages(inbox, target):
    input_file = inbox.deliver(message_at(0), message_at(1))
    deliver_and_run(VideoTraffic(target), inbox)
    input_file.write_text("no longer a Parquet file")
    assert deliver_and_run(
        VideoTraffic(target), inbox, message_at(2), message_at(15)
    ) == [("a", 3, 1, 10)]


def test_job_can_start_from_latest_offset(inbox, target):
    job = VideoTraffic(target)
    assert (
        deliver_and_run(
            job, inbox, message_at(0, video="before"), message_at(50), from_newest=True
        )
        == []
    )
    assert deliver_and_run(
        job, inbox, message_at(1), message_at(15), from_newest=True
    ) == [("a", 1, 1, 10)]


def test_running_job_consumes_new_messages(inbox, target):
    job = VideoTraffic(target)
    query = job.start(inbox.topic, inbox.progress, every="100 milliseconds")
    try:
        inbox.deliver(message_at(0), message_at(15))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.results(), since=NOON) == [("a", 1, 1, 10)]


def test_new_checkpoint_preserves_existing_output(inbox, target):
    job = VideoTraffic(target)
    deliver_and_run(job, inbox, message_at(0), message_at(15))
    inbox.progress += "-new"
    deliver_and_run(job, inbox, from_newest=True)
    assert deliver_and_run(
        job, inbox, message_at(20), message_at(35), from_newest=True
    ) == [("a", 1, 1, 10), ("a", 1, 1, 30)]


def test_max_lead_prevents_future_timestamps_from_closing_windows(inbox, target):
    job = VideoTraffic(target, EventClock(max_lead=60))
    assert deliver_and_run(job, inbox, message_at(0), message_at(365 * DAY)) == []
    assert deliver_and_run(job, inbox, message_at(1), message_at(15)) == [
        ("a", 2, 1, 10)
    ]


def test_windows_of_any_duration_are_epoch_aligned(inbox, target):
    job = VideoTraffic(target, step=7 * HOUR)
    deliver_and_run(
        job, inbox, make_message(second=-1), make_message(second=0), message_at(0)
    )
    assert collect_sorted_rows(job.results()) == [("a", 1, 1, 0), ("a", 1, 1, 7 * HOUR)]


def test_ranking_and_traffic_jobs_track_offsets_independently(inbox, target):
    clicks = [
        message_at(1, user=None, video=video) for video in (9, 10, 11, 12, 13, 14, 14)
    ]
    assert deliver_and_run(VideoTraffic(target), inbox, *clicks, message_at(15)) == []
    assert deliver_and_run(HotVideos(target), inbox) == [
        (10, rank, video, 2 if rank == 1 else 1)
        for rank, video in enumerate(["14", "10", "11", "12", "13"], start=1)
    ]


@pytest.mark.parametrize(
    ("kind", "first", "second", "expected"),
    [
        (
            VideoTraffic,
            [message_at(0)],
            [message_at(1), message_at(15)],
            [("a", 2, 1, 10)],
        ),
        (
            HotVideos,
            [message_at(0)],
            [message_at(1), message_at(15)],
            [(10, 1, "a", 2)],
        ),
        (
            SlidingHotVideos,
            [message_at(0)],
            [message_at(61), message_at(125)],
            [(60, 1, "a", 1), (120, 1, "a", 2)],
        ),
        (
            SiteTraffic,
            [message_at(0)],
            [message_at(1, action="like"), message_at(65)],
            [(60, 1, 1, 1, 0, 0)],
        ),
        (
            SpikeAlerts,
            [message_at(0)] * 4 + [message_at(70)] * 6,
            [message_at(71)] * 6 + [message_at(130)] * 35 + [message_at(185)],
            [(120, "a", 12, 4)],
        ),
        (
            UserSessions,
            [message_at(0), message_at(1800, action="like")],
            [message_at(3600), message_at(5401), message_at(5405, user=2)],
            [(1, 0, 3600, 3, 2)],
        ),
        (
            DistinctEvents,
            [message_at(0, video=7), message_at(0, video=None)],
            [
                message_at(0, video="7"),
                message_at(0, video=None),
                make_message(second=-1),
            ],
            [(1, "7", "click", NOON), (1, "a", "click", -1), (1, None, "click", NOON)],
        ),
        (
            ReactionsAfterClick,
            [message_at(0), message_at(50, video="b", action="like")],
            [
                message_at(1800, action="share"),
                message_at(1801, action="like"),
                message_at(40, 1, "b"),
                message_at(45, 1, "b"),
            ],
            [(0, 1, 1, "b", "like", NOON + 50), (0, 2, 1, "a", "share", NOON + 1800)],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_state_survives_restart_and_replay_is_idempotent(
    inbox, target, kind, first, second, expected
):
    deliver_and_run(kind(target), inbox, *first)
    assert deliver_and_run(kind(target), inbox, *second) == expected
    inbox.forget_last_commit(kind.name)
    assert deliver_and_run(kind(target), inbox) == expected


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (LandAndClean, "stream_land_and_clean"),
        (VideoDaily, "stream_video_daily_upsert"),
        (DailyHotVideos, "stream_daily_hot_videos"),
        (NewUsers, "stream_new_users"),
        (MessageQuality, "stream_message_quality"),
    ],
)
def test_output_is_independent_of_batch_boundaries(
    spark, database, inbox, odd_dir, kind, statement
):
    history_df = snapshot.event_history(spark, odd_dir)
    job = kind(database, history_df) if kind is NewUsers else kind(database)
    messages = pq.read_table(f"{odd_dir}/topic_messages.parquet")
    batch_size = len(messages) // 3 + 1
    for batch_index in range(3):
        pq.write_table(
            messages.slice(batch_index * batch_size, batch_size),
            inbox.folder / f"{batch_index}.parquet",
        )
        job.catch_up(inbox.topic, inbox.progress)
    inbox.forget_last_commit(job.name)
    job.catch_up(inbox.topic, inbox.progress)
    assert_same_table(
        job.results(), run_sql(load_spec_sql("clickloom.streaming", statement), odd_dir)
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (VideoDaily, [(TODAY, "a", 2, 2, 1, 0, 0), (A_MONTH_ON, "a", 2, 1, 0, 0, 0)]),
        (DailyHotVideos, [(TODAY, "a", 2, 1), (A_MONTH_ON, "a", 2, 1)]),
        (DailyReach, [(TODAY, "a", 2, 2), (A_MONTH_ON, "a", 2, 1)]),
        (
            MessageQuality,
            [(60, 4, 1, 0, 0, 0, 0, 0), (30 * DAY + 60, 2, 0, 0, 0, 0, 2, 0)],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_no_data_loss_when_partition_lags_thirty_days(database, inbox, kind, expected):
    late_messages = [message_at(0), message_at(0, user=2, action="like"), "broken {"]
    for days, payloads in (
        (0, [message_at(0)]),
        (30, [message_at(0)]),
        (30, [message_at(0)]),
        (0, late_messages),
    ):
        inbox.deliver(*payloads, arrived=NOON + days * DAY)
        kind(database).catch_up(inbox.topic, inbox.progress)
    assert collect_sorted_rows(kind(database).results(), since=NOON) == expected
    inbox.forget_last_commit(kind.name)
    assert deliver_and_run(kind(database), inbox) == expected


@pytest.mark.parametrize("kind", [VideoDaily, DailyReach])
def test_batch_writes_only_changed_videos(database, inbox, kind):
    deliver_and_run(
        kind(database), inbox, *(message_at(0, video=video) for video in range(200))
    )
    files_before = list_table_files(database, kind.layout.name)
    deliver_and_run(kind(database), inbox, message_at(0, video=7))
    (new_file,) = list_table_files(database, kind.layout.name) ^ files_before
    assert pq.read_metadata(new_file).num_rows == 1


def test_producer_clock_skew_does_not_drop_join_matches(inbox, target):
    job = ReactionsAfterClick(target)
    clock_skew = 3650 * DAY
    deliver_and_run(
        job,
        inbox,
        message_at(clock_skew),
        message_at(clock_skew, action="like"),
        message_at(0, user=2),
    )
    deliver_and_run(job, inbox, message_at(5, user=3))
    matches = deliver_and_run(
        job,
        inbox,
        message_at(9, user=2, action="like"),
        message_at(9, user=3, action="share"),
    )
    assert [row[2:5] for row in matches] == [
        (1, "a", "like"),
        (2, "a", "like"),
        (3, "a", "share"),
    ]


@pytest.mark.parametrize("kind", [DistinctEvents, ReactionsAfterClick])
def test_state_is_evicted_by_processing_time(inbox, target, monkeypatch, kind):
    monkeypatch.setattr(ReactionsAfterClick, "_CLOCK_SKEW", timedelta(0))
    query = kind(target, remember_seconds=0).start(
        inbox.topic, inbox.progress, every="1 second"
    )
    try:
        for user in range(3):
            inbox.deliver(message_at(0, user), message_at(0, user, "b", "like"))
            query.processAllAvailable()
    finally:
        query.stop()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsRemoved for operator in state_operators) >= 2


def test_deduplicates_events_from_lagging_partition(inbox, target):
    job = DistinctEvents(target, remember_seconds=1)
    for days, payloads in (
        (0, [message_at(0)]),
        (30, [message_at(1)]),
        (30, [message_at(2)]),
        (0, [message_at(0), message_at(3), message_at(3)]),
    ):
        inbox.deliver(*payloads, arrived=NOON + days * DAY)
        stored_rows = deliver_and_run(job, inbox)
    assert stored_rows == [(1, "a", "click", NOON + second) for second in range(4)]


def test_deduplicates_future_dated_event_after_state_eviction(spark, target):
    job = DistinctEvents(target)
    event = (1, "a", "click", int(time.time()) + 3650 * DAY)
    timestamp_columns = dict.fromkeys(("arrived_at", "read_at"), F.current_timestamp())
    batch_df = make_df(spark, [event], job.layout.columns).withColumns(
        timestamp_columns
    )
    for batch_id in range(2):
        job.store(batch_df, MicroBatch("query", batch_id, may_repeat=False))
    assert collect_sorted_rows(job.results()) == [event]


def test_duplicate_lookup_reads_only_partitions_of_events_past_state_retention(
    database, inbox, target
):
    job = DistinctEvents(target)
    now = int(time.time())
    deliver_and_run(
        job, inbox, message_at(-DAY), make_message(second=now), make_message(second=-1)
    )
    corrupted_files = {
        file
        for file in list_table_files(database, job.layout.name)
        if "=1969" not in str(file)
    }
    for file in corrupted_files:
        file.write_text("corrupted on purpose: reading this file would fail")
    query = job.start(inbox.topic, inbox.progress, every="100 milliseconds")
    try:
        recent_messages = [make_message(user, second=now) for user in (1, 2)]
        for payloads in ([make_message(second=-1), message_at(0)], recent_messages):
            inbox.deliver(*payloads, arrived=now)
            query.processAllAvailable()
    finally:
        query.stop()
    intact_df = database.spark.read.parquet(
        *map(str, list_table_files(database, job.layout.name) - corrupted_files)
    )
    assert collect_sorted_rows(intact_df.select("user_id", "event_ts")) == [
        (1, -1),
        (1, NOON),
        (2, now),
    ]


def test_known_and_registered_users_are_not_shuffled(spark, database, inbox, capsys):
    job = NewUsers(database, spark.range(1, 1000).toDF("user_id"))
    assert deliver_and_run(job, inbox, message_at(0), message_at(0, user=5000)) == [
        (5000, 0, "a", "click")
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.news(job.transform(inbox.topic.read())).explain()
    plan = capsys.readouterr().out
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 1


def test_warehouse_publishes_streamed_day_without_topic(
    spark, database, inbox, odd_dir
):
    LandAndClean(database).catch_up(snapshot.topic(spark, odd_dir), inbox.progress)
    warehouse = Warehouse(database)
    warehouse.publish([TODAY])
    expected = run_sql(load_spec_sql("clickloom.plans", "daily_warehouse_run"), odd_dir)
    assert_same_table(warehouse.hot_videos(), expected)
    warehouse.backfill(TODAY, TODAY)
    assert_same_table(warehouse.hot_videos(), expected)


def test_raw_payloads_are_ingested_unchanged_exactly_once(database, inbox):
    job = LandAndClean(database)
    payloads = [message_at(0), message_at(0), "", None, "cut {"]
    deliver_and_run(job, inbox, *payloads)
    inbox.forget_last_commit(job.name)
    deliver_and_run(job, inbox)
    assert [row[2] for row in collect_sorted_rows(job.raw.read())] == payloads


def test_late_clicks_correct_stored_windows(database, inbox):
    job = CorrectedTraffic(database)
    assert deliver_and_run(job, inbox, message_at(0), message_at(DAY)) == [
        ("a", 1, 1, 10),
        ("a", 1, 1, DAY + 10),
    ]
    corrected_rows = [("a", 1, 1, DAY + 10), ("a", 3, 2, 10)]
    assert (
        deliver_and_run(job, inbox, message_at(1), message_at(2, user=2))
        == corrected_rows
    )
    inbox.forget_last_commit(job.name)
    assert deliver_and_run(job, inbox) == corrected_rows


def test_late_click_appends_one_row_without_rewriting_files(database, inbox):
    job = CorrectedTraffic(database)
    deliver_and_run(job, inbox, *(message_at(10 * window) for window in range(200)))
    files_before = list_table_files(database, job.layout.name)
    assert ("a", 2, 1, 80) in deliver_and_run(job, inbox, message_at(71))
    (new_file,) = list_table_files(database, job.layout.name) ^ files_before
    assert pq.read_metadata(new_file).num_rows == 1


def test_corrections_survive_compaction_and_replay(database, inbox, monkeypatch):
    monkeypatch.setattr("clickloom.sinks.parts.FOLD_EVERY", 3)
    job = CorrectedTraffic(database)
    corrected_rows = [("a", 1, 1, 20), ("a", 5, 3, 10)]
    deliver_and_run(job, inbox, message_at(0), message_at(10))
    deliver_and_run(job, inbox, message_at(1), message_at(2, user=2))
    assert (
        deliver_and_run(job, inbox, message_at(3, user=2), message_at(4, user=3))
        == corrected_rows
    )
    inbox.forget_last_commit(job.name)
    assert deliver_and_run(job, inbox) == corrected_rows


def test_approx_distinct_users_are_counted_once_across_batches(database, inbox):
    job = DailyReach(database)
    deliver_and_run(job, inbox, *(message_at(0, user) for user in range(3000)))
    deliver_and_run(job, inbox, *(message_at(0, user) for user in range(2000, 5000)))
    inbox.forget_last_commit(job.name)
    assert deliver_and_run(job, inbox) == [
        ("2026-03-30", "a", 6000, pytest.approx(5000, rel=0.05))
    ]


def test_skewed_key_is_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(0, 50_000, 1, 1).select(
        F.lit(None).cast("string").alias("key"), "id"
    )
    aggregates = {"last": ("id", "max"), "all": ("id", "list")}
    aggregated_rows = pre_aggregate_in_partition(
        skewed_df, ["key"], aggregates
    ).collect()
    assert len(aggregated_rows) <= 5
    assert [row_id for row in aggregated_rows for row_id in row["all"]] == list(
        range(50_000)
    )
    assert all(row["last"] == row["all"][-1] for row in aggregated_rows)


def create_embedded_jdbc_target(spark, **options: str) -> JdbcTarget:
    """Create an in-memory Derby target in the test JVM, with no open port and a dummy password."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcTarget(spark, url, {"user": "app", "password": "made-up", **options})


def test_jdbc_target_writes_each_row_exactly_once(spark, inbox):
    target = create_embedded_jdbc_target(
        spark, createTableColumnTypes="video_id VARCHAR(400)"
    )
    assert HotVideos(target).results().isEmpty()
    expected = [(10, 1, "b", 2), (10, 2, "a", 1)]
    assert (
        deliver_and_run(
            HotVideos(target),
            inbox,
            message_at(0),
            *[message_at(1, video="b")] * 2,
            message_at(15),
        )
        == expected
    )
    inbox.forget_last_commit(HotVideos.name)
    assert deliver_and_run(HotVideos(target), inbox) == expected


def test_task_retry_after_commit_adds_no_duplicates(spark, monkeypatch):
    table = create_embedded_jdbc_target(spark).open(DistinctEvents.layout)
    original_stage = table._stage
    monkeypatch.setattr(table, "_stage", lambda df: original_stage(df.union(df)))
    rows = [(1, "a", "click", 5), (1, None, "like", 6)]
    table.add(make_df(spark, rows, DistinctEvents.layout.columns), may_repeat=False)
    assert collect_sorted_rows(table.read()) == rows
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.add(make_df(spark, rows, DistinctEvents.layout.columns), may_repeat=False)


def test_create_table_options_include_key_columns(spark):
    def get_create_table_options(url: str, **options: str) -> str:
        return JdbcTarget(spark, url, options).options_for(HotVideos.layout)[
            "createTableOptions"
        ]

    assert "MergeTree ORDER BY (window_end, rank)" in get_create_table_options(
        "jdbc:clickhouse://host/db"
    )
    assert (
        get_create_table_options("jdbc:other:db", createTableOptions="KEY ({key})")
        == "KEY (window_end, rank)"
    )


@pytest.mark.parametrize("in_catalog", [True, False])
def test_retry_completes_partially_inserted_batch(spark, target, in_catalog):
    table = (target if in_catalog else create_embedded_jdbc_target(spark)).open(
        DistinctEvents.layout
    )
    rows = [(1, "a", "click", -5), (1, None, "like", 6), (2, "a", "click", DAY)]
    table.add(make_df(spark, rows[:2], DistinctEvents.layout.columns))
    table.add(make_df(spark, rows, DistinctEvents.layout.columns))
    assert collect_sorted_rows(table.read().drop("event_date")) == rows


def test_each_batch_appends_one_file_to_shared_date_partition(
    spark, database, inbox, target
):
    job = VideoTraffic(target)
    for start in (0, 20):
        deliver_and_run(
            job,
            inbox,
            *(message_at(start, video=video) for video in range(50)),
            message_at(start + 15),
        )
    partitions_df = spark.sql(f"SHOW PARTITIONS {database.name}.video_pv")
    assert collect_sorted_rows(partitions_df) == [("event_date=2026-03-30",)]
    assert len(job.results().inputFiles()) == 2


def test_kafka_reader_receives_expected_offset_options(spark):
    """Mock the Kafka connector with a reader that returns one record in the Kafka schema."""
    record = (2, 7, datetime.fromtimestamp(NOON, UTC), "é".encode())
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    reader = Mock()
    reader.format.return_value = reader.options.return_value = reader
    reader.load.return_value = spark.createDataFrame([record], schema)
    session = Mock(read=reader, readStream=reader)
    topic = KafkaTopic(session, "host:1", "events", {"minPartitions": "9"})
    common_options = {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "events",
        "minPartitions": "9",
    }

    assert collect_sorted_rows(topic.read_days(["2026-03-30"])) == [
        (2, 7, NOON, "é", "2026-03-30")
    ]
    assert reader.options.call_args.kwargs == common_options | {
        "startingTimestamp": f"{to_epoch_seconds('2026-03-30')}000",
        "endingTimestamp": f"{to_epoch_seconds('2026-03-31')}000",
        "startingOffsetsByTimestampStrategy": "latest",
        "maxRecordsPerPartition": "2000000",
    }
    for from_newest, starting_offsets in ((True, "latest"), (False, "earliest")):
        topic.stream("unused", from_newest)
        assert reader.options.call_args.kwargs == common_options | {
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": "100000",
        }
    reader.format.assert_called_with("kafka")
