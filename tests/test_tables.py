"""Test table overwrite semantics and recovery from failed writes."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom.scratch import materialize, get_checkpoint_root
from clickloom.session import scoped_settings
from clickloom.sinks.parts import FOLD_EVERY, MicroBatch, PartsTable
from clickloom.sinks.tables import Database, Layout, Table
from tests.building import make_df, collect_sorted_rows

COLUMNS = "name string, amount bigint, day string"
LAYOUT = Layout("amounts", COLUMNS, ("day",))
INITIAL_ROWS = [("a", 1, "mon"), ("b", 2, "mon"), ("c", 3, "tue"), ("d", 4, "wed")]


@pytest.fixture
def table(spark, database) -> Table:
    table = database.table(LAYOUT)
    assert table.append(make_df(spark, INITIAL_ROWS, COLUMNS)) == len(INITIAL_ROWS)
    return table


def test_replace_overwrites_only_written_and_listed_partitions(spark, table):
    assert (
        table.replace(make_df(spark, [("x", 9, "mon")], COLUMNS), ["mon", "tue", "sun"])
        == 1
    )
    assert collect_sorted_rows(table.read()) == [("d", 4, "wed"), ("x", 9, "mon")]


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = (
        make_df(spark, INITIAL_ROWS, COLUMNS)
        .repartition(2)
        .withColumn("amount", F.raise_error("no"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, ["mon"])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_partition_values_can_be_arbitrary_strings(spark, database):
    days = ["", " ", "007", "a/b", "it's", "1e3", "{x}", "%41"]
    rows = [("a", amount, day) for amount, day in enumerate(days)]
    table = database.table(LAYOUT)
    table.replace(make_df(spark, rows, COLUMNS), days)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read(days))
        == rows
    )
    assert sorted(table.partitions()) == sorted((day,) for day in days)
    table.replace(make_df(spark, [], COLUMNS), days)
    assert table.read().isEmpty()


def test_upsert_updates_and_inserts_with_nullable_keys(spark, table):
    for amount in (7, 8):
        updates_df = make_df(
            spark, [("a", amount, "mon"), (None, amount, "mon")], COLUMNS
        )
        table.upsert(updates_df, ["day", "name"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 8, "mon"),
        *INITIAL_ROWS[1:],
        (None, 8, "mon"),
    ]


def test_next_writer_recovers_interrupted_rewrite(spark, database, table, monkeypatch):
    def clear_partition_and_fail(self, *args):
        self._empty(["mon"])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", clear_partition_and_fail)
        table.rewrite(
            table.read_for_update(["mon"]).withColumn("amount", F.col("amount") * 10)
        )
    assert table.read(["mon"]).isEmpty()

    reopened_table = database.table(LAYOUT)
    assert collect_sorted_rows(reopened_table.read_for_update(["mon"])) == [
        ("a", 10, "mon"),
        ("b", 20, "mon"),
    ]
    reopened_table.replace(make_df(spark, [("z", 0, "mon")], COLUMNS))
    assert collect_sorted_rows(reopened_table.read_for_update()) == [
        *INITIAL_ROWS[2:],
        ("z", 0, "mon"),
    ]


def test_new_catalog_discovers_existing_files(spark, database, table):
    new_database = Database(spark, f"{database.name}_later", database.folder.uri)
    assert collect_sorted_rows(new_database.table(LAYOUT).read()) == INITIAL_ROWS


def test_replace_preserves_other_partitions_of_externally_created_table(
    spark, database
):
    table_name = f"{database.name}.amounts"
    spark.sql(
        f"CREATE TABLE {table_name} ({COLUMNS}) USING parquet PARTITIONED BY (day)"
    )
    table = database.table(LAYOUT)
    table.append(make_df(spark, INITIAL_ROWS, COLUMNS))
    table.replace(make_df(spark, INITIAL_ROWS[:1], COLUMNS))
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], *INITIAL_ROWS[2:]]


def test_schema_evolution_adds_columns_without_affecting_existing_readers(
    spark, database, table
):
    evolved_layout = Layout("amounts", f"note string, {COLUMNS}", ("day",))
    database.table(evolved_layout).append(
        make_df(spark, [("kept", "e", 5, "wed")], evolved_layout.columns)
    )
    table.rewrite(table.read_for_update(["wed"]))
    table.append(make_df(spark, [("f", 6, "wed")], COLUMNS))
    assert collect_sorted_rows(table.read(["wed"])) == [
        ("d", 4, "wed"),
        ("e", 5, "wed"),
        ("f", 6, "wed"),
    ]
    assert collect_sorted_rows(database.table(evolved_layout).read().dropna()) == [
        ("kept", "e", 5, "wed")
    ]


def test_new_catalog_recovers_bucket_count(spark, database):
    layout = Layout("bucketed", COLUMNS, ("day",), bucket_by="name")
    database.table(layout).append(make_df(spark, INITIAL_ROWS, COLUMNS))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reopened_table = Database(
            spark, f"{database.name}_later", database.folder.uri
        ).table(layout)
    assert ("Num Buckets", "8", "") in spark.sql(
        f"DESCRIBE EXTENDED {reopened_table.name}"
    ).collect()


def test_parts_compaction_does_not_double_count_replayed_batch(spark, database):
    totals_table = PartsTable(database, LAYOUT, [F.sum("amount").alias("amount")])
    batch_df = make_df(spark, [("a", 1, "mon"), (None, 2, "mon")], COLUMNS)
    for batch_id in (0, 1):
        totals_table.add(
            batch_df, ["mon"], MicroBatch("query", batch_id, may_repeat=False)
        )
    totals_table.add(
        batch_df.dropna(),
        ["mon"],
        MicroBatch("query", FOLD_EVERY - 1, may_repeat=False),
    )
    for _ in range(2):
        totals_table.add(
            batch_df, ["mon"], MicroBatch("query", FOLD_EVERY - 1, may_repeat=True)
        )
    assert collect_sorted_rows(totals_table.read()) == [
        ("a", "mon", 3),
        (None, "mon", 6),
    ]
    assert spark.table(f"{database.name}.amounts").count() == 4


def test_database_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError):
        Database(spark, "a`; DROP TABLE b")


def test_scoped_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(InterruptedError), scoped_settings(spark, overrides):
        raise InterruptedError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_settings


def test_scoped_settings_persist_until_last_overlapping_scope_exits(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    with ExitStack() as first_scope:
        first_scope.enter_context(scoped_settings(spark, {key: "DYNAMIC"}))
        with scoped_settings(spark, {key: "DYNAMIC"}):
            first_scope.close()
            assert spark.conf.get(key, None) == "DYNAMIC"
    assert spark.conf.get(key, None) is None


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)

    session.sparkContext.master = "local[2]"
    get_checkpoint_root(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
