"""Check physical plan properties that matter at scale but go unnoticed on small inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.analytics import charts, dashboard, journeys, users, videos
from clickloom.operators.joins import lookup_join
from clickloom.operators.repeating import repeat_rows
from clickloom.operators.running import with_running_aggregates
from clickloom.plans import layers, quality, window_rebuild
from clickloom.session import scoped_settings
from clickloom.sources import snapshot

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def history(spark, odd_dir) -> DataFrame:
    return snapshot.event_history(spark, odd_dir)


def rows_per_task(df: DataFrame, column: str) -> list[int]:
    arrow_table = df.select(F.spark_partition_id().alias("task"), column).toArrow()
    return arrow_table["task"].value_counts().field("counts").to_pylist()


def test_topic_date_filter_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(
        layers.land(snapshot.topic(spark, odd_dir).read_days(["2026-03-30"]))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(arrived_at.*LessThan\(arrived_at", plan
    )
    assert "ReadSchema: struct<arrived_at:timestamp,payload:string>" in plan


def test_summary_prunes_partitions_and_columns(database, plan_of):
    plan = plan_of(layers.summarize(database.table(layers.DETAIL).read(["2026-03-30"])))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2026-03-30", plan)
    assert "ReadSchema: struct<user_id:int,video_id:string,action:string>" in plan


def test_cleaning_parses_json_once_without_shuffle(spark, odd_dir, plan_of):
    raw_df = snapshot.raw_events(spark, odd_dir)
    plan = plan_of(layers.clean(raw_df))
    assert plan.count("from_json") == 1 and "Exchange" not in plan
    assert plan_of(quality.build_quality_report(raw_df)).count("from_json") == 1


def test_hot_list_applies_group_limit_before_shuffle(history, plan_of):
    plan = plan_of(layers.hot_list(layers.summarize(history)), "simple")
    assert re.search(
        r"Exchange hashpartitioning\(event_date.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "report",
    [
        charts.trending,
        dashboard.traffic_rollup,
        journeys.attribute_reactions,
        journeys.engagement_funnel,
        journeys.transitions,
        users.active_users,
        users.profiles,
        users.retention_cohorts,
        users.sessions,
        videos.rolling_week,
        window_rebuild.window_hot_lists,
        window_rebuild.window_traffic,
    ],
)
def test_reports_avoid_single_partition_cross_joins_and_python_udfs(
    history, plan_of, report
):
    slow_operator_pattern = "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython"
    assert not re.findall(slow_operator_pattern, plan_of(report(history)))


def test_transitions_evaluate_window_once_for_counts_and_totals(history, plan_of):
    transitions_df = journeys.transitions(history)
    transitions_df.collect()
    final_plan = plan_of(transitions_df, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("Window [") == 1


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, NO_BROADCASTS | skew_join_settings):
        row_counts = rows_per_task(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]), "id"
        )
    assert sum(row_counts) == 90_000 and max(row_counts) < 10_000


def test_global_running_total_is_balanced_across_tasks(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_running_aggregates(
            spark.range(80_000), [F.desc("id")], totals={"rank": F.lit(1)}
        )
        row_counts = rows_per_task(ranked_df, "rank")
    assert len(row_counts) == 8 and max(row_counts) < 15_000


def test_repeat_rows_distributes_copies_of_one_row_across_tasks(spark):
    repeated_df = repeat_rows(
        spark.range(1).withColumn("times", F.lit(400_001)), "times"
    )
    row_counts = rows_per_task(repeated_df, "copy")
    assert len(row_counts) == 8 and max(row_counts) < 80_000
    assert sorted(repeated_df.toArrow()["copy"].to_pylist()) == list(range(1, 400_002))
