"""Tests that a resumed job reads prior visits once and still completes an interrupted batch."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.functions.times import DAY
from clickloom.streaming.landing import CorrectedTraffic
from tests.building import NOON, FakeTopic, make_message, collect_sorted_rows
from tests.measuring import measured


def test_resumed_job_reads_prior_visits_once(spark, database, tmp_path):
    source = FakeTopic(spark, tmp_path)
    job = CorrectedTraffic(database)
    source.deliver(*(make_message(user) for user in range(1000)))
    job.catch_up(source.topic, source.progress)
    source.deliver(make_message(7), make_message(1000))
    with measured(spark) as usage:
        job.catch_up(source.topic, source.progress)
    assert collect_sorted_rows(job.results(), since=NOON) == [("a", 1002, 1001, 10)]
    assert usage.rows_read < 1100


@pytest.mark.parametrize("stop_at", ["_totals", "_visits"])
def test_interrupted_batch_with_edge_cases_is_counted_exactly_once(
    spark, database, tmp_path, monkeypatch, stop_at
):
    source = FakeTopic(spark, tmp_path)
    job = CorrectedTraffic(database)
    clicks = [make_message(), make_message(), make_message(video="", second=NOON - DAY)]
    # The malformed payloads are synthetic test data.
    edge_cases = [
        make_message(None),
        make_message(video=None),
        make_message(second=None),
        "cut {",
        "",
        None,
    ]
    source.deliver(*clicks, *edge_cases)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(getattr(job, stop_at), "add", Mock(side_effect=ConnectionError))
        job.catch_up(source.topic, source.progress)
    job.catch_up(source.topic, source.progress)
    source.deliver(*clicks, *edge_cases)
    job.catch_up(source.topic, source.progress)
    assert collect_sorted_rows(job.results(), since=NOON) == [
        ("", 2, 1, 10 - DAY),
        ("a", 4, 1, 10),
    ]
