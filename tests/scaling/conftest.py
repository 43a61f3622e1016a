"""Fixtures for synthetic traffic and settings that simulate large-scale runs on small tables."""

import random

import pyarrow.parquet as pq
import pytest

from clickloom.session import scoped_settings
from tests.building import NOON, make_arrow_table, make_detail_df, make_event


@pytest.fixture
def unmerged_tasks(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def audiences() -> dict[str, set[int]]:
    """Return users by video. Nearly all pairs overlap, but only v0 and its sequel are similar."""
    rng = random.Random(1)
    users_by_video = {
        f"v{video}": set(rng.sample(range(400), 40)) for video in range(1000)
    }
    return users_by_video | {"v0-sequel": users_by_video["v0"] | {400}}


@pytest.fixture
def clicks(spark, audiences, unmerged_tasks):
    rng = random.Random(2)
    events = [
        make_event(user, video, second=NOON + rng.randrange(1000))
        for video, users in audiences.items()
        for user in users
    ]
    return make_detail_df(spark, events)


@pytest.fixture
def long_history(tmp_path, monkeypatch) -> str:
    """Write a 30,000-event snapshot (a click and a like per user); target 1,000 rows per task."""
    monkeypatch.setattr("clickloom.session.TASK_ROWS", 1000, raising=False)
    monkeypatch.setattr("clickloom.session.TASK_BYTES", 16 << 10, raising=False)
    events = [
        make_event(user, f"v{user}", action, NOON + 30 * user + delay)
        for user in range(15_000)
        for action, delay in (("click", 0), ("like", 7))
    ]
    table = make_arrow_table("event_history", events)
    pq.write_table(table, tmp_path / "event_history.parquet", row_group_size=500)
    return str(tmp_path)
