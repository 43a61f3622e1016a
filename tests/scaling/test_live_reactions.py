"""The streaming reaction join stores most clicks only once without missing any matches."""

import random
import re

from clickloom.functions.times import SESSION_GAP_SECONDS
from clickloom.sinks.targets import TableTarget
from clickloom.streaming.behaviour import ReactionsAfterClick
from tests.building import NOON, FakeTopic, make_message, collect_sorted_rows
from tests.measuring import measured


def unicode_escape(text: str) -> str:
    return "".join(f"\\u{ord(char):04x}" for char in text)


def test_most_clicks_are_shuffled_once(spark, database, tmp_path):
    source = FakeTopic(spark, tmp_path)
    job = ReactionsAfterClick(TableTarget(database))
    source.deliver(
        *(make_message(user, second=NOON + 97 * user) for user in range(1000))
    )
    with measured(spark) as metrics:
        job.catch_up(source.topic, source.progress)
    assert 1000 <= sum(metrics.shuffled_rows_by_stage.values()) <= 1300


def test_both_join_sides_filter_payloads_before_parsing(
    spark, database, tmp_path, capsys
):
    source = FakeTopic(spark, tmp_path)
    job = ReactionsAfterClick(TableTarget(database))
    job.transform(source.topic.stream(source.progress)).explain("formatted")
    filter_terms = re.findall(
        r"Contains\(payload#\d+, (\w+)\)", capsys.readouterr().out
    )
    assert sorted(filter_terms) == ["click", "comment", "like", "share"]


def test_join_matches_brute_force_reference(spark, database, tmp_path):
    rng = random.Random(3)
    timestamps = [
        bucket * SESSION_GAP_SECONDS + delta
        for bucket in range(-9, 9)
        for delta in (-1, 0, 1, 900)
    ]
    events = [
        (rng.randrange(12), rng.choice(["a", ""]), action, rng.choice(timestamps))
        for action in rng.choices(["click", "like", "comment", "share"], k=1200)
    ]
    clicks = [(event[:2], event[3]) for event in events if event[2] == "click"]
    expected = [
        (0, offset, *event)
        for offset, event in enumerate(events)
        if event[2] != "click"
        and any(
            key == event[:2] and 0 <= event[3] - click_ts <= SESSION_GAP_SECONDS
            for key, click_ts in clicks
        )
    ]
    source = FakeTopic(spark, tmp_path)
    job = ReactionsAfterClick(TableTarget(database))
    for batch in (events[:600], events[600:]):
        source.deliver(*(make_message(*event) for event in batch))
        job.catch_up(source.topic, source.progress)
    assert collect_sorted_rows(job.results()) == expected


def test_join_uses_parsed_fields_of_escaped_duplicate_and_malformed_messages(
    spark, database, tmp_path
):
    # The escaped and malformed payloads are synthetic test data.
    click = make_message(1, 7).replace("click", unicode_escape("click"))
    share = make_message(1, "7", "share").replace("share", unicode_escape("share"))
    incomplete_messages = [
        make_message(user, video, action, timestamp)
        for user, video, timestamp in (
            (None, "a", NOON),
            (2, None, NOON),
            (2, "a", None),
        )
        for action in ("click", "like")
    ]
    source = FakeTopic(spark, tmp_path)
    job = ReactionsAfterClick(TableTarget(database))
    source.deliver(
        share,
        share,
        click,
        make_message(3, "click", "like"),
        *incomplete_messages,
        None,
        "",
        "like {",
    )
    job.catch_up(source.topic, source.progress)
    assert collect_sorted_rows(job.results()) == [
        (0, offset, 1, "7", "share", NOON) for offset in (0, 1)
    ]
