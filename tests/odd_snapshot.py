"""A small snapshot that is far dirtier than real traffic. Everything in it is made up for the
tests, and the broken texts are broken on purpose."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from clickloom.functions.times import DAY, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from tests.building import make_message, to_epoch_seconds, write_snapshot

EDGE_CASE_VIDEOS = [
    None,
    "",
    " ",
    "7 ",
    " 7",
    "V7",
    "null",
    "\\N",
    '"',
    '""',
    'a,"b\\',
    "#7",
    "two\nlines",
    "car\rriage",
    "both\r\nends",
    "tab\t",
    "ｖ7",
    "\U0001f39e7",
    "vidéo",
    "vidéo",
    "x" * 300,
]
EDGE_CASE_DATES = [
    "",
    "yesterday",
    "2026-02-30",
    "2026/03/25",
    "2026-03-25 ",
    "2026-3-5",
    "20260325",
    "007",
    "2026-03-21\n",
    "0000-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    9,
    -86_401,
    MIN_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS - 1,
    MAX_EPOCH_SECONDS + 1,
    to_epoch_seconds("1582-10-10"),
    to_epoch_seconds("1899-12-31 23:59:59"),
    1_774_872_281_000,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "{}",
    "17",
    '"text"',
    "upstream fault",
    f"[{make_message()}]",
    '{"user_id": 1, "video_id": "a", "action": "click", "timest',
    '{"user_id": 1, "video_id": "a", "action": "click"',
    '{"user_id": 1, "action": "click", "video_id": "cut',
    '{"User_Id": 1, "video_id": "a", "action": "click"}',
    '{"previous": {"user_id": 1, "action": "click"}, "video_id": "a"}',
    '{"user_id": {"id": 1}, "video_id": "a", "action": "click", "timestamp": [1]}',
    '{\r\n "\\u0075ser_id" : 2,\n "action" : "\\u006cike", "video_id": 10, "timestamp": "5"\n}\t',
    '{"user_id": 3, "action": "share", "timestamp": 5.0, "": 1e3, "a\\"b": "\\\\", "s": "true"}',
    '{"big": 123456789012345678901234567890123456789012, "ok": false, "list": ["}"], "n": -0}',
]
EDGE_CASE_USERS = [None, "12", 1.5, 2**31, True]
EDGE_CASE_ACTIONS = [None, "", "Click", "click ", "preview"]
ACTIONS = ["click"] * 5 + ["like", "like", "comment", "share"]
# Gaps between events, chosen to fall on both sides of every threshold the jobs use.
EVENT_GAP_SECONDS = [0, 0, 1, 4, 5, 6, 10, 59, 60, 300, 1799, 1800, 1801]


def write_edge_case_snapshot(output_dir: Path) -> str:
    """Write the four snapshot tables with deterministic contents."""
    rng = random.Random(7)
    load_dates = [
        "2026-03-30",
        "2026-03-30",
        "2026-04-01",
        "2024-02-29",
        None,
        *EDGE_CASE_DATES,
    ]
    return write_snapshot(
        output_dir,
        topic_messages=_generate_topic_rows(rng),
        raw_events=_generate_raw_rows(rng),
        event_history=_generate_history_rows(rng),
        load_requests=[
            (i, load_date, "manual", 0) for i, load_date in enumerate(load_dates)
        ],
    )


def _events(
    rng: random.Random,
    start_date: str,
    num_days: int,
    num_sessions: int,
    users: list[int],
):
    """Yield (user, video, action, epoch seconds) by session; some have bursts or span midnight."""
    for _ in range(num_sessions):
        user, series = rng.choice(users), rng.randrange(8)
        hour = rng.choice([0, 11, 20, 23.99])
        event_ts = (
            to_epoch_seconds(start_date)
            + rng.randrange(num_days) * DAY
            + int(hour * 3600)
        )
        for _ in range(rng.randint(1, 10)):
            event_ts += rng.choice(EVENT_GAP_SECONDS)
            episode = 3 * (series + user % 7) + rng.randrange(3)
            video = _maybe_edge_case(rng, str(episode), EDGE_CASE_VIDEOS)
            copies = rng.choice([1] * 90 + [2] * 8 + [30, 31])
            yield from [(user, video, rng.choice(ACTIONS), event_ts)] * copies


def _generate_payloads(rng: random.Random, events):
    """Yield (payload, true epoch seconds) for each event, injecting random producer errors."""
    for user, video, action, event_ts in events:
        fields = {
            "user_id": _maybe_edge_case(rng, user, EDGE_CASE_USERS),
            "video_id": (
                int(video) if str(video).isdigit() and rng.random() < 0.5 else video
            ),
            "action": _maybe_edge_case(rng, action, EDGE_CASE_ACTIONS),
            "timestamp": _maybe_edge_case(
                rng, event_ts, [*EDGE_CASE_TIMESTAMPS, 2**63]
            ),
        }
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        yield _maybe_edge_case(rng, payload, EDGE_CASE_TEXTS), event_ts


def _generate_topic_rows(rng: random.Random) -> list[tuple]:
    users = [*range(25, 40), 0, -5, 2**31 - 1, -(2**31)]
    arrivals = [
        (
            (event_ts + rng.choice([0] * 8 + [-20, 3, 16, 7200, DAY])) * 1_000_000,
            payload,
        )
        for payload, event_ts in _generate_payloads(
            rng, _events(rng, "2026-03-29", 3, 250, users)
        )
    ]
    return [
        (n % 3, n // 3, micros + n % 2 * 999, payload)
        for n, (micros, payload) in enumerate(arrivals)
    ]


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    payloads = _generate_payloads(
        rng, _events(rng, "2026-03-24", 6, 150, list(range(20)))
    )
    rows = [
        (payload, _maybe_edge_case(rng, _to_date_string(event_ts), EDGE_CASE_DATES))
        for payload, event_ts in payloads
    ]
    invalid_partition_rows = [
        (payload, "2026-03-22") for payload in EDGE_CASE_TEXTS[:5]
    ]
    return (
        rows
        + invalid_partition_rows
        + [(payload, "2026-03-24") for payload in EDGE_CASE_TEXTS]
    )


def _generate_history_rows(rng: random.Random) -> list[tuple]:
    rows = []
    users = [*range(30), -5, 2**40]
    for user, video, action, event_ts in _events(rng, "2026-02-05", 47, 330, users):
        reported_ts = _maybe_edge_case(
            rng, event_ts, [*EDGE_CASE_TIMESTAMPS, MAX_EPOCH_SECONDS - 2 * DAY]
        )
        is_valid = (
            reported_ts is not None
            and MIN_EPOCH_SECONDS <= reported_ts <= MAX_EPOCH_SECONDS
        )
        micros = (
            reported_ts * 1_000_000 + _maybe_edge_case(rng, 0, [1, 999_999])
            if is_valid
            else None
        )
        action = _maybe_edge_case(rng, action, EDGE_CASE_ACTIONS[1:])
        if _to_date_string(event_ts) not in ("2026-02-18", "2026-03-17"):
            load_date = _maybe_edge_case(
                rng, _to_date_string(event_ts), EDGE_CASE_DATES
            )
            rows.append((user, video, action, reported_ts, micros, load_date))
    return rows


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _to_date_string(epoch_seconds: int) -> str:
    return str(date(1970, 1, 1) + timedelta(days=epoch_seconds // DAY))
