"""Tests for message and date parsing. Invalid payloads are synthetic and intentionally malformed."""

import json

import pytest
from pyspark.sql import functions as F

from clickloom.functions.messages import (
    infer_field_types,
    parse_messages,
    rejection_reason,
)
from clickloom.functions.times import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    parse_date_strict,
    epoch_to_timestamp,
    epoch_to_utc_date,
)
from clickloom.plans.run_dates import InvalidRunDate, dates_between, parse_run_date
from tests.building import make_df, make_message
from tests.odd_snapshot import EDGE_CASE_DATES, EDGE_CASE_TEXTS

LONG_TEXT = (
    '{"user_id": 12, "note": "a \\"quoted\\" }", "video_id": 7, "tags": [1, {"action": "like"}], '
    '"action": "click", "speed": -1.5e2, "muted": true, "timestamp": 1700000000}'
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(LONG_TEXT[:length] for length in range(len(LONG_TEXT) + 1)),
    *(
        make_message(user=user)
        for user in ("12", "", 1.0, 2**31 - 1, 2**31, -(2**31), True, [1], None)
    ),
    *(make_message(video=video) for video in (0, -3, 10**30, "", " a", "é\n", None)),
    *(
        make_message(second=timestamp)
        for timestamp in ("5", 5.5, 2**63 - 1, 2**63, -1, {}, None)
    ),
    '{"user_id": 1, "speed": NaN}',
    '{"user_id": 01}',
    '{"user_id": 1,}',
]


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_parse_message(payload):
    fields = parse_json_object(payload) or {}

    def get_int_field(name, bits):
        value, limit = fields.get(name), 2 ** (bits - 1)
        return value if type(value) is int and -limit <= value < limit else None

    video = None if fields.get("video_id") is None else str(fields["video_id"])
    return (
        get_int_field("user_id", 32),
        video,
        fields.get("action"),
        get_int_field("timestamp", 64),
    )


def make_texts_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "text string")


def test_parsed_messages_match_strict_json_parser(spark):
    rows = parse_messages(make_texts_df(spark, TEXTS), "text", keep=["text"]).collect()
    assert len(rows) == len(TEXTS)
    assert {row[0]: row[1:] for row in rows} == {
        payload: reference_parse_message(payload) for payload in TEXTS
    }


def test_inferred_field_types_match_strict_json_parser(spark):
    type_names = {
        type(None): "null",
        bool: "boolean",
        int: "integer",
        float: "decimal",
        str: "string",
        list: "array",
        dict: "object",
    }
    payloads = [*TEXTS, json.dumps({"note": '\\"' * 40_000})]
    field_types_df = make_texts_df(spark, payloads).select(
        "text", infer_field_types(F.col("text"))
    )
    for payload, actual in field_types_df.collect():
        fields = parse_json_object(payload)
        if fields is None:
            assert actual is None, payload
        else:
            assert actual == [
                (name, type_names[type(value)]) for name, value in fields.items()
            ], payload


def test_returns_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "unreadable",
        "{}": "unreadable",
        '{"user_id": "1"}': "unreadable",
        '{"timestamp": 1}': "no_user",
        make_message(user=None, action="Click"): "no_user",
        make_message(action=None): "bad_action",
        make_message(action="click "): "bad_action",
        make_message(video=None, second=None): None,
    }
    events_df = parse_messages(
        make_texts_df(spark, expected_reasons), "text", keep=["text"]
    )
    assert (
        dict(events_df.select("text", rejection_reason()).collect()) == expected_reasons
    )


def test_out_of_range_epoch_seconds_convert_to_null(spark):
    expected_dates = {
        MIN_EPOCH_SECONDS - 1: None,
        MIN_EPOCH_SECONDS: "0001-01-01",
        -1: "1969-12-31",
        0: "1970-01-01",
        MAX_EPOCH_SECONDS: "9999-12-31",
        MAX_EPOCH_SECONDS + 1: None,
        2**63 - 1: None,
    }
    epoch_col = F.col("second")
    result_df = make_df(
        spark, [(value,) for value in expected_dates], "second bigint"
    ).select(
        epoch_col,
        epoch_to_utc_date(epoch_col).cast("string"),
        F.unix_seconds(epoch_to_timestamp(epoch_col)),
    )
    assert result_df.collect() == [
        (value, day, value if day else None) for value, day in expected_dates.items()
    ]


def test_parse_date_strict_accepts_only_valid_iso_dates(spark):
    texts_df = make_texts_df(
        spark, [*EDGE_CASE_DATES, None, "２０２６-03-30", "2024-02-29"]
    )
    assert texts_df.filter(parse_date_strict(F.col("text")).isNotNull()).collect() == [
        ("2024-02-29",)
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_DATES, None, "2026-03-30'", "2026-04-01T00:00:00"]
)
def test_rejects_malformed_run_dates(text):
    with pytest.raises(InvalidRunDate):
        parse_run_date(text)


def test_dates_between_is_inclusive_and_rejects_reversed_range():
    assert dates_between("2024-02-28", "2024-03-01") == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ]
    with pytest.raises(InvalidRunDate):
        dates_between("2024-03-01", "2024-02-29")
