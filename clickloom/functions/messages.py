"""Parsing, validation and serialization of the site's JSON event messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import ACTIONS, is_action
from clickloom.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

# Expected message schema; `timestamp` is in epoch seconds from the producer's clock.
MESSAGE_FIELDS = {
    "user_id": "int",
    "video_id": "string",
    "action": "string",
    "timestamp": "bigint",
}
EVENT_COLUMNS = ("user_id", "video_id", "action", "event_ts")
REJECTION_REASONS = ("unreadable", "no_user", "bad_action")

_MESSAGE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_FIELDS.items())
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def parse_messages(
    df: DataFrame, json_col: str, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse `json_col` into the event columns, passing through the columns in `keep`.

    Missing or mistyped fields become null. Malformed JSON yields four nulls and never raises.
    The fields are extracted with a generator to block predicate pushdown. With a plain
    projection, every downstream filter would parse the JSON again.
    """
    message = F.from_json(json_col, _MESSAGE_SCHEMA, _STRICT_JSON)
    return df.select(*keep, F.inline_outer(F.array(message)).alias(*EVENT_COLUMNS))


def may_contain_words(text: Column, *words: str) -> Column:
    """Check, without parsing, whether JSON text may contain any of `words`, literal or escaped."""
    condition = text.contains("\\")
    for word in words:
        condition |= text.contains(word)
    return condition


def is_valid() -> Column:
    """Check whether an event has a user ID and a known action. Video and timestamp may be null."""
    return (
        F.col("user_id").isNotNull() & F.col("action").isNotNull() & is_action(*ACTIONS)
    )


def has_valid_timestamp() -> Column:
    """Check whether an event has a timestamp within the years 0001 to 9999."""
    event_ts = F.col("event_ts")
    return event_ts.isNotNull() & event_ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def rejection_reason() -> Column:
    """Return the rejection reason (unreadable, no_user or bad_action), or null for valid events."""
    all_null = F.lit(True)
    for name in EVENT_COLUMNS:
        all_null &= F.col(name).isNull()
    return (
        F.when(all_null, "unreadable")
        .when(F.col("user_id").isNull(), "no_user")
        .when(~is_valid(), "bad_action")
    )


def parse_user_id_lenient(text: Column) -> Column:
    """Extract the user ID from a message, also accepting quoted IDs and the field name `userId`."""
    fields = F.from_json(text, "user_id string, userId string", _STRICT_JSON)
    raw_id = F.coalesce(fields["user_id"], fields["userId"])
    return F.when(raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("int"))


def serialize_message() -> Column:
    """Serialize an event row as a single-line JSON message."""
    fields = (
        F.col(column).alias(name) for column, name in zip(EVENT_COLUMNS, MESSAGE_FIELDS)
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def infer_field_types(text: Column) -> Column:
    """Return (field_name, json_type) per top-level field, or null if `text` is not a JSON object.

    Parsing an object as a map of strings drops the quotes that distinguish "12" from 12, so every
    string token is first prefixed with `s`, which no other JSON value can start with.
    """
    prefixed_json = F.regexp_replace(text, _STRING_TOKEN_PATTERN, '"s$1')
    fields = F.map_entries(
        F.from_json(prefixed_json, "map<string, string>", _STRICT_JSON)
    )
    return F.transform(
        fields,
        lambda field: F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            _infer_json_type(field["value"]).alias("json_type"),
        ),
    )


def _infer_json_type(prefixed_value: Column) -> Column:
    return (
        F.when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith("s"), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .when(prefixed_value.rlike(_INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )
