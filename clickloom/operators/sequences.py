"""Per-key event sequence operators: predecessors, as-of matching and sessionization.

A window partitioned only by key would send all events of a hot key, such as a shared account, to
one task. To avoid this skew, these operators first collapse equivalent rows and then split each
key's timeline into time blocks that are processed by separate tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import MICROS_PER_SECOND, floor_to_multiple
from clickloom.operators.repeating import repeat_rows
from clickloom.scratch import materialize
from clickloom.session import small_tasks

# Block length in lookback intervals. One row in this many is replicated to the next block.
SPANS_PER_BLOCK = 4


def with_predecessors(
    events: DataFrame,
    key_col: str,
    time_col: str,
    item_col: str,
    within_seconds: int,
    depth: int = 1,
) -> DataFrame:
    """Pair each distinct (key, time, item) with up to `depth` immediately preceding items.

    Each key's events are ordered by time, then item. Returns (key, item, previous, distance) for
    predecessors at most `within_seconds` earlier, where distance 1 is the direct predecessor.
    """
    lookback_micros = within_seconds * MICROS_PER_SECOND
    distinct_events = events.select(
        key_col, F.unix_micros(time_col).alias("_at"), item_col
    ).distinct()
    block_window = Window.partitionBy(key_col, "_block").orderBy("_at", item_col)
    predecessors = [
        F.struct(
            F.lag(item_col, distance).over(block_window).alias("previous"),
            F.lit(distance).alias("distance"),
            (F.col("_at") - F.lag("_at", distance).over(block_window)).alias("_gap"),
        )
        for distance in range(1, depth + 1)
    ]
    return (
        _with_overlapping_blocks(distinct_events, lookback_micros)
        .withColumn("_earlier", F.array(*predecessors))
        .filter(F.col("_at") >= F.col("_block"))
        .select(key_col, item_col, F.inline("_earlier"))
        .filter(F.col("_gap") <= lookback_micros)
        .drop("_gap")
    )


def match_as_of(
    events: DataFrame,
    is_marker: Column,
    is_target: Column,
    key_cols: Sequence[str],
    time_col: str,
    within_seconds: int,
) -> DataFrame:
    """Return target events with `latest_mark`, the time of the latest marker with the same keys.

    The marker must be at or before the event and at most `within_seconds` earlier. The column is
    null if no marker matches or the event time is null. Duplicate events are collapsed into one
    row with a count for matching, and expanded again afterwards.
    """
    lookback_micros = within_seconds * MICROS_PER_SECOND
    event_micros = F.col("_at")
    event_counts = events.groupBy(*events.columns).agg(F.count("*").alias("_copies"))
    # The range frame includes ties, so a marker also matches events with the same timestamp.
    marker_micros = F.max(F.when(is_marker, event_micros)).over(
        Window.partitionBy(*key_cols, "_block").orderBy(event_micros)
    )
    matched = (
        _with_overlapping_blocks(
            event_counts.withColumn("_at", F.unix_micros(time_col)), lookback_micros
        )
        .withColumn(
            "latest_mark",
            F.when(
                event_micros - marker_micros <= lookback_micros,
                F.timestamp_micros(marker_micros),
            ),
        )
        .filter(is_target & (event_micros.isNull() | (event_micros >= F.col("_block"))))
    )
    with small_tasks(events):
        materialized = materialize(matched.drop("_at", "_block"))
    return repeat_rows(materialized, "_copies").drop("copy")


def session_block(time_col: str, gap_seconds: int) -> Column:
    """Return an event's `block`, a time bucket so short that a key's events in it share a session."""
    return floor_to_multiple(
        F.unix_micros(time_col), max(gap_seconds * MICROS_PER_SECOND, 1)
    ).alias("block")


def find_session_starts(
    events: DataFrame, key_col: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Return (key, block, session_start) for each non-empty `session_block`.

    A session ends after more than `gap_seconds` of inactivity. Only the first and last timestamps
    of each block are sorted, regardless of its event count. `time_col` must not contain nulls.
    """
    event_micros = F.unix_micros(time_col)
    key_window = Window.partitionBy(key_col).orderBy("block")
    is_same_session = (
        F.col("_first") - F.lag("_last").over(key_window)
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        events.groupBy(key_col, session_block(time_col, gap_seconds))
        .agg(F.min(event_micros).alias("_first"), F.max(event_micros).alias("_last"))
        .withColumn("_opens", F.when(is_same_session, None).otherwise(F.col("_first")))
        .withColumn(
            "session_start", F.timestamp_micros(F.max("_opens").over(key_window))
        )
        .select(key_col, "block", "session_start")
    )


def _with_overlapping_blocks(df: DataFrame, lookback_micros: int) -> DataFrame:
    """Add `_block`, the start of the row's time block, or null if its timestamp is null.

    Rows within `lookback_micros` of the next block are replicated into it. These replicas can be
    identified by a timestamp earlier than the block start.
    """
    block_micros = SPANS_PER_BLOCK * max(lookback_micros, MICROS_PER_SECOND)
    first_block = floor_to_multiple(F.col("_at"), block_micros)
    last_block = floor_to_multiple(F.col("_at") + lookback_micros, block_micros)
    return df.withColumn(
        "_block",
        F.explode_outer(F.sequence(first_block, last_block, F.lit(block_micros))),
    )
