"""Streaming jobs for event deduplication, sessionisation, reaction attribution and new users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import REACTIONS, is_action
from clickloom.functions.messages import (
    EVENT_COLUMNS,
    has_valid_timestamp,
    is_valid,
    may_contain_words,
    parse_messages,
)
from clickloom.functions.times import DAY, SESSION_GAP_SECONDS, floor_to_multiple
from clickloom.scratch import cached
from clickloom.sinks.parts import MicroBatch
from clickloom.sinks.tables import Database, Layout
from clickloom.sinks.targets import Target
from clickloom.sources.topic import POSITION_COLUMNS, TOPIC_ORDER, arrival_date
from clickloom.streaming.combining import pre_aggregate_in_partition
from clickloom.streaming.event_clock import EventClock, to_event_time
from clickloom.streaming.live_job import AppendingJob, EventTimeJob, StreamingJob

# Clients that were offline upload and resend events for about three days.
MAX_UPLOAD_DELAY = 4 * DAY

KNOWN_USERS = Layout(
    "known_users", "user_id int", sort_by=("user_id",), bucket_by="user_id"
)


class StateTtlJob(AppendingJob):
    """A job whose state expires after `remember_seconds` of processing time.

    Event and broker timestamps do not advance the watermark, so messages from a lagging partition
    are never dropped as late, and one client's clock skew cannot affect other clients' events.
    """

    def __init__(self, target: Target, remember_seconds: int = MAX_UPLOAD_DELAY):
        super().__init__(target)
        self._memory = timedelta(seconds=remember_seconds)

    def _timed_events(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, "payload", keep=TOPIC_ORDER).filter(
            is_valid() & has_valid_timestamp()
        )

    def _with_read_time(self, df: DataFrame, delay: timedelta) -> DataFrame:
        timestamped_df = df.withColumn("read_at", F.current_timestamp())
        return timestamped_df.withWatermark(
            "read_at", f"{delay // timedelta(seconds=1)} seconds"
        )


class DistinctEvents(StateTtlJob):
    """Deduplicate events by their parsed fields, regardless of payload formatting.

    Events whose event or arrival time is older than the state TTL are also checked against the
    target table's partition for the date they occurred. So are events timestamped more than a day
    in the future, since their age is unknown.
    """

    name = "distinct_events"
    layout = Layout(
        "distinct_events",
        "user_id int, video_id string, action string, event_ts bigint",
        sort_by=("event_ts", "user_id", "video_id", "action"),
        regroup=True,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        first_arrival_agg = {"arrived_at": ("arrived_at", "min")}
        events = pre_aggregate_in_partition(
            self._timed_events(messages), EVENT_COLUMNS, first_arrival_agg
        )
        watermarked_df = self._with_read_time(events, self._memory)
        return watermarked_df.dropDuplicatesWithinWatermark(list(EVENT_COLUMNS))

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        earliest_time = F.least("arrived_at", F.timestamp_seconds("event_ts"))
        is_future_dated = F.col("event_ts") > F.unix_seconds("read_at") + DAY
        may_be_evicted = is_future_dated | (
            earliest_time <= F.col("read_at") - F.lit(self._memory)
        )
        self._table.add(df, batch.may_repeat or may_be_evicted)


class UserSessions(EventTimeJob):
    """Group each user's events into sessions, emitted after 30 minutes of inactivity."""

    name = "user_sessions"
    layout = Layout(
        "user_sessions",
        "user_id int, session_start timestamp, session_end timestamp, event_count bigint, "
        "click_count bigint",
        sort_by=("session_end", "user_id"),
        regroup=True,
    )
    waits_for_clock = True
    # Merge sessions before the shuffle to limit skew from shared accounts with many events.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        target: Target,
        clock: EventClock | None = None,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(target, clock)
        self._gap = gap_seconds

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            self.clock.attach(self._events(messages, is_valid()))
            .groupBy("user_id", F.session_window("clock", f"{self._gap} seconds"))
            .agg(
                F.timestamp_seconds(F.max("event_ts")).alias("session_end"),
                F.count("*").alias("event_count"),
                F.count_if(is_action("click")).alias("click_count"),
            )
            .withColumn("session_start", to_event_time("session_window.start"))
            .drop("session_window")
        )


class ReactionsAfterClick(StateTtlJob):
    """Emit likes, comments and shares made within 30 minutes after the user clicked the video.

    The click and the reaction may arrive in either order. The stream-stream join buffers both
    sides for the state TTL.
    """

    name = "reactions_after_click"
    layout = Layout(
        "reactions_after_click",
        "partition_id bigint, msg_offset bigint, user_id int, video_id string, action string, "
        "event_ts bigint",
        sort_by=("event_ts", *POSITION_COLUMNS),
        regroup=True,
    )
    # Tolerated clock skew between the hosts that run the job before and after a restart.
    _CLOCK_SKEW = timedelta(hours=1)
    # Longer spans duplicate fewer clicks in state, but compare each reaction with more clicks.
    _BLOCKS_PER_SPAN = 4

    def __init__(
        self,
        target: Target,
        remember_seconds: int = MAX_UPLOAD_DELAY,
        lookback_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(target, remember_seconds)
        self._within = lookback_seconds

    def transform(self, messages: DataFrame) -> DataFrame:
        reactions = self._reactions(self._video_events(messages, *REACTIONS))
        clicks = self._clicks(self._video_events(messages, "click"))
        reaction_stream = self._with_read_time(reactions, self._CLOCK_SKEW).alias(
            "reaction"
        )
        click_stream = self._with_read_time(clicks, self._CLOCK_SKEW).alias("click")
        key_conditions = [
            F.col(f"reaction.{key}") == F.col(f"click.{key}")
            for key in ("user_id", "video_id", "span")
        ]
        follows_click = F.col("reaction.event_ts").between(
            F.col("click.first"), F.col("click.until")
        )
        click_read_at = F.col("click.read_at")
        ttl = F.lit(self._memory)
        within_ttl = F.col("reaction.read_at").between(
            click_read_at - ttl, click_read_at + ttl
        )
        matched_df = reaction_stream.join(
            click_stream, [*key_conditions, follows_click, within_ttl], "left_semi"
        )
        return matched_df.select(
            F.inline(F.arrays_zip(*POSITION_COLUMNS)), *EVENT_COLUMNS
        )

    def _video_events(self, messages: DataFrame, *actions: str) -> DataFrame:
        """Return video events with the given actions, for one side of the join.

        Each side scans the whole topic, so payloads are pre-filtered before parsing.
        """
        events = self._timed_events(
            messages.filter(may_contain_words(F.col("payload"), *actions))
        )
        return events.filter(is_action(*actions) & F.col("video_id").isNotNull())

    def _reactions(self, events: DataFrame) -> DataFrame:
        """Merge duplicate reactions within a task, collecting their partition IDs and offsets."""
        position_aggs = {column: (column, "list") for column in POSITION_COLUMNS}
        reactions = pre_aggregate_in_partition(events, EVENT_COLUMNS, position_aggs)
        return reactions.withColumn("span", self._span("event_ts"))

    def _clicks(self, events: DataFrame) -> DataFrame:
        """Merge clicks into attribution intervals [`first`, `until`], one row per span overlapped.

        Clicks are grouped into time blocks as long as the lookback, so each block's interval has
        no gaps. This keeps the join small even when an account floods one video with clicks. Most
        intervals fall within a single span and take only one row of join state.
        """
        bound_aggs = {"first": ("event_ts", "min"), "last": ("event_ts", "max")}
        clicks = events.withColumn(
            "block", floor_to_multiple(F.col("event_ts"), self._within)
        )
        blocks = pre_aggregate_in_partition(
            clicks, ["user_id", "video_id", "block"], bound_aggs
        )
        intervals = blocks.withColumn("until", F.col("last") + self._within)
        span = F.explode(
            F.array_distinct(F.array(self._span("first"), self._span("until")))
        )
        return intervals.select(
            "user_id", "video_id", span.alias("span"), "first", "until"
        )

    def _span(self, epoch_column: str) -> Column:
        return floor_to_multiple(
            F.col(epoch_column), self._BLOCKS_PER_SPAN * self._within
        )


class NewUsers(StreamingJob):
    """Upsert the first message of each user who is not in the detail layer.

    The output table is the job's only state. Keeping the earliest message is idempotent and
    order-independent, so replayed batches and lagging partitions do not affect the result.
    """

    name = "new_users"
    layout = Layout(
        "new_users",
        "user_id int, arrived_at timestamp, partition_id bigint, msg_offset bigint, "
        "video_id string, action string, event_date string",
        ("event_date",),
        bucket_by="user_id",
    )

    def __init__(self, database: Database, detail_df: DataFrame):
        """Materialise the users in `detail_df` once, so that no batch scans the detail layer."""
        self._register = database.table(self.layout)
        self._known = database.table(KNOWN_USERS)
        self._known.replace(
            detail_df.select(F.col("user_id").try_cast("int")).dropna().distinct()
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        passthrough_columns = [*TOPIC_ORDER, arrival_date()]
        return (
            parse_messages(messages, "payload", passthrough_columns)
            .filter(is_valid())
            .drop("event_ts")
        )

    def store(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append new users, rewriting partitions only if an earlier message supersedes a row."""
        if batch.may_repeat:
            self._register.register_partitions()
        with cached(self.news(df)) as changes:
            dates_df = changes.agg(
                F.collect_set("event_date"), F.collect_set("stored_date")
            )
            upsert_dates, superseded_dates = dates_df.first()
            upserts = changes.drop("stored_order", "stored_date")
            if superseded_dates:
                dates = {*upsert_dates, *superseded_dates}
                merged_df = _first_message_per_user(
                    upserts.unionByName(self._register.read(dates))
                )
                self._register.rewrite(merged_df, dates)
            elif upsert_dates:
                self._register.append(upserts)

    def news(self, events: DataFrame) -> DataFrame:
        """Return the first messages to insert or update. Both stored tables use bucketed reads."""
        existing_df = self._register.read_for_update().select(
            "user_id",
            _topic_order().alias("stored_order"),
            F.col("event_date").alias("stored_date"),
        )
        return (
            _first_message_per_user(events)
            .join(self._known.read(), "user_id", "left_anti")
            .join(existing_df, "user_id", "left")
            .filter(
                F.col("stored_order").isNull()
                | (_topic_order() < F.col("stored_order"))
            )
        )

    def results(self) -> DataFrame:
        renames = {
            name: f"first_{name}" for name in ("arrived_at", "video_id", "action")
        }
        return (
            self._register.read()
            .select("user_id", *renames)
            .withColumnsRenamed(renames)
        )


def _topic_order() -> Column:
    return F.struct(*TOPIC_ORDER)


def _first_message_per_user(events: DataFrame) -> DataFrame:
    message = F.struct(*TOPIC_ORDER, "video_id", "action", "event_date")
    return (
        events.groupBy("user_id")
        .agg(F.min(message).alias("first"))
        .select("user_id", "first.*")
    )
