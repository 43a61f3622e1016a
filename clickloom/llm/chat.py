"""Build chat training examples: one per assistant turn, with all preceding turns as context.

Only native Spark expressions are used, so no Python runs on the executors.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.session import get_shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `text_start`, text, `turn_end` and a newline.

    To prevent turn injection, the `<` of any marker in a role or text is escaped as `&lt;`, and the
    `&` of an existing escape sequence as `&amp;`. All other characters are unchanged.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        well_formed = all(re.fullmatch("<[^<>&]+>", marker) for marker in markers)
        if not well_formed or len(set(markers)) < len(markers):
            raise ValueError(f"markers must differ and have the form <name>: {markers}")

    def escape(self, text: Column) -> Column:
        """Escape template markers in `text`. `unescape` restores the original."""
        marker_suffixes = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        amp_escaped = F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
        return F.regexp_replace(amp_escaped, f"<(?={marker_suffixes})", "&lt;")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    @property
    def closing(self) -> str:
        """The suffix appended to a turn's text."""
        return f"{self.turn_end}\n"

    def opening(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return F.concat(self.opening(role), self.escape(text), F.lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.split_part(body, F.lit(self.text_start), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.closing)), lambda turn: turn != ""
        )
        return F.transform(turns, parse_turn)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 512,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one training example per `target_role` turn.

    Each example has `conv_id`, `n_turns`, the `formatted` conversation up to and including the
    reply, and a loss mask: the zero-based character range [`loss_start`, `loss_end`), which covers
    only the reply's text. With `keep_unanswered`, a conversation that does not end in a reply is
    also emitted in full, with `has_reply` false and an empty mask, so no turn is dropped.
    `is_last` flags each conversation's longest example.

    Output size is quadratic in conversation length, so conversations with more than
    `turns_per_task` turns are split across tasks. This does not affect the results.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored. Nothing is truncated, so each conversation must fit in
    a single string.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    rendered = F.transform(
        "turns", lambda turn: template.render(turn["role"], turn["text"])
    )
    is_reply = F.transform("turns", lambda turn: turn["role"] == target_role)
    conversations = grouped.select(
        "conv_id", rendered.alias("rendered"), is_reply.alias("replies")
    )

    n_dropped = (
        F.lit(0)
        if keep_unanswered
        else F.array_position(F.reverse("replies"), True) - 1
    )
    turn_bounds = {"first": F.lit(0), "final": F.size("replies") - 1 - n_dropped}
    chunks = conversations.withColumns(turn_bounds)
    if (
        not turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_task)
        .isEmpty()
    ):
        chunks = _split_long_conversations(chunks, turns_per_task)

    position = F.col("first") + F.col("offset")
    is_last = position == F.col("final")
    examples = (
        chunks.select("*", F.posexplode("replies").alias("offset", "has_reply"))
        .filter(F.col("has_reply") | is_last)
        .select(
            "conv_id",
            (position + 1).cast("long").alias("n_turns"),
            "has_reply",
            is_last.alias("is_last"),
            F.concat_ws("", F.slice("rendered", 1, position)).alias("context"),
            F.col("rendered")[position].alias("last"),
        )
    )
    context_chars = F.length("context").cast("long")
    reply_start = context_chars + F.length(template.opening(F.lit(target_role)))
    reply_end = context_chars + F.length("last") - len(template.closing)
    return examples.select(
        "conv_id",
        "n_turns",
        F.concat("context", "last").alias("formatted"),
        "has_reply",
        F.when(F.col("has_reply"), reply_start).otherwise(0).alias("loss_start"),
        F.when(F.col("has_reply"), reply_end).otherwise(0).alias("loss_end"),
        "is_last",
    )


def extract_training_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    length = F.col("loss_end") - F.col("loss_start")
    return template.unescape(F.substr("formatted", F.col("loss_start") + 1, length))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise each conversation's examples for reconciliation with the source before training.

    `n_turns` and `turns_sha256` cover the turns of the longest example, each serialised as role,
    newline, text, newline. `loss_chars` and `loss_sha256` cover the text in all loss masks,
    concatenated in order. `formatted_chars` is the total length of the conversation's examples.
    """
    # Drop the repeated contexts before grouping to keep the shuffle linear in turns, not quadratic.
    projected = examples.select(
        "conv_id",
        F.when(F.col("is_last"), F.col("formatted")).alias("whole"),
        F.struct("n_turns", extract_training_text(template).alias("text")).alias(
            "reply"
        ),
        F.length("formatted").alias("chars"),
    )
    conversations = projected.groupBy("conv_id").agg(
        template.parse(F.max("whole")).alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_long_conversations(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Repartition long conversations into chunks of `chunk_size` turns, each with its context."""
    is_long = F.size("replies") > chunk_size
    start = F.col("first")
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.size("replies") - 1, F.lit(chunk_size))
    )
    slices = {
        "rendered": F.slice("rendered", 1, start + chunk_size),
        "replies": F.slice("replies", start + 1, chunk_size),
    }
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", chunk_starts)
        .withColumns(slices)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
    )
    return conversations.filter(~is_long).union(repartitioned)
