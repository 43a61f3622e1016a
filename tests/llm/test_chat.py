"""Tests for expanding conversations into training examples. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickloom.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_replies,
    extract_training_text,
)
from tests.llm.corpora import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_is_one_example_with_all_earlier_turns_as_context(spark):
    messages = [
        ("system", "s"),
        ("user", "é?"),
        ("assistant", "😀"),
        ("assistant", ""),
        ("user", "bye"),
    ]
    turns = table(
        spark, [(1, 5 * n, *turn) for n, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first_prompt = (
        "<turn>system<text>s</turn>\n<turn>user<text>é?</turn>\n<turn>assistant<text>"
    )
    second_prompt = f"{first_prompt}😀</turn>\n<turn>assistant<text>"
    assert sorted(expand_replies(turns).collect()) == [
        (
            1,
            3,
            f"{first_prompt}😀</turn>\n",
            True,
            len(first_prompt),
            len(first_prompt) + 1,
            False,
        ),
        (
            1,
            4,
            f"{second_prompt}</turn>\n",
            True,
            len(second_prompt),
            len(second_prompt),
            True,
        ),
    ]
    full_text = f"{second_prompt}</turn>\n<turn>user<text>bye</turn>\n"
    longest = max(expand_replies(turns, keep_unanswered=True).collect())
    assert longest == (1, 5, full_text, False, 0, 0, True)


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_splitting_long_conversation_across_tasks_gives_same_examples(
    spark, keep_unanswered
):
    rng = random.Random(1)
    rows = [
        (length, n, rng.choice(["user", "assistant"]), f"turn {n}")
        for length in (1, 9, 10, 11, 20, 205)
        for n in range(length)
    ]
    turns = table(
        spark, rows + [(0, n, "user", "no reply") for n in range(15)], TURN_SCHEMA
    )
    split_df = expand_replies(turns, keep_unanswered=keep_unanswered, turns_per_task=10)
    examples = sorted(split_df.withColumn("task", F.spark_partition_id()).collect())
    expected = expand_replies(turns, keep_unanswered=keep_unanswered).collect()
    assert [example[:-1] for example in examples] == sorted(expected)
    assert len({example.task for example in examples if example.conv_id == 205}) > 4


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<[b]>", "<\\e.>")]
)
def test_delimiters_in_text_cannot_inject_turns(spark, template):
    rng = random.Random(1)
    parts = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        template.turn_end[1:],
    ]
    parts += [*"<&\\\n$é", "&lt;", "&amp;", "lt;", "amp;", "assistant"]

    def make_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    conversations = [
        [
            (make_random_text() + "?", make_random_text()),
            ("assistant", make_random_text()),
        ]
        for _ in range(400)
    ]
    rows = [
        (n, pos, *turn)
        for n, turns in enumerate(conversations)
        for pos, turn in enumerate(turns)
    ]
    examples = expand_replies(table(spark, rows, TURN_SCHEMA), template)
    parsed_df = examples.select(
        "conv_id", template.parse("formatted"), extract_training_text(template)
    )
    assert sorted(parsed_df.collect()) == [
        (n, turns, turns[1][1]) for n, turns in enumerate(conversations)
    ]


def test_nulls_ties_duplicates_and_long_conversations_round_trip(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (1, "user", "a"),
        ],
        2: [
            (-1, "assistant", "twice"),
            (-1, "assistant", "twice"),
            (None, "assistant", None),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(600)],
        4: [(0, "user", "é" * 2_000_000), (1, "assistant", "x" * 2_000_000)],
    }
    rows = [
        (key, *turn, 0, 0)
        for key, turns in conversations.items()
        for turn in turns[::-1]
    ]
    turns = table(spark, rows, f"{TURN_SCHEMA}, turns int, position int")
    audits = audit_examples(expand_replies(turns, keep_unanswered=True)).collect()
    assert len(audits) == len(conversations)
    for audit in audits:
        messages = [
            (role or "", text or "") for _, role, text in conversations[audit.conv_id]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        training_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, training_text)
        ]
        assert audit[1:5] == (len(messages), digests[0], len(training_text), digests[1])


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(expand_replies(table(spark, [], TURN_SCHEMA))).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    audit_examples(expand_replies(turns)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
