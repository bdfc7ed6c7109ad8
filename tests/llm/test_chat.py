"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    turns_to_events,
    format_conversations,
)
from tests.compare import get_executed_plan
from tests.made_up import make_dataframe

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_event_log(spark, events: list[tuple]):
    return make_dataframe(spark, f"{EVENT_SCHEMA}, message_id bigint", events)


def render_and_parse(events, template=ChatTemplate(), **options) -> dict:
    """Render the events and return each conversation's parsed turns and loss-span text."""
    parts = format_conversations(events, template, **options).select(
        "conv_id",
        "part",
        template.parse(F.col("formatted")),
        template.learned_text(F.col("formatted"), F.col("loss_spans")),
    )
    parsed = {}
    for conv_id, _, turns, loss_text in sorted(
        parts.collect(), key=lambda row: row.part
    ):
        previous = parsed.get(conv_id, ([], ""))
        parsed[conv_id] = (
            previous[0] + [tuple(turn) for turn in turns],
            previous[1] + loss_text,
        )
    return parsed


def test_applies_deltas_edits_and_regenerations(spark):
    log = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 1, 1, "message", "assistant", "Go"),
        (1, 2, 1, "delta", None, " away"),
        (1, 3, 2, "message", "user", "How rude"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "Hi "),
        (1, 5, 1, "delta", None, "Hi "),
        (1, 6, 1, "delta", None, "🏥"),
        (1, 7, 0, "edit", None, "Hello"),
        (1, 8, 3, "typing", "user", "..."),
        (2, 0, 0, "message", "user", "oops"),
        (2, 1, 0, "delete", None, None),
    ]
    result = format_conversations(
        make_event_log(spark, log[::-1]).withColumn("part", F.lit("x"))
    )
    formatted = "<|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi 🏥<|end|>"
    assert result.collect() == [(1, 0, True, formatted, [(formatted.index("Hi"), 4)])]
    assert "Python" not in get_executed_plan(result)


def test_random_logs_match_sequential_replay_when_split_into_parts(spark):
    rng, log, expected = random.Random(1), [], {}
    for conv_id in range(60):
        texts, deleted = {}, set()
        for seq in range(rng.randint(1, 40)):
            turn, kind = rng.randrange(9), rng.choices(EVENT_KINDS, (4, 1, 8, 2, 1))[0]
            text = rng.choice(["", "a", "bc"]) + str(seq)
            log.append(
                (conv_id, seq, turn, kind, ("user", "assistant")[turn % 2], text)
            )
            if kind == "regenerate":
                texts = {i: turn_text for i, turn_text in texts.items() if i < turn}
                deleted &= texts.keys()
            if kind != "delta":
                texts[turn] = ""
                (deleted.add if kind == "delete" else deleted.discard)(turn)
            texts[turn] = texts.get(turn, "") + text
        if remaining := sorted(texts.keys() - deleted):
            turns = [(("user", "assistant")[i % 2], texts[i]) for i in remaining]
            expected[conv_id] = (turns, "".join(texts[i] for i in remaining if i % 2))
    rng.shuffle(log)
    assert render_and_parse(make_event_log(spark, log), turns_per_part=2) == expected


def test_text_and_role_cannot_inject_control_tokens(spark):
    rng, template = random.Random(2), ChatTemplate()
    pieces = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|",
        "end|>",
        "\n",
        "$1",
        "\x85",
        "é",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(7))) for _ in range(150)]
    turns = [
        (rng.choice(["assistant", text]), text) for text in [*texts, "long " * 50_000]
    ]
    events = turns_to_events(
        make_dataframe(spark, TURN_SCHEMA, [(1, i, *t) for i, t in enumerate(turns)])
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert render_and_parse(events) == {1: (turns, loss_text)}
    formatted = format_conversations(events).first().formatted
    assert [formatted.count(control) for control in template.controls] == [151] * 3 + [
        0
    ] * 5


def test_turns_to_events_preserves_null_tied_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5000, "assistant", "b"),
        (1, 5000, "assistant", "b"),
        (1, 5000, "assistant", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", ""),
    ]
    turns = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    events = turns_to_events(
        make_dataframe(spark, TURN_SCHEMA, rows).withColumn("block", F.lit(1))
    )
    assert render_and_parse(events, ChatTemplate(learn_closing=True)) == {
        1: (turns, "a<|end|>b<|end|>b<|end|>"),
        None: ([("assistant", "")], "<|end|>"),
    }


def test_handles_all_null_event_and_empty_log(spark):
    log = [(None,) * 6, (None, 1, 0, None, "user", "hi")]
    assert render_and_parse(make_event_log(spark, log)) == {
        None: ([("user", "hi"), ("", "")], "")
    }
    assert render_and_parse(make_event_log(spark, [])) == {}


def test_rejects_self_overlapping_markers():
    with pytest.raises(ValueError, match="must not recur"):
        ChatTemplate(closing="###")
