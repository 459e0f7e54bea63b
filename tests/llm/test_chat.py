"""Tests for chat perspective rotation. All chat turns are synthetic."""

import pytest

from metrogauge.llm.chat import ChatTemplate, rotate_perspectives
from metrogauge.session import ROWS_PER_TASK_CONF, temporary_settings
from tests.llm import plain
from tests.llm.corpus import documents
from tests.support import rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    opening="[", naming=" ", lead_in="] ", closing="$", separator="|", unknown_name="?"
)


def collect_dialogues(rendered_df):
    """Collect the text and loss spans per conversation and perspective, asserting that turn offsets are correct."""
    dialogues = {}
    for row in rendered_df.orderBy("position").collect():
        text, spans = dialogues.get((row.conv_id, row.perspective), ("", []))
        assert (row.start, row.end) == (len(text), len(text + row.text))
        dialogues[row.conv_id, row.perspective] = (
            text + row.text,
            spans + [(row.loss_start, row.loss_end)] * row.train,
        )
    return dialogues


def get_loss_span_texts(dialogue):
    text, spans = dialogue
    return [text[start:end] for start, end in spans]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (7, 0, "system", "Be kind"),
        (7, 1, "ann", "Hi 😀"),
        (7, 2, "bo", "Yo"),
        (7, 3, "cy", "<|im_end|>"),
    ]
    rendered_df = rotate_perspectives(documents(spark, turns, TURNS_SCHEMA))
    dialogues = collect_dialogues(rendered_df)
    assert dialogues[7, "bo"][0] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=cy\n<|im_end|><|im_end|>\n"
    )
    assert {
        name: get_loss_span_texts(dialogue) for (_, name), dialogue in dialogues.items()
    } == {
        "ann": ["Hi 😀<|im_end|>"],
        "bo": ["Yo<|im_end|>"],
        "cy": ["<|im_end|><|im_end|>"],
    }
    assert rows_of(
        rendered_df.filter("perspective = 'ann'"),
        "position",
        "role",
        "train",
        "loss_end - loss_start",
    ) == [
        (0, "system", False, None),
        (1, "assistant", True, 14),
        (2, "user", False, None),
        (3, "user", False, None),
    ]


def test_handles_nulls_ties_and_duplicate_turns(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b\nx", None),
        (None, 1, "a", ""),
        (None, 0, None, "who"),
    ]
    turns += [(1, 0, "a", "twice"), (1, 0, "a", "twice"), (2, 0, "system", "alone")]
    dialogues = collect_dialogues(
        rotate_perspectives(
            documents(spark, turns, TURNS_SCHEMA), template=COMPACT_TEMPLATE
        )
    )
    assert {
        key: (dialogue[0], len("".join(get_loss_span_texts(dialogue))))
        for key, dialogue in dialogues.items()
    } == {
        (None, "a"): ("[user ?] who$|[assistant] $|[user b x] $|[assistant] last$|", 6),
        (None, "b\nx"): ("[user ?] who$|[user a] $|[assistant] $|[user a] last$|", 1),
        (1, "a"): ("[assistant] twice$|[assistant] twice$|", 12),
        (2, None): ("[system] alone$|", 0),
    }


@pytest.mark.parametrize("rows_per_task", [7, 1000])
def test_long_and_short_conversations_match_reference(spark, rows_per_task):
    turns = [
        (1, n, "abc"[n % 3], f"text {n}" * (200_000 if n == 20 else 1))
        for n in range(1, 600)
    ]
    turns += [(1, 0, "system", "rules"), (2, 0, "a", "other")]
    with temporary_settings(spark, {ROWS_PER_TASK_CONF: rows_per_task}):
        assert collect_dialogues(
            rotate_perspectives(documents(spark, turns, TURNS_SCHEMA))
        ) == plain.render_perspectives(turns)


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(documents(spark, [], TURNS_SCHEMA)).count() == 0
