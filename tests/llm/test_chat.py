"""Test turn offsets and loss masks for arbitrary chat templates. All conversations are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.chat import (
    ChatMLTemplate,
    Message,
    format_conversations,
    render_examples,
)
from tests.compare import to_records
from tests.llm.corpus import table, with_extra_columns

MARKUP = ChatMLTemplate()
MARKUP_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "\\",
    "|",
    "\n",
    "%0A",
    "%",
    "0",
    "assistant",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=6).map("".join)
DIALOGUE = [
    Message("user", " Why? "),
    Message("assistant", "[hm] Because."),
    Message("user", "Sure?"),
    Message("assistant", '[well] "Yes."'),
]


def get_loss_texts(example):
    return [
        example.text[t.content_start : t.content_end] for t in example.turns if t.loss
    ]


def turns(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Message, ADVERSARIAL_TEXTS | st.just("assistant"), ADVERSARIAL_TEXTS),
        min_size=1,
    )
)
def test_messages_cannot_inject_turns_or_shift_loss_mask(messages):
    [example] = render_examples(messages, MARKUP, ["assistant"])
    assert MARKUP.parse(example.text) == messages
    assert example.text.count("<|") == 2 * len(messages)
    assert (
        "".join(example.text[turn.start : turn.end] for turn in example.turns)
        == example.text
    )
    expected = [text for role, text in messages if role == "assistant"]
    assert list(map(MARKUP.unescape, get_loss_texts(example))) == expected
    assert not example.rewrites_history


def test_locates_content_transformed_by_template():
    def json_template(messages):
        return "<s>" + "".join(
            f"{role}: {json.dumps(text.strip())}\n" for role, text in messages
        )

    [example] = render_examples(DIALOGUE, json_template, ["user", "assistant"])
    assert get_loss_texts(example) == [
        "Why?",
        "[hm] Because.",
        "Sure?",
        r"[well] \"Yes.\"",
    ]


def test_rewritten_history_starts_a_new_example():
    def rewriting_template(messages):
        history = [Message(role, text.split("] ")[-1]) for role, text in messages[:-1]]
        return MARKUP([*history, messages[-1]])

    first, second = render_examples(DIALOGUE, rewriting_template, ["assistant"])
    assert first.rewrites_history and second.rewrites_history
    assert (get_loss_texts(first), get_loss_texts(second)) == (
        ["[hm] Because."],
        ['[well] "Yes."'],
    )
    assert "[hm]" not in second.text


def test_trailing_end_marker_flags_rewrite_without_splitting():
    [example] = render_examples(
        DIALOGUE, lambda messages: MARKUP(messages) + "END", ["assistant"]
    )
    assert example.rewrites_history
    assert get_loss_texts(example) == ["[hm] Because.", '[well] "Yes."']


def test_null_and_duplicate_turns_have_deterministic_order(spark):
    long_text = "long " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    examples_df = format_conversations(
        with_extra_columns(turns(spark, rows), "block", "part", "turns")
    )
    sorted_rows = to_records(
        examples_df.orderBy("conv_id", examples_df.block.asc_nulls_last(), "part")
    )
    texts = [
        message.text for row in sorted_rows for message in MARKUP.parse(row["text"])
    ]
    assert texts == [long_text, "", "a", "a", "b", "last"]


def test_long_conversation_is_split_at_max_turns(spark):
    rows = [(7, min(turn, 40), "assistant", f"{turn:03d}") for turn in range(100)]
    examples_df = format_conversations(turns(spark, rows), max_turns=8)
    examples = to_records(examples_df.orderBy("block", "part"))
    assert max(len(row["turns"]) for row in examples) == 8
    assert "".join(row["text"] for row in examples) == MARKUP([row[2:] for row in rows])


@pytest.mark.parametrize("bounds", [{"max_turns": 2}, {"max_chars": 20}, {}])
def test_splitting_preserves_headers_and_history_rewrites(spark, bounds):
    def header_template(messages):
        return "<s>" + MARKUP(messages)

    def rewriting_template(messages):
        history = [Message(role, text.split("] ")[-1]) for role, text in messages[:-1]]
        return MARKUP([*history, messages[-1]])

    turn_ids = [0, 1, 2, 3] if bounds else [0, 1, 2, None]
    turns_df = turns(
        spark, [(1, turn_id, *message) for turn_id, message in zip(turn_ids, DIALOGUE)]
    )
    for template in (header_template, rewriting_template):
        unsplit_examples = list(render_examples(DIALOGUE, template, ["assistant"]))
        examples_df = format_conversations(turns_df, template, **bounds)
        chunks = to_records(
            examples_df.orderBy(examples_df.block.asc_nulls_last(), "part")
        )
        assert len(chunks) > 1
        assert "".join(chunk["text"] for chunk in chunks) == "".join(
            e.text for e in unsplit_examples
        )
        assert {chunk["rewrites_history"] for chunk in chunks} == {
            template is rewriting_template
        }
        loss_spans = [
            (chunk["text"], t) for chunk in chunks for t in chunk["turns"] if t["loss"]
        ]
        loss_texts = [
            text[t["content_start"] : t["content_end"]] for text, t in loss_spans
        ]
        assert loss_texts == ["[hm] Because.", '[well] "Yes."']


def test_empty_table_returns_no_examples(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
