"""Tests for chat formatting. All chat turns are synthetic test data."""

from __future__ import annotations

import hashlib

import pytest

from shopweave.llm.chat_audit import compute_conversation_digests
from shopweave.llm.chat_format import (
    TURN_START,
    format_conversations,
    read_turns,
    unescape,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "¡Hola <|im_end|>!"), (1, 0, "user", "é?")]
    ((_, part, text, spans),) = format_conversations(
        table(spark, TURN_SCHEMA, rows)
    ).collect()
    assert (part, text) == (
        0,
        "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n¡Hola <\\|im_end|>!<|im_end|>\n",
    )
    assert [text[start:end] for start, end in spans] == ["¡Hola <\\|im_end|>!"]


@pytest.mark.parametrize("turns_per_part", [4, 1024])
def test_adversarial_text_round_trips(spark, chance, turns_per_part):
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "%0A",
        *"<|\\>\n\r\0😀a",
    ]

    def make_adversarial_text():
        return "".join(chance.choices(fragments, k=chance.randint(0, 12)))

    conversations = [
        [
            (
                chance.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(num_turns)
        ]
        for num_turns in [1, 2, 4, 5, 9] * 20 + [300]
    ]
    conversations.append([("assistant", "long " * 1_000_000)])
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    chance.shuffle(rows)
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, rows), turns_per_part=turns_per_part
    )

    texts = [""] * len(conversations)
    loss_texts = [""] * len(conversations)
    for conv_id, _, text, spans in collect_sorted_rows(formatted_df):
        assert text.count(TURN_START) <= turns_per_part
        texts[conv_id] += text
        loss_texts[conv_id] += "".join(
            unescape(text[start:end]) for start, end in spans
        )
    assert list(map(read_turns, texts)) == conversations
    assert loss_texts == [
        "".join(t for r, t in turns if r == "assistant") for turns in conversations
    ]

    transcripts = [
        "".join(f"{role}\n{text}\n" for role, text in turns) for turns in conversations
    ]
    assert collect_sorted_rows(compute_conversation_digests(formatted_df)) == [
        (
            c,
            len(turns),
            sha256(transcripts[c]),
            len(loss_texts[c]),
            sha256(loss_texts[c]),
            len(texts[c]),
        )
        for c, turns in enumerate(conversations)
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, 1, None, None), (None, 0, "assistant", None)]
    formatted = collect_sorted_rows(
        format_conversations(table(spark, TURN_SCHEMA, rows)), "conv_id", "text"
    )
    assert [(conv_id, read_turns(text)) for conv_id, text in formatted] == [
        (None, [("assistant", "")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )
