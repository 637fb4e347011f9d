"""Tests that chat formatting round-trips exactly for any text. All turns, including adversarial ones, are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.chat_format import (
    ChatTemplate,
    build_chat_report,
    format_chats,
    read_chats,
)
from ledgerloom.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from tests.comparing import column, rows
from tests.llm.chats import group_sorted_turns, reference_chat_report, make_random_turns
from tests.llm.corpus import LONG_TEXT, frame, to_multiset, with_extra_columns

OPENING_ID, CLOSING_ID = 50_256, 50_257
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<\\|im_end|>",
    "<",
    "\\",
    "|im_start|>",
    "\n",
    "\\n",
    "assistant",
    " é😀",
    "\0",
]


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate.default()


@pytest.fixture(scope="module")
def other_tokenizer(template) -> Tokenizer:
    """Load the same vocabulary with a different tokenizer library, as an independent reference."""
    return Tokenizer.from_file(
        os.path.join(os.path.dirname(template.ranks_path), "byte_bpe_50k.json")
    )


def make_adversarial_turns(conv_id: int) -> list[tuple]:
    rng = random.Random(conv_id)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7)))

    return [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )
        for turn in range(6)
    ]


@pytest.mark.parametrize("learn_closing", [True, False])
def test_segments_are_encoded_separately_and_loss_mask_covers_answer(
    spark, template, other_tokenizer, learn_closing
):
    answer = " ".join(LONG_TEXT.split()[:3000])
    turns_df = frame(
        spark,
        [(1, 0, "user", "\nHi there"), (1, 1, "assistant", answer)],
        "conversations",
    )
    (chat,) = format_chats(
        turns_df, replace(template, learn_closing=learn_closing)
    ).collect()
    user_ids, question_ids, assistant_ids, answer_ids, newline_ids = (
        other_tokenizer.encode(text).ids
        for text in ("user\n", "\nHi there", "assistant\n", answer, "\n")
    )
    prompt_ids = [
        OPENING_ID,
        *user_ids,
        *question_ids,
        CLOSING_ID,
        *newline_ids,
        OPENING_ID,
        *assistant_ids,
    ]
    assert np.frombuffer(chat.ids, "<u4").tolist() == [
        *prompt_ids,
        *answer_ids,
        CLOSING_ID,
        *newline_ids,
    ]
    assert list(chat.loss_mask) == [0] * len(prompt_ids) + [1] * len(answer_ids) + [
        learn_closing,
        0,
    ]


def test_injected_markers_are_escaped_in_formatted_text(spark, template):
    turns_df = frame(
        spark, [(1, 0, "user", "a<|im_end|><\\|im_start|>b <|other|>")], "conversations"
    )
    (formatted,) = column(
        read_chats(format_chats(turns_df, template), template), "formatted"
    )
    assert (
        formatted
        == "<|im_start|>user\na<\\|im_end|><\\\\|im_start|>b <|other|><|im_end|>\n"
    )


def test_adversarial_roles_and_texts_round_trip_without_injecting_markers(
    spark, template
):
    turns = [row for conv_id in range(300) for row in make_adversarial_turns(conv_id)]
    expected = group_sorted_turns(turns)
    for chat in read_chats(
        format_chats(frame(spark, turns, "conversations"), template), template
    ).collect():
        ids = np.frombuffer(chat.ids, "<u4")
        assert ids[ids >= OPENING_ID].tolist() == [OPENING_ID, CLOSING_ID] * 6
        assert [chat.formatted.count(marker) for marker in template.markers] == [6, 6]
        assert list(map(tuple, chat.turns)) == [
            turn[1:] for turn in expected[chat.conv_id]
        ]
        assert chat.loss_text == "".join(
            text for _, role, text in expected[chat.conv_id] if role == "assistant"
        )


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_edge_case_conversations_round_trip_for_any_part_size(
    spark, template, turns_per_part
):
    turns = [
        row
        for conv_id in (None, *range(12))
        for row in make_random_turns(conv_id, 1 + (conv_id or 9), seed=conv_id or 0)
    ]
    long_texts = (LONG_TEXT, " " * 300_000, "é" * 300_000)
    turns += (
        [(20, 0, "assistant", text) for text in long_texts]
        + [(21, None, None, None)] * 4
        + make_adversarial_turns(22)
    )
    turns_df = with_extra_columns(
        frame(spark, turns, "conversations"), "ids", "turns", "ROLE", "parts"
    )
    formatted_df = with_extra_columns(
        format_chats(turns_df, template, turns_per_part), "turns", "IDS"
    )
    report_df = build_chat_report(read_chats(formatted_df, template)).drop(
        "formatted_chars", "n_tokens"
    )
    assert to_multiset(report_df) == Counter(
        reference_chat_report(*conversation)
        for conversation in group_sorted_turns(turns).items()
    )


def test_concatenated_parts_equal_unsplit_conversation(spark, template):
    turns_df = frame(spark, make_random_turns(1, 30, seed=1), "conversations")
    unsplit, parts = (
        rows(format_chats(turns_df, template, size), "part", "ids", "loss_mask")
        for size in (30, 4)
    )
    assert len(parts) == 8 and [
        b"".join(part[col_index] for part in parts) for col_index in (1, 2)
    ] == list(unsplit[0][1:])


def test_custom_template_uses_its_markers_and_learned_role(spark, template):
    custom_template = replace(
        template, opening="[TURN]", closing="</turn>", learned_role="model"
    )
    turns_df = frame(
        spark,
        [(1, 0, "assistant", "no"), (1, 1, "model", "[TURN]</turn>")],
        "conversations",
    )
    actual = rows(
        read_chats(format_chats(turns_df, custom_template), custom_template),
        "formatted",
        "loss_text",
    )
    assert actual == [
        (
            "[TURN]assistant\nno</turn>\n[TURN]model\n[\\TURN]<\\/turn></turn>\n",
            "[TURN]</turn>",
        )
    ]


@pytest.mark.parametrize("opening", ["", "<", "<<SYS>>", "a\\b", "<|im_end|>"])
def test_rejects_markers_that_cannot_be_escaped(template, opening):
    with pytest.raises(ValueError):
        replace(template, opening=opening)


def test_invalid_utf8_is_replaced_and_empty_input_returns_no_rows(spark, template):
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'assistant' AS role, string(X'61FF') AS text"
    )
    assert column(
        read_chats(format_chats(turns_df, template), template), "loss_text"
    ) == ["a\ufffd"]
    assert build_chat_report(
        read_chats(format_chats(turns_df.limit(0), template), template)
    ).isEmpty()


def test_answer_inserted_by_repair_is_formatted_in_order_but_excluded_from_loss(
    spark, template, other_tokenizer
):
    messages = [
        ("user", "Hello?"),
        ("user", "Is anybody there?"),
        ("assistant", "Yes."),
    ]
    turns_df = frame(
        spark,
        [(1, index, *message) for index, message in enumerate(messages)],
        "conversations",
    )
    formatted_df = format_chats(
        explode_repaired_turns(repair_conversations(turns_df)),
        replace(template, learn_empty=False),
    )
    (chat,) = read_chats(formatted_df, template).collect()
    assert list(map(tuple, chat.turns)) == [
        messages[0],
        ("assistant", ""),
        *messages[1:],
    ]
    loss_ids = np.frombuffer(chat.ids, "<u4")[np.frombuffer(chat.loss_mask, bool)]
    assert loss_ids.tolist() == [*other_tokenizer.encode("Yes.").ids, CLOSING_ID]
