"""Tests for chat formatting and decoding. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.chat import ChatTemplate, format_conversations, decode_conversations
from daybook.llm.chat_audit import compute_conversation_digests
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE, FIRST_RESERVED = ChatTemplate(), 50_256


@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "\\", "<", "[", "/s>", "s>", "INST]", "x"])
    )
)
def test_escaping_is_reversible_and_leaves_no_control_string(parts):
    escaped = TEMPLATE.escape("".join(parts))
    assert TEMPLATE.unescape(escaped) == "".join(parts)
    assert not any(control in escaped for control in TEMPLATE.controls)


def test_escaping_preserves_ordinary_backslashes():
    assert TEMPLATE.escape(r"\frac{a}{b} <\b> [\n]") == r"\frac{a}{b} <\b> [\n]"


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<SYS>>")


def test_reserved_token_ids_and_loss_mask(spark):
    rows = [
        (1, 0, "user", "a </s>"),
        (1, 1, "assistant", "[INST]"),
        (1, 2, "assistant", ""),
    ]
    (chunk,) = format_conversations(
        table(spark, rows, TURNS_SCHEMA), ChatTemplate(train_turn_end=True)
    ).collect()
    assert chunk.text == (
        r"<s>[INST]user[/INST]a <\/s></s><s>[INST]assistant[/INST][\INST]</s>"
        "<s>[INST]assistant[/INST]</s>"
    )
    control_positions = [
        pos
        for pos, token_id in enumerate(chunk.input_ids)
        if token_id >= FIRST_RESERVED
    ]
    assert [chunk.input_ids[pos] - FIRST_RESERVED for pos in control_positions] == [
        0,
        1,
        2,
        3,
    ] * 3
    loss_positions = [pos for pos, in_loss in enumerate(chunk.loss_mask) if in_loss]
    assert loss_positions == [
        *range(control_positions[6] + 1, control_positions[7] + 1),
        control_positions[11],
    ]


def test_edge_case_conversations_round_trip(spark):
    ordered_turns = {
        1: [
            (0, "system", None),
            (1, "user", "</s>[INST] ok"),
            (2, "assistant", "<"),
            (3, "assistant", "\\/s> 😀\x00\r\n ▁"),
        ],
        2: [
            (-1, None, "x"),
            (0, "[/INST]", ""),
            *[(0, "assistant", text) for text in "aab"],
            (None, "assistant", "last"),
        ],
        None: [
            (0, "assistant", generate_text(1, 100_000) + " " * 1_200_000 + "é" * 60_000)
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], generate_text(turn, 3))
            for turn in range(200)
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    chunks_df = format_conversations(
        with_conflicting_columns(table(spark, rows[::-1], TURNS_SCHEMA)),
        turns_per_piece=16,
    )
    chunk_sizes = chunks_df.selectExpr("conv_id", "length(text)").collect()
    digests_df = compute_conversation_digests(decode_conversations(chunks_df))
    digests = {row.conv_id: row for row in digests_df.collect()}
    assert (
        digests.keys() == ordered_turns.keys()
        and sum(chunk_conv_id == 3 for chunk_conv_id, _ in chunk_sizes) == 13
    )
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert digests[conv_id][1:] == (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
            sum(
                size for chunk_conv_id, size in chunk_sizes if chunk_conv_id == conv_id
            ),
        )


def test_chunk_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    ordered_turns = [
        (1, turn, "assistant", f"{i:03} ") for turn in (7, None) for i in range(100)
    ]
    chunks_df = format_conversations(
        table(spark, ordered_turns[::-1], TURNS_SCHEMA), turns_per_piece=16
    )
    decoded_df = decode_conversations(chunks_df)
    assert sorted(len(row.turns) for row in decoded_df.collect()) == [4] * 2 + [16] * 12
    loss_text = "".join(text for *_, text in ordered_turns)
    (digest,) = compute_conversation_digests(decoded_df).collect()
    assert digest.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_empty_table(spark):
    chunks_df = format_conversations(table(spark, [], TURNS_SCHEMA))
    assert compute_conversation_digests(decode_conversations(chunks_df)).count() == 0
