"""Test that conversations with arbitrary content round-trip through formatting and parsing. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows
from wardlight.llm.chat import (
    TURN_END,
    TURN_START,
    ChatSyntaxError,
    Turn,
    audit,
    format_conversations,
    parse,
    render,
)

TEXT_FRAGMENTS = [
    TURN_START,
    TURN_END,
    f"{TURN_END}\n{TURN_START}user\n",
    "im_end|>",
    "&lt;|",
    "&amp;",
    "&#10;",
    "amp;",
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *"<|&\n😀a"]), max_size=8
).map("".join)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_content_cannot_inject_turns(turns):
    text, spans, _ = render(turns)
    assert parse(text) == list(zip(turns, spans))
    assert text.count(TURN_START) == text.count(TURN_END) == len(turns)


@pytest.mark.parametrize(
    ("content", "written"),
    [
        ("a <| b & c", "a <| b & c"),
        (f"& {TURN_END}", "& &lt;|im_end|>"),
        ("&lt;|im_end|> &", "&amp;lt;|im_end|> &"),
    ],
)
def test_escapes_only_reserved_sequences(content, written):
    text, _, escaped = render([Turn("user", content)])
    assert (text, escaped) == (
        f"{TURN_START}user\n{written}{TURN_END}\n",
        content != written,
    )


@pytest.mark.parametrize(
    "text",
    [
        "hi",
        f"{TURN_START}user\nhi",
        f"{TURN_START}{TURN_END}\n",
        f"{TURN_START}a\n{TURN_START}",
    ],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        parse(text)


def expected_digests(conv_id, turns):
    loss_text = "".join(content for role, content in turns if role == "assistant")
    full_text = "".join(f"{role}\n{content}\n" for role, content in turns)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_conversations_round_trip(spark, many_partitions):
    long_conversation = [
        ("assistant" if index % 2 else "user", f"{index} {TEXT_FRAGMENTS[index % 8]}")
        for index in range(-100, 900)
    ]
    long_text = "😀&amp;" * 400_000
    rows = [
        *((1, index, *turn) for index, turn in enumerate(long_conversation, -100)),
        (2, None, "user", "unnumbered"),
        (2, 5, "user", "tied"),
        *[(2, 5, "assistant", "repeated")] * 2,
        (2, 0, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "Assistant", ""),
    ]
    edge_case_turns = [
        ("", ""),
        *[("assistant", "repeated")] * 2,
        ("user", "tied"),
        ("user", "unnumbered"),
    ]
    formatted_df = format_conversations(table(spark, "conversations", reversed(rows)))
    expected = [
        expected_digests(1, long_conversation),
        expected_digests(2, edge_case_turns),
        expected_digests(None, [("assistant", long_text), ("Assistant", "")]),
    ]
    assert_same_rows([row[:5] for row in collect_rows(audit(formatted_df))], expected)

    parts = collect_rows(
        formatted_df.filter("conv_id = 1").orderBy("part"), "text", "n_turns"
    )
    assert max(count for _, count in parts) == 64
    assert (
        "".join(text for text, _ in parts)
        == render([Turn(*turn) for turn in long_conversation])[0]
    )


def test_only_single_part_conversations_are_flagged_whole(spark, many_partitions):
    turn_numbers = {
        1: [0, 1, 2, 3],
        2: [0, 1, 2, 3, 4],
        3: [0, 1000],
        4: [0, None],
        5: [1] * 5,
        6: [-9, 0],
        None: [0, 1],
    }
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        table(spark, "conversations", rows), part_turns=4
    )
    assert_same_rows(
        collect_rows(formatted_df.filter("whole"), "conv_id", "n_turns"),
        [(1, 4), (None, 2)],
    )
    expected = [
        expected_digests(conv_id, [row[2:] for row in rows if row[0] == conv_id])
        for conv_id in turn_numbers
    ]
    assert_same_rows([row[:5] for row in collect_rows(audit(formatted_df))], expected)


def test_empty_input_returns_no_rows(spark):
    assert audit(format_conversations(table(spark, "conversations", []))).isEmpty()
