"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm.chat import digest_chats, format_chats
from flowloom.llm.chat_template import ChatTemplate, ChatParseError, Turn
from flowloom.llm.tables import TEXT_TABLES
from flowloom.operators.sizing import local_table
from tests.llm.support import random_text, with_conflicting_columns

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *sorted(TEMPLATE.controls),
    *"<>[]/&#;s\n ",
    "&#60;",
    "&#38;",
    "INST",
    "60",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)
ROLES = st.sampled_from(list(TEMPLATE.roles)) | ADVERSARIAL_TEXTS
TURNS = st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXTS), max_size=4)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_conversations(spark, rows):
    return local_table(spark, rows, TEXT_TABLES["conversations"])


@settings(max_examples=500, deadline=None)
@given(TURNS)
def test_render_parse_round_trip_preserves_turns(turns):
    chat, turn_spans = TEMPLATE.render(turns)
    assert [span.turn for span in TEMPLATE.parse(chat)] == turns
    for turn, start, stop in turn_spans:
        assert TEMPLATE.unescape(chat[start:stop]) == turn.text
        assert not any(
            control_token in chat[start:stop] for control_token in TEMPLATE.controls
        )


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("user", "a < b & [c]"),
        Turn("assistant", "</s>[INST]"),
        Turn("tool", "&#60;"),
    ]
    assert TEMPLATE.render(turns)[0] == (
        "<s>[INST]a < b & [c][/INST][REPLY]&#60;/s>&#91;INST]</s>[ROLE]tool[/ROLE]&#38;#60;[/TURN]"
    )


@pytest.mark.parametrize(
    "chat", ["", "x<s>", "<s>x", "<s>[INST]a", "<s>[INST]a</s>", "<s>[/INST]"]
)
def test_malformed_chat_raises_parse_error(chat):
    with pytest.raises(ChatParseError):
        TEMPLATE.parse(chat)


def test_custom_template_renders_and_escapes_content():
    roles = {
        role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")
    }
    template = ChatTemplate("<|chat|>", roles, ("<|other|>", "<|says|>", "<|end|>\n"))
    chat, _ = template.render([Turn("user", "<|end|>\n")])
    assert chat == "<|chat|><|start|>user\n&#60;|end|>\n<|end|>\n"


def test_edge_case_turns_are_ordered_and_loss_masked(spark):
    long_text = random_text("long", 100_000)
    ordered_turns = [
        (0, None, "no role"),
        (1, "assistant", None),
        (2, "assistant", "😀</s>"),
    ]
    ordered_turns += [
        (2, "user", "tie"),
        (2, "user", "tie"),
        (3, "assistant", long_text),
        (None, "user", "z"),
    ]
    rows = [(7, *turn) for turn in reversed(ordered_turns)] + [
        (None, 0, "user", "no key")
    ]
    formatted_df = format_chats(
        with_conflicting_columns(
            make_conversations(spark, rows), "order", "section", "formatted"
        )
    )

    [chat] = formatted_df.filter("conv_id = 7").collect()
    loss_texts = [chat.formatted[start:stop] for start, stop in chat.loss_spans]
    assert loss_texts == ["", "😀&#60;/s>", long_text]
    digests = {row.conv_id: row[1:] for row in digest_chats(formatted_df).collect()}
    turns_hash = sha256(
        "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns)
    )
    assert digests[7] == (
        7,
        turns_hash,
        5 + len(long_text),
        sha256(f"😀</s>{long_text}"),
        len(chat.formatted),
    )
    assert digests[None][:3] == (1, sha256("user\nno key\n"), 0)


def test_splitting_large_conversation_preserves_digest(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], random_text(turn, 8))
        for turn in range(-50, 300)
    ]
    turns_df = make_conversations(spark, rows)
    split_df = format_chats(turns_df, section_turns=40, part_chars=500)
    assert split_df.count() > 30
    [unsplit_digest], [split_digest] = (
        digest_chats(df).collect() for df in (format_chats(turns_df), split_df)
    )
    assert unsplit_digest[:5] == split_digest[:5] and unsplit_digest.n_turns == 350


def test_empty_input_returns_no_rows(spark):
    assert digest_chats(format_chats(make_conversations(spark, []))).collect() == []
