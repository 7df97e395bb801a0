"""Test snapshot deduplication and chat rendering against a brute-force reference. All chat turns are synthetic."""

import random

from faultline.llm import queries
from faultline.llm.chat import ChatTemplate, format_chats
from faultline.llm.corpus import load_table
from tests.comparison import assert_rows, make_df
from tests.llm.corpora import with_clashing_columns

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def create_chat_logs_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def brute_force(conversations):
    for conv_id, turns in conversations.items():
        prefix_matches = {
            other_id: other_turns
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        }
        if all(
            other_turns == turns for other_turns in prefix_matches.values()
        ) and conv_id == min(prefix_matches):
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
            )
            yield conv_id, 0, len(turns), len(prefix_matches), text


def test_removes_duplicate_and_prefix_conversations(any_spark):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 4))
        for conv_id in range(120)
    }
    long_chat = rng.choices(turn_choices, k=150)
    conversations |= {
        200: long_chat[:149],
        201: long_chat,
        202: long_chat,
        203: [*long_chat[:75], ("user", "c"), *long_chat[76:]],
    }
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert_rows(
        format_chats(create_chat_logs_df(any_spark, rows + rows[:50])).drop(
            "loss_spans"
        ),
        brute_force(conversations),
    )


def test_renders_edge_case_turns_and_splits_long_conversations(spark):
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 5, None, None),
        (1, -2, "user", "é"),
        (None, 0, "assistant", ""),
        (2, 0, "user", "x" * 1_000_000),
        (2, 1, "assistant", "one"),
        (2, 2, "assistant", "two"),
        *[
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "pq"), (4, "qp"))
            for text in texts
        ],
    ]
    parts = {
        (row.conv_id, row.part): row
        for row in format_chats(
            create_chat_logs_df(spark, rows), SIMPLE_TEMPLATE, 1000
        ).collect()
    }
    tied_turns_row = parts.pop((3, 0))
    assert (sorted(tied_turns_row.text.split(";")), tied_turns_row.n_copies) == (
        ["", "[user]p", "[user]q"],
        2,
    )
    assert {
        key: (row.text, [row.text[start:end] for start, end in row.loss_spans])
        for key, row in parts.items()
    } == {
        (1, 0): ("[user]é;[unknown];[assistant]last 😀;", ["last 😀;"]),
        (None, 0): ("[assistant];", [";"]),
        (2, 0): (f"[user]{'x' * 1_000_000};", []),
        (2, 1000): ("[assistant]one;[assistant]two;", ["one;", "two;"]),
    }


def test_loss_spans_align_when_turn_numbers_tie(spark):
    rows = [
        (1, [0, 1, None][i % 3], ["user", "assistant"][i % 2], "x" * i)
        for i in range(40)
    ]
    row = format_chats(create_chat_logs_df(spark, rows), SIMPLE_TEMPLATE).first()
    loss_turns = [
        row.text[start - len("[assistant]") : end] for start, end in row.loss_spans
    ]
    assert sorted(loss_turns) == sorted(
        f"[{role}]{text};" for _, _, role, text in rows if role == "assistant"
    )


def test_rendered_chats_query_matches_brute_force(spark, fleet_dir):
    conversations = {}
    for row in load_table(spark, fleet_dir, "conversations").orderBy("turn").collect():
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    assert_rows(
        queries.rendered_chats(spark, fleet_dir).drop("loss_spans"),
        brute_force(conversations),
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_chat_logs_df(spark, [])).isEmpty()
