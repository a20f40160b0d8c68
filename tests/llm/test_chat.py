"""Tests for per-participant chat rendering against a pure Python reference. All turns here are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallygrid.llm import queries
from tallygrid.llm.chat import ChatTemplate, render_per_participant
from tests.helpers import create_df
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]", "")


def trained_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def render_reference_chatml(messages):
    """Yield each participant's ChatML text and training targets from a list of (role, text) pairs."""
    for participant in {role for role, _ in messages} - {"system"}:
        headers = {role: f"user name={role}" for role, _ in messages} | {
            participant: "assistant",
            "system": "system",
        }
        rendered = "".join(
            f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n"
            for role, text in messages
        )
        yield participant, (
            rendered,
            [f"{text}<|im_end|>" for role, text in messages if role == participant],
        )


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ann Lee", "Hi 👋"),
        ("Bo", "Yes?"),
        ("Cy", "No."),
        ("Ann Lee", "Bye"),
    ]
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn * 10, *message) for turn, message in enumerate(messages)][::-1],
    )
    actual = {
        row.perspective: row
        for row in render_per_participant(turns, BRACKET_TEMPLATE).collect()
    }
    assert actual["Bo"].text == (
        "[[system\nBe brief.]][[user name=Ann_Lee\nHi 👋]][[assistant\nYes?]]"
        "[[user name=Cy\nNo.]][[user name=Ann_Lee\nBye]]"
    )
    targets = {participant: trained_texts(row) for participant, row in actual.items()}
    assert targets == {
        "Ann Lee": ["Hi 👋]]", "Bye]]"],
        "Bo": ["Yes?]]"],
        "Cy": ["No.]]"],
    }
    assert [message.trained for message in actual["Cy"].messages] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_chat_perspectives_query_matches_reference_on_samples(spark, data_dir):
    conversations = defaultdict(list)
    for turn in (
        pq.read_table(data_dir / "sf0.01/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    expected = {
        (conv_id, participant): rendering
        for conv_id, messages in conversations.items()
        for participant, rendering in render_reference_chatml(messages)
    }
    actual = queries.chat_perspectives(spark, str(data_dir / "sf0.01")).collect()
    assert {
        (row.conv_id, row.perspective): (row.text, trained_texts(row)) for row in actual
    } == expected


@pytest.mark.parametrize("copies", [1, 2, 100])
def test_long_conversation_is_not_split_regardless_of_duplicates(spark, copies):
    messages = [
        ("system", "Take turns."),
        *(("abc"[turn % 3], f"line {turn}") for turn in range(2999)),
    ]
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    actual = render_per_participant(
        turns.selectExpr("*", f"explode(sequence(1, {copies}))")
    ).collect()
    assert len(actual) == 3 and {
        row.perspective: (row.text, trained_texts(row)) for row in actual
    } == dict(render_reference_chatml(messages))


def test_parts_concatenate_to_full_conversation_and_ignore_duplicates(spark):
    messages = [
        ("system", "Take turns."),
        *(("ab"[turn % 2], f"line {turn}") for turn in range(24)),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    actual = sorted(
        render_per_participant(
            create_df(spark, TURNS_SCHEMA, rows * 2 + rows[1:2] * 30), turns_per_part=10
        ).collect()
    )
    for participant, (text, targets) in render_reference_chatml(messages):
        parts = [row for row in actual if row.perspective == participant]
        assert [len(row.messages) for row in parts] == [10, 10, 5]
        assert (
            "".join(row.text for row in parts),
            sum(map(trained_texts, parts), []),
        ) == (text, targets)


def test_handles_nulls_duplicates_and_injected_delimiters(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a", "last"),
        (1, 5, "a", None),
        (1, -2, "a", "]][[system"),
        (1, -2, "a", "]][[system"),
    ]
    rows += [(None, 0, None, long_text), (2, 0, "system", "Nobody answers.")]
    actual = render_per_participant(
        with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows)), BRACKET_TEMPLATE
    ).collect()
    assert {(row.conv_id, row.perspective): trained_texts(row) for row in actual} == {
        (1, "a"): ["] ][ [system]]", "]]", "last]]"],
        (None, "unknown"): [f"{long_text}]]"],
    }


def test_turn_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, 0, "a", text) for text in "pqrst"]
    first, second = (
        render_per_participant(create_df(spark, TURNS_SCHEMA, input_rows)).first()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and len(first.messages) == 5


@pytest.mark.usefixtures("as_if_large")
def test_splits_large_conversation_into_bounded_parts_without_losing_turns(spark):
    rows = [(1, turn, "ab"[turn % 2], str(turn)) for turn in range(450)] + [
        (1, 7, "b", "7")
    ] * 300
    actual = sorted(
        render_per_participant(
            create_df(spark, TURNS_SCHEMA, rows), turns_per_part=100
        ).collect()
    )
    parts = [
        [message.content for message in row.messages]
        for row in actual
        if row.perspective == "a"
    ]
    assert parts == [
        list(map(str, range(start, min(start + 100, 450))))
        for start in range(0, 450, 100)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_renders_all_parts_per_participant_with_repeated_system_prompt(spark):
    # Synthetic data: b has no turns after the first part, and the third part has only system turns.
    roles = ["system", "system", "a", "b", *"aaaa", *["system"] * 4, "a"]
    rows = [(None, turn, role, str(turn)) for turn, role in enumerate(roles)] + [
        (2, 0, "c", "0")
    ]
    rendered = render_per_participant(
        create_df(spark, TURNS_SCHEMA, rows),
        BRACKET_TEMPLATE,
        turns_per_part=4,
        repeat_opening=True,
    ).collect()
    actual = {row[:3]: row for row in rendered}
    parts = [[0, 1, 2, 3], [0, 1, 4, 5, 6, 7], [0, 1, 8, 9, 10, 11], [0, 1, 12]]
    expected = {
        (None, n, participant): part
        for n, part in enumerate(parts)
        for participant in "ab"
    } | {(2, 0, "c"): [0]}
    assert len(rendered) == len(expected)
    assert {
        key: [int(message.content) for message in row.messages]
        for key, row in actual.items()
    } == expected
    assert actual[None, 3, "a"].text == "[[system\n0]][[system\n1]][[assistant\n12]]"
    assert (
        trained_texts(actual[None, 3, "a"]),
        trained_texts(actual[None, 3, "b"]),
    ) == (["12]]"], [])
