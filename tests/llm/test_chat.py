"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from molclaim.llm.chat import format_conversations, format_turns
from molclaim.llm.chat_template import (
    INSTRUCT,
    START_STATE,
    ChatTemplate,
    Segment,
    Slot,
    unescape,
)
from molclaim.llm.tables import SCHEMAS
from tests.support import create_dataframe, table_to_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def extract_masked_spans(text, spans):
    return [unescape(text[span["start"] : span["end"]]) for span in spans]


def test_formats_conversation_in_turn_order_with_loss_mask(spark):
    turns = create_dataframe(
        spark,
        [
            (1, 9, "assistant", "Ho 🙂"),
            (1, 2, "user", "Hi </s>"),
            (1, -4, "system", "é\\"),
        ],
        TURNS_SCHEMA,
    )
    text = "<<SYS>>é\\\\<</SYS>>[INST]Hi <\\/s>[/INST]<s>Ho 🙂</s>"
    span = {"start": text.index("Ho"), "end": text.index("</s>")}
    assert table_to_rows(format_conversations(turns)) == [
        (1, 0, 3, True, text, [span], 0, True)
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_state_machine_flags_invalid_role_transitions(session, block_turns):
    cases = {
        "suaua": "+++++",
        "uau": "+++",
        "aua": "-++",
        "uuaau": "+-+-+",
        "usua": "+-++",
        "uatua": "++--+",
    }
    rows = [
        (conv_id, 2 * turn, ROLES[role], "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    turns = format_turns(
        create_dataframe(session, rows, TURNS_SCHEMA), block_turns=block_turns
    )
    expected = [
        (conv_id, position, flag == "+")
        for conv_id, flags in enumerate(cases.values())
        for position, flag in enumerate(flags)
    ]
    assert sorted(table_to_rows(turns, "conv_id", "position", "is_allowed")) == expected


def test_adversarial_texts_and_roles_round_trip_in_multipart_conversation(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT.control_strings, *"\\<>[]/s\n$", "INST]", "<<", "🙂"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    messages = [
        (
            rng.choice([*ROLES.values(), generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(3000)
    ]
    turns = create_dataframe(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    parts = sorted(
        table_to_rows(
            format_conversations(turns, block_turns=100),
            "first_position",
            "text",
            "loss_spans",
        )
    )
    assert [first_position for first_position, *_ in parts] == list(range(0, 3000, 100))
    assert list(INSTRUCT.read_back("".join(text for _, text, _ in parts))) == messages
    loss_texts = [
        span_text
        for _, text, spans in parts
        for span_text in extract_masked_spans(text, spans)
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_is_whole_marks_only_single_part_conversations(session):
    turns_by_conv = {
        1: [0, 1, 2],
        2: [0, 1, 2, 3],
        3: [5, 5, 5, 5],
        4: [7],
        5: [0, None],
        None: [None, None],
    }
    turns = create_dataframe(
        session,
        [
            (conv_id, turn, "user", "")
            for conv_id, turn_numbers in turns_by_conv.items()
            for turn in turn_numbers
        ],
        TURNS_SCHEMA,
    )
    parts = format_conversations(turns, block_turns=3)
    assert Counter(table_to_rows(parts.where("is_whole"), "conv_id")) == {
        (1,): 1,
        (4,): 1,
        (None,): 1,
    }
    assert Counter(table_to_rows(parts.where("NOT is_whole"), "conv_id")) == {
        (2,): 2,
        (3,): 2,
        (5,): 2,
    }


def test_skewed_turn_numbers_are_split_into_ordered_slices(spark, cramped):
    rng = random.Random(1)
    messages = [
        (rng.choice(["user", "assistant"]), rng.choice("aaaaaabc")) for _ in range(3000)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turn in ((None, None), (1, 5))
        for message in messages
    ]
    rows += [
        (1, -5000, "system", "first"),
        (1, 5000, "assistant", "last"),
        (2, 0, "user", "alone"),
    ]
    baseline_df, sliced_df = (
        create_dataframe(session, rows, TURNS_SCHEMA) for session in (spark, cramped)
    )
    assert sorted(map(repr, table_to_rows(format_turns(sliced_df)))) == sorted(
        map(repr, table_to_rows(format_turns(baseline_df)))
    )
    parts = sorted(
        table_to_rows(
            format_conversations(sliced_df).where("conv_id IS NULL"),
            "first_position",
            "text",
        )
    )
    assert (
        len(parts) > format_conversations(baseline_df).where("conv_id IS NULL").count()
    )
    assert list(INSTRUCT.read_back("".join(text for _, text in parts))) == sorted(
        messages
    )


def test_is_whole_filter_is_pushed_below_single_shuffle(spark, capsys):
    format_conversations(
        create_dataframe(spark, [(1, 0, "user", "Hi")], TURNS_SCHEMA)
    ).where("is_whole").explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "Filter isnull(turns_before" in before_shuffle


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "[INST]" * 200_000
    rows = [
        (None, "assistant", long_text),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (1, None, None),
    ]
    turns = create_dataframe(
        spark, [(None, *row) for row in rows], TURNS_SCHEMA
    ).selectExpr("*", "1 AS block", "2 AS position")
    parts = sorted(
        table_to_rows(format_conversations(turns), "first_position", "conv_id", "text")
    )
    assert {conv_id for _, conv_id, _ in parts} == {None}
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", long_text),
    ]
    assert list(INSTRUCT.read_back("".join(text for *_, text in parts))) == expected
    assert format_conversations(create_dataframe(spark, [], TURNS_SCHEMA)).isEmpty()


def test_supports_custom_template(spark):
    loss_segments = [Segment(Slot.TEXT, loss=True), Segment("<|end|>", loss=True)]
    template = ChatTemplate(
        transitions={START_STATE: ["tool"], "tool": ["tool", "assistant"]},
        final=["tool"],
        segments={"assistant": [Segment("<|bot|>"), *loss_segments]},
        fallback=[
            Segment("<|as|>"),
            Segment(Slot.ROLE),
            Segment("<|:|>"),
            Segment(Slot.TEXT),
            Segment("<|end|>"),
        ],
    )
    turns = create_dataframe(
        spark,
        [(1, 0, "tool", "7"), (1, 1, "tool", "8"), (1, 2, "assistant", "15")],
        TURNS_SCHEMA,
    )
    [(*_, text, spans, misplaced_count, is_complete)] = table_to_rows(
        format_conversations(turns, template)
    )
    assert (extract_masked_spans(text, spans), misplaced_count, is_complete) == (
        ["15", "<|end|>"],
        0,
        False,
    )


@pytest.mark.parametrize(
    "ends",
    [
        ("<a>", Slot.ROLE),
        ("[INST]", "<b>"),
        ("<a>", "##"),
        ("<a>", "x"),
        ("<a>", "(<s>)"),
    ],
)
def test_rejects_templates_that_cannot_round_trip(ends):
    with pytest.raises(ValueError):
        replace(
            INSTRUCT, fallback=[Segment(ends[0]), Segment(Slot.TEXT), Segment(ends[1])]
        )
