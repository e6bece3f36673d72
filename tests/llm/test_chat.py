"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swellframe.llm.chat import (
    CHATML,
    Segment,
    digest_chats,
    format_chats,
    validate_chats,
)
from tests.llm.brute_force import sha256
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows, make_df, get_physical_plan

TEXT_FRAGMENTS = [
    *CHATML.control_strings,
    "<",
    "\\",
    "|im_end|>",
    "|",
    "\n",
    "{text}",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(loss_text),
        sha256(loss_text),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_turns_round_trip_and_control_strings_are_escaped(turns):
    formatted = "".join(segment["text"] for segment in CHATML.run(turns)[0])
    assert CHATML.parse(formatted) == turns
    assert (
        formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    )


def test_template_controls_loss_mask():
    segments, _ = CHATML.run([("user", "q"), ("assistant", "a")])
    assert [segment["text"] for segment in segments if segment["loss"]] == ["a"]
    template = replace(
        CHATML,
        segments=(
            Segment("<|im_start|>{role}: "),
            Segment("{text}<|im_end|>", ("assistant",)),
        ),
    )
    assert template.run([("assistant", "a")])[0][1] == {
        "text": "a<|im_end|>",
        "loss": True,
    }


@pytest.mark.parametrize(
    "change",
    [
        {"segments": (Segment("{role}: {text}\n"),)},
        {"control_strings": ("<|im_end|>", "end|>x")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


@pytest.mark.parametrize("end", ["<|im_end|>", "\U0001f6d1$[.]'"])
def test_dataframe_formatting_matches_local_formatting_without_python_udfs(spark, end):
    segments = Segment("{role}: "), Segment(
        f"{{text}}{end} of {{role}}\n", ("assistant", "tool")
    )
    template = replace(CHATML, segments=segments, control_strings=(end,))
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, end, end[0], end[1:], " +*~%/"], k=rng.randint(0, 12)
            )
        )

    roles = ["user", "assistant", "tool"]
    chats = [
        [
            (rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    parts_df = format_chats(make_turns_df(spark, rows), template)
    actual = {
        row["conv_id"]: (row["segments"], dict(row["moves"]))
        for row in parts_df.toArrow().to_pylist()
    }
    assert actual == dict(enumerate(map(template.run, chats)))
    assert "Arrow" not in get_physical_plan(
        parts_df
    ) and "Python" not in get_physical_plan(parts_df)


def test_validates_role_order_across_parts(spark):
    chats = {
        1: "system user assistant user assistant",
        2: "user assistant assistant user assistant",
        3: "user assistant user",
        4: "user assistant tool assistant",
        5: "user assistant system",
    }
    rows = [
        (conv_id, n, role, "hi")
        for conv_id, roles in chats.items()
        for n, role in enumerate(roles.split())
    ]
    result_df = validate_chats(
        format_chats(make_turns_df(spark, rows[::-1]), turns_per_part=2)
    )
    assert_rows(
        result_df,
        [
            (1, "answered", True),
            (2, "rejected", False),
            (3, "asked", False),
            (4, "answered", True),
            (5, "rejected", False),
        ],
    )


def test_formats_all_edge_case_rows(spark):
    long_text = "é" * 1_200_000
    long_chat = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(700)]
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, -3, None, "first"),
        (None, 0, "assistant", long_text),
        (None, 1, "user", ""),
    ]
    parts_df = format_chats(
        make_turns_df(
            spark, [*rows, *((2, n - 300, *turn) for n, turn in enumerate(long_chat))]
        )
    )
    sorted_turns = [
        ("", "first"),
        ("user", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    expected = [
        expected_digests(1, sorted_turns),
        expected_digests(2, long_chat),
        expected_digests(None, [("assistant", long_text), ("user", "")]),
    ]
    assert_rows(digest_chats(parts_df).drop("formatted_chars"), expected)
    assert parts_df.where("n_turns > 256").isEmpty()


def test_empty_input_returns_no_rows(spark):
    parts_df = format_chats(make_turns_df(spark, []))
    assert digest_chats(parts_df).isEmpty() and validate_chats(parts_df).isEmpty()
