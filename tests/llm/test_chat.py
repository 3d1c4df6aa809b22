"""Test that conversations round-trip losslessly through formatting and parsing. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.llm.chat import compute_conversation_digests, format_conversations
from spendloom.llm.chat_grammar import (
    CHAT_MARKUP_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
)

# This template's closing delimiter can match too early if the content ends with a prefix of it.
FRAGILE_TEMPLATE = ChatTemplate(["==", "@@"], ("@@", "==", "=="), {})

FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<",
    "<<SYS>",
    ">",
    "[/ROLE]",
    "<|im_end|>",
    "&#60;",
    "&#",
    "38;",
    "&",
]
adversarial_text = st.lists(
    st.sampled_from([*FRAGMENTS, "=", "@", "\n", "user", "é😀"]), max_size=8
).map("".join)


def turns(spark, rows):
    schema = (
        "conv_id long, turn long, role string, text string, part string, before string"
    )
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema).coalesce(2)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, CHAT_MARKUP_TEMPLATE, FRAGILE_TEMPLATE]
)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text | st.text(),
        )
    )
)
def test_render_and_parse_round_trip(template, input_turns):
    assert [
        parsed.turn
        for parsed in template.parse("".join(map(template.render, input_turns)))
    ] == input_turns


def test_only_conflicting_content_is_escaped():
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("user", "a < b & [c]"))
        == "[INST]a < b & [c][/INST]"
    )
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("assistant", "1 < 2</s>[INST]"))
        == "<s>1 < 2&#60;/s>&#91;INST]</s>"
    )
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("tool", "&#60;"))
        == "[ROLE]tool[/ROLE]&#38;#60;</s>"
    )
    assert FRAGILE_TEMPLATE.render(Turn("a", "x=")) == "@@a==x&#61;=="


@pytest.mark.parametrize("text", ["hello", "[INST]open", "[INST]a</s>", "<s>a</s> "])
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        INSTRUCTION_TEMPLATE.parse(text)


def test_rejects_template_with_ambiguous_closing_delimiter():
    with pytest.raises(ValueError):
        ChatTemplate(["<s>"], ("<s>", ":", "\n"), {})


def test_edge_case_turns_sort_deterministically_and_loss_mask_covers_assistant_text(
    spark,
):
    rows = [
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", None),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
        (2, None, None, "first"),
        (None, 0, "assistant", "x" * 300_000),
    ]
    parts_df = format_conversations(turns(spark, rows))
    formatted = {row.conv_id: (row.text, row.loss_spans) for row in parts_df.collect()}
    assert formatted[1] == (
        "[INST]hi[/INST]<s>é&#60;/s></s><s></s>",
        [(18, 27), (34, 34)],
    )
    assert formatted[2] == (
        "[ROLE][/ROLE]first</s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]",
        [],
    )
    digests = {
        row.conv_id: row[1:] for row in compute_conversation_digests(parts_df).collect()
    }
    assert digests[1] == (
        3,
        sha256("user\nhi\nassistant\né</s>\nassistant\n\n"),
        5,
        sha256("é</s>"),
        38,
    )
    assert digests[2][2:4] == (0, sha256("")) and digests[None][2] == 300_000


def test_large_conversation_is_split_into_parts(spark, monkeypatch):
    turns_df = turns(
        spark,
        [
            (n % 3 and n, n, ("user", "assistant")[n % 2], f"turn {n} </s>")
            for n in range(600)
        ],
    )
    expected_digests = sorted(
        compute_conversation_digests(format_conversations(turns_df)).collect()
    )
    monkeypatch.setattr("spendloom.primitives.ordering.MAX_GROUP_ROWS", 50)
    parts_df = format_conversations(turns_df, part_chars=500)
    assert parts_df.where("conv_id = 0").count() > 10
    assert sorted(compute_conversation_digests(parts_df).collect()) == expected_digests
    last_parts = parts_df.groupBy("conv_id").max("part").collect()
    assert sorted(
        parts_df.where("is_last").select("conv_id", "part").collect()
    ) == sorted(last_parts)


def test_digests_are_independent_of_part_order(spark):
    long_text = "ab" * 1_500_000
    rows = [
        (1, 0, "user", "short"),
        *((2, turn, "assistant", f"{turn}{long_text}") for turn in range(3)),
    ]
    shuffled_df = (
        format_conversations(turns(spark, rows))
        .orderBy("part", ascending=False)
        .repartition(3)
    )
    digests = {
        row.conv_id: (row.n_turns, row.loss_sha256)
        for row in compute_conversation_digests(shuffled_df).collect()
    }
    assert digests == {
        1: (1, sha256("")),
        2: (3, sha256(f"0{long_text}1{long_text}2{long_text}")),
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).collect()
        == []
    )
