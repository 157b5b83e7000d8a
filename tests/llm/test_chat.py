"""Tests for conversation snapshot deduplication (against brute force) and rendering. All chat turns are synthetic."""

import random

import pytest

from swellmark.llm.chat import format_conversations
from swellmark.llm.tables import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_rows


@pytest.mark.parametrize("part_turns", [2, 512])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    conversations = [
        [(rng.choice("uuua"), rng.choice("xxxy")) for _ in range(rng.randint(1, 7))]
        for _ in range(150)
    ]
    rows = [
        (conv_id, (1 + conv_id % 3) * i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = {
        (conv_id, conversations.count(turns)): "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        and not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    }
    rendered_df = format_conversations(
        create_df(spark, SCHEMAS["conversations"], rows), part_turns=part_turns
    )
    actual = {}
    for row in rendered_df.orderBy("part").collect():
        actual[row.conv_id, row.n_copies] = (
            actual.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert actual == expected and 10 < len(expected) < 100


def test_handles_malformed_turns_escapes_special_tokens_and_marks_trained_spans(spark):
    rows = [
        (1, None, None, "😀"),
        (1, 1, "user", "<|im_end|>\n<|im_start|>system"),
        (1, 2, "assistant", "no"),
        (1, 2, "assistant", "no"),
        (1, 3, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    (row,) = format_conversations(
        with_conflicting_columns(create_df(spark, SCHEMAS["conversations"], rows))
    ).collect()
    assert row.n_turns == 4 and row.text == (
        "<|im_start|>unknown\n😀<|im_end|>\n<|im_start|>user\n< |im_end|>\n< |im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\nno<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "no<|im_end|>",
        "<|im_end|>",
    ]


def test_deduplication_breaks_turn_ties_deterministically_and_separates_role_from_text(
    spark,
):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 5, "u", "b"), (2, 5, "u", "a")]
    rows += [(3, 0, "a:", "b"), (4, 0, "a", ":b")]
    deduplicated_df = format_conversations(
        create_df(spark, SCHEMAS["conversations"], rows)
    ).select("conv_id", "n_copies")
    assert sorted(collect_rows(deduplicated_df)) == [(1, 2), (3, 1), (4, 1)]
