"""Test preference formatting against a turn-by-turn reference implementation. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from riskloom.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_preference_pairs,
)
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import with_conflicting_columns

MINIMAL_TEMPLATE = ChatTemplate(
    opening="<", after_role=">", closing="$", separator="|", trained_role="bot"
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def extract_masked_text(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_extracts_common_prefix_as_prompt(spark, turns_per_part):
    rng = random.Random(5)

    def generate_turns(max_turns: int) -> list[tuple]:
        count = rng.randint(0, max_turns)
        return [
            (rng.choice(["me", "bot"]), rng.choice(["", "é😀", "a$|b"]))
            for _ in range(count)
        ]

    pairs = [
        (prefix + generate_turns(4), prefix + generate_turns(4))
        for prefix in ([("me", "hi"), *generate_turns(6)] for _ in range(150))
    ]
    pairs.append(
        ([("me", "x" * 500_000), ("bot", "a")], [("me", "x" * 500_000), ("bot", "b")])
    )
    sides = [
        [
            (conv_id, i, *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    actual = (
        format_preferences(
            *(make_turns_df(spark, side) for side in sides),
            MINIMAL_TEMPLATE,
            turns_per_part,
        )
        .orderBy("part")
        .collect()
    )

    for conv_id, (chosen, rejected) in enumerate(pairs):
        parts, prefix_len = [row for row in actual if row.conv_id == conv_id], len(
            commonprefix([chosen, rejected])
        )
        expected = {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }
        for name, turns in expected.items():
            assert "".join(row[name] for row in parts) == "".join(
                f"<{role}>{text}$|" for role, text in turns
            )
            assert sum(row[f"n_{name}_turns"] for row in parts) == len(turns)
        replies = {
            side: [f"{text}$" for role, text in expected[side] if role == "bot"]
            for side in ("chosen", "rejected")
        }
        assert {
            side: [text for row in parts for text in extract_masked_text(row, side)]
            for side in replies
        } == replies
        assert {row.is_trainable for row in parts} == {all(replies.values())}


def test_handles_edge_case_rows(spark):
    shared = [
        (1, None, "me", "first"),
        (1, 0, None, None),
        (1, 1, "me", "b"),
        (1, 1, "me", "a"),
    ]
    shared.append((None, 0, "me", "lost"))
    chosen = [*shared, *shared, (1, 2, "bot", "yes"), (2, 0, "bot", "alone")]
    result_df = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, [*shared, (1, 2, "bot", None)]),
        MINIMAL_TEMPLATE,
    )
    pairs = (
        result_df.orderBy("conv_id")
        .select("prompt", "chosen", "rejected", "is_trainable")
        .collect()
    )
    assert list(map(tuple, pairs)) == [
        ("<me>first$|<unknown>$|<me>a$|<me>b$|", "<bot>yes$|", "<bot>$|", True),
        ("", "<bot>alone$|", "", False),
    ]
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).count()
        == 0
    )


def test_defaults_to_chatml_and_uses_no_python_udfs(spark, capsys):
    result_df = format_preferences(
        *(
            make_turns_df(spark, [(1, 0, "user", "?"), (1, 1, "assistant", text)])
            for text in "ab"
        )
    )
    assert result_df.first().prompt == "<|im_start|>user\n?<|im_end|>\n"
    assert extract_masked_text(result_df.first(), "rejected") == ["b<|im_end|>"]
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_single_table_input_reuses_shuffle_exchange(in_small_pieces, tmp_path, capsys):
    rows = [(1, side, 0, "me", "?") for side in ("chosen", "rejected")]
    rows += [
        (1, side, 1, "bot", side) for side in ("chosen", "rejected", "draft", None)
    ] + [(2, None, 0, "me", "?")]
    schema = "conv_id long, side string, turn int, role string, text string"
    create_small_dataframe(in_small_pieces, rows, schema).write.parquet(
        f"{tmp_path}/turns"
    )
    result_df = format_preference_pairs(
        in_small_pieces.read.parquet(f"{tmp_path}/turns"), MINIMAL_TEMPLATE
    )
    pairs = [(row.prompt, row.chosen, row.rejected) for row in result_df.collect()]
    assert pairs == [("<me>?$|", "<bot>chosen$|", "<bot>rejected$|")]
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
