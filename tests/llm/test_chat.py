"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import chat, queries
from tallyfold.sources.tables import Tables
from tests.compare import (
    get_executed_plan,
    create_dataframe,
    run_duckdb_query,
    collect_by_key,
)
from tests.llm.corpus import assert_no_python_udfs, sha256, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    messages = [("system", "Be brief."), ("user", "Hi"), ("assistant", "😀!")]
    messages += [("tool", "42"), ("assistant", "Ok"), ("user", "?")]
    turns_df = create_dataframe(
        spark, TURN_SCHEMA, [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    )
    first_example = "<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]😀!</s>"
    second_example = first_example + "[ROLE]tool[/ROLE]42[/TURN][REPLY]Ok</s>"
    for train_end_marker, suffix in ((False, ""), (True, "</s>")):
        examples_df = chat.build_training_examples(
            turns_df, train_end_marker=train_end_marker
        )
        assert_no_python_udfs(examples_df)
        actual = {
            row.n_turns: (row.text, row.text[row.loss_start : row.loss_end])
            for row in examples_df.collect()
        }
        assert actual == {
            3: (first_example, "😀!" + suffix),
            5: (second_example, "Ok" + suffix),
        }


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(0)
    fragments = [*chat.CONTROL_STRINGS, "<", "[", "\\", "/s>", "INST]", "$1", "\n", "é"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)
    ] + [r"a[0] < b\n"]
    escaped_col = chat.escape(F.col("text"))
    result_df = create_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).select("text", escaped_col, chat.unescape(escaped_col))
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text and not any(
            marker in escaped for marker in chat.CONTROL_STRINGS
        )
        assert escaped == text or any(
            marker in text.replace("\\", "") for marker in chat.CONTROL_STRINGS
        )


@pytest.mark.parametrize("part_turns", [512, 3])
def test_edge_case_and_long_conversations_round_trip(spark, part_turns):
    conversations = {
        None: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        1: [
            (0, None, None),
            (1, "[/ROLE]", "x" * 300_000),
            (2, "assistant", ""),
            (None, "user", "last"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [(0, "user", "unanswered")],
        4: [
            (n, "assistant" if n % 2 or n > 9 else "user", f"turn {n}")
            for n in range(12)
        ],
    }
    turns_df = create_dataframe(
        spark,
        TURN_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns[::-1]
        ],
    )
    examples_df = chat.build_training_examples(
        with_conflicting_columns(turns_df), keep_unanswered=True, part_turns=part_turns
    )
    assert_no_python_udfs(examples_df)
    parsed_df = examples_df.select(
        "part",
        "conv_id",
        "n_turns",
        chat.parse_turns(F.col("text")),
        chat.trainable_text(),
    )
    actual = defaultdict(lambda: ([], ""))
    for _, conv_id, n_turns, parsed_turns, trainable_text in sorted(
        parsed_df.collect(), key=lambda row: row.part
    ):
        assert len(parsed_turns) <= part_turns
        previous_turns, previous_text = actual[conv_id, n_turns]
        actual[conv_id, n_turns] = (
            previous_turns + parsed_turns,
            previous_text + trainable_text,
        )
    expected = {}
    for conv_id, turns in conversations.items():
        messages = [(role or "", text or "") for _, role, text in turns]
        for n, (role, text) in enumerate(messages, start=1):
            if role == "assistant" or n == len(messages):
                expected[conv_id, n] = messages[:n], text if role == "assistant" else ""
    assert actual == expected


def test_empty_table(spark):
    assert (
        chat.build_training_examples(create_dataframe(spark, TURN_SCHEMA, [])).collect()
        == []
    )


def test_report_round_trips_all_turns_and_replies(spark, data_dir):
    digests_df = queries.chat_round_trip(Tables(spark, data_dir)["conversations"])
    assert get_executed_plan(digests_df).count("Exchange") == 1
    report = collect_by_key(digests_df, "conv_id")
    conversations = run_duckdb_query(
        data_dir, "SELECT * FROM conversations ORDER BY turn"
    ).groupby("conv_id")
    assert len(report) == len(conversations)
    for conv_id, turns in conversations:
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in zip(turns.role, turns.text)
        )
        replies = "".join(turns.text[turns.role == "assistant"])
        assert report[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(replies),
            sha256(replies),
        )
        assert report[conv_id].formatted_chars > turns.text.str.len().sum()
