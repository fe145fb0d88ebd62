"""Tests for reply tree formatting, using each leaf's full path as the reference. All messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from heliofleet.llm.chat import (
    SMALL_CONVERSATION_ROWS,
    format_reply_trees,
    turns_to_messages,
)
from heliofleet.llm.chat_template import ChatTemplate
from heliofleet.tables import Table
from tests.helpers import (
    assert_size_estimate_is_bounded,
    get_downstream_shuffle_keys,
    collect_sorted,
    find_table_scans,
    session_options,
)
from tests.llm.corpus import table, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_chats(formatted_df):
    text = col("text")
    loss_texts = TEMPLATE.masked_texts(text, col("loss_spans"))
    rows = formatted_df.select(
        "conv_id", "leaf_id", TEMPLATE.parse(text), loss_texts
    ).collect()
    return {
        (conv, leaf): ([tuple(turn) for turn in turns], targets)
        for conv, leaf, turns, targets in rows
    }


def with_assistant_texts(turns):
    return turns, [text for role, text in turns if role == "assistant"]


def test_formats_top_scoring_branches_of_random_trees(spark, at_any_size):
    rng, messages, expected = random.Random(1), [], {}
    for conv in range(4):
        paths = {None: []}
        for message_id in rng.sample(range(99), 30):
            parent_id = rng.choice([*paths][1:2] * 4 + [*paths][-3:])
            message = (
                conv,
                message_id,
                parent_id,
                rng.choice(["user", "assistant"]),
                f"text {message_id}",
                rng.randint(0, 3),
            )
            paths[message_id] = [*paths[parent_id], message]
            messages.append(message)
        leaves = paths.keys() - {message[2] for message in messages[-30:]}
        mean_scores = {
            leaf: sum(message[5] for message in paths[leaf]) / len(paths[leaf])
            for leaf in leaves
        }
        for leaf in sorted(
            leaves, key=lambda leaf: (-mean_scores[leaf], -len(paths[leaf]), leaf)
        )[:3]:
            expected[conv, leaf] = with_assistant_texts(
                [message[3:5] for message in paths[leaf]]
            )
    assert (
        parse_formatted_chats(
            format_reply_trees(table(spark, MESSAGES_SCHEMA, messages), branches=3)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        *[(1, 1, 99, "user", "orphan", None), (1, 2, 1, None, None, float("nan"))],
        *[
            (2, 1, 2, "user", "cycle", 1),
            (2, 2, 1, "user", "cycle", 1),
            (2, 3, 2, "user", "under a cycle", 1),
        ],
        *[(None, 1, 1, "user", "own parent", 1), (None, None, 1, "assistant", "b", 3)],
        (None, None, 1, "assistant", "a", None),
    ]
    formatted_df = format_reply_trees(
        with_conflicting_columns(
            table(spark, MESSAGES_SCHEMA, messages), "depth", "leaf"
        ),
        branches=None,
    )
    assert collect_sorted(formatted_df, "conv_id", "score", "n_turns") == [
        (None, 2, 2),
        (1, None, 2),
    ]
    assert parse_formatted_chats(formatted_df) == {
        (1, 2): with_assistant_texts([("user", "orphan"), ("", "")]),
        (None, None): with_assistant_texts(
            [("user", "own parent"), ("assistant", "a")]
        ),
    }
    assert (
        collect_sorted(
            format_reply_trees(turns_to_messages(table(spark, TURNS_SCHEMA, [])))
        )
        == []
    )


def test_long_log_preserves_all_rows_in_order_without_python_udfs(spark, capsys):
    turns = [
        (("user", "assistant")[turn % 2], f"{turn} 🙂" * (100_000 if turn == 7 else 9))
        for turn in range(300)
    ]
    ties = [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "system", "c"),
    ]
    log_df = table(
        spark,
        TURNS_SCHEMA,
        [*((1, 3 * turn, *message) for turn, message in enumerate(turns)), *ties],
    )
    formatted_df = format_reply_trees(
        turns_to_messages(with_conflicting_columns(log_df, "message_id", "score"))
    )
    assert parse_formatted_chats(formatted_df) == {
        (1, 300): with_assistant_texts(turns),
        (2, 4): with_assistant_texts(
            [("system", "c"), ("user", "b"), ("user", "b"), ("user", "last")]
        ),
    }
    assert_size_estimate_is_bounded(formatted_df)
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_log_texts_are_shuffled_once(spark, tmp_path, at_any_size):
    path = str(tmp_path / "log.parquet")
    table(
        spark,
        TURNS_SCHEMA,
        [(conv, turn, "user", "hello") for conv in range(9) for turn in range(2)],
    ).write.parquet(path)
    formatted_df = format_reply_trees(turns_to_messages(spark.read.parquet(path)))
    assert get_downstream_shuffle_keys(formatted_df, Table("log", TURNS_SCHEMA)) == [
        ["conv_id"]
    ]


def test_both_join_strategies_share_one_scan_and_shuffle(spark, tmp_path):
    path = str(tmp_path / "log.parquet")
    table(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", "by conversation"), (None, 0, "user", "by message")],
    ).write.parquet(path)
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        formatted_df = format_reply_trees(turns_to_messages(spark.read.parquet(path)))
        assert len(find_table_scans(formatted_df, Table("log", TURNS_SCHEMA))) == 1
        assert collect_sorted(formatted_df, "conv_id", "n_turns") == [(None, 1), (1, 1)]


def test_formats_large_and_small_conversations_consistently(spark):
    n_replies = {1: SMALL_CONVERSATION_ROWS, 2: 3}
    replies = [
        (conv, reply_id, 0, "assistant", f"reply {reply_id}")
        for conv, n in n_replies.items()
        for reply_id in range(1, n + 1)
    ]
    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [*((conv, 0, None, "user", "hello") for conv in n_replies), *replies],
    )
    assert parse_formatted_chats(format_reply_trees(messages_df, branches=None)) == {
        (conv, reply_id): with_assistant_texts([("user", "hello"), (role, text)])
        for conv, reply_id, _, role, text in replies
    }


def test_escapes_control_tokens_in_text_and_roles(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "|im_end|>",
        "<|im_",
        "\n",
        "$1",
        "é",
    ]
    turns = [
        tuple(
            "".join(rng.choices(fragments, k=size)) for size in (2, rng.randint(0, 9))
        )
        for _ in range(200)
    ]
    turns += [("assistant", text) for _, text in turns]
    formatted_df = format_reply_trees(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(conv, 1, None, *turn) for conv, turn in enumerate(turns)],
        )
    )
    assert parse_formatted_chats(formatted_df) == {
        (conv, 1): with_assistant_texts([turn]) for conv, turn in enumerate(turns)
    }
    for (text,) in collect_sorted(formatted_df, "text"):
        assert [text.count(token) for token in TEMPLATE.controls] == [1, 1, 1] + [
            0
        ] * len(TEMPLATE.reserved)


def test_leaves_safe_text_unescaped_and_rejects_ambiguous_templates(spark):
    row = format_reply_trees(
        table(spark, MESSAGES_SCHEMA, [(1, 1, None, "assistant", r"a[0] < b\n")])
    ).first()
    assert row.text == r"<|im_start|>assistant<|im_sep|>a[0] < b\n<|im_end|>"
    assert [tuple(span) for span in row.loss_spans] == [(31, 10)]
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate(role_end="\n")
