"""Tests for reply tree branch selection and chat formatting. All messages are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.llm.chat_template import ChatTemplate, format_reply_trees
from tillhouse.llm.reply_trees import select_top_branches

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


@pytest.mark.parametrize("per_tree", [2, None])
def test_top_branches_match_leaf_to_root_traversal(spark, per_tree):
    rng = Random(1)
    rows = [(0, n, n - 1, "user", "", 1.0) for n in range(21)]
    for tree in (1, 2, 3):
        parents = [None, None, *(rng.randrange(max(n - 4, 0), n) for n in range(2, 30))]
        rows += [
            (tree, n, p, "user", "", float(rng.randrange(3)))
            for n, p in enumerate(parents)
        ]

    by_id = {row[:2]: row for row in rows}
    branches = defaultdict(list)
    for tree, leaf in by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [by_id[tree, leaf]]
        while (tree, path[0][2]) in by_id:
            path.insert(0, by_id[tree, path[0][2]])
        branches[tree].append(
            (-sum(row[5] for row in path) / len(path), -len(path), leaf, path)
        )
    expected = [
        (tree, rank, position, row[1])
        for tree in sorted(branches)
        for rank, (*_, path) in enumerate(sorted(branches[tree])[:per_tree], 1)
        for position, row in enumerate(path, 1)
    ]
    actual = select_top_branches(
        table(spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA), per_tree
    )
    assert (
        collect_sorted_rows(actual, "tree_id", "branch_rank", "position", "message_id")
        == expected
    )


def test_handles_null_duplicate_and_cyclic_messages(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse copy", 1.0),
        (None, 2, 1, "assistant", "ok", 2.0),
        (None, 2, 1, "assistant", "ok", 2.0),
        (None, 3, 1, "assistant", "unscored", float("nan")),
        (None, None, 2, "user", "no id", 9.0),
        *(
            (5, n, parent, "user", "in or below a cycle")
            for n, parent in ((1, 2), (2, 1), (3, 2))
        ),
    ]
    messages = add_conflicting_columns(
        table(spark, rows, MESSAGE_SCHEMA), "node", "position", "content"
    )
    (result,) = format_reply_trees(
        messages, template=ChatTemplate("<a>", "<b>", "<c>")
    ).collect()
    assert result.formatted == "<a><b><c><a>assistant<b>ok<c>"
    assert (result.tree_id, result.branch_score, result.loss_spans) == (
        None,
        1.0,
        [(24, 2)],
    )


def test_turns_and_loss_masks_round_trip_with_embedded_control_strings(spark):
    rng, template = Random(2), ChatTemplate()
    parts = [
        "<",
        "[",
        "\\",
        "|im_end|>",
        "|im_sep|>",
        "/s>",
        "INST]",
        "<|im_start|>",
        "😀\n",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>assistant"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(parts, k=rng.randrange(12))))
            for _ in range(3)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "</s> long " * 50_000)])
    rows = [
        (t, n, n - 1, *turn)
        for t, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    formatted = col("formatted")
    parsed = format_reply_trees(table(spark, rows, MESSAGE_SCHEMA)).select(
        "tree_id",
        formatted,
        template.read_turns(formatted),
        template.read_spans(formatted, col("loss_spans")),
    )
    for (_, text, turns, loss_texts), chat in zip(
        sorted(parsed.collect()), chats, strict=True
    ):
        assert turns == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert text.count(template.start) == text.count(template.end) == len(chat)
        assert not any(control in text for control in template.reserved)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="ambiguity"):
        ChatTemplate(start="<<turn>>")


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, [], MESSAGE_SCHEMA)).collect() == []
