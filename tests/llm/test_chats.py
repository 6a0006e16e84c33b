"""Test reply trees against a leaf-to-root traversal, and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from storeflow.llm import reply_trees
from storeflow.llm.chat_template import ChatTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_arrow_table, to_tuples, to_multiset

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id int, role string, text string, score double"
CHAT_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())


def test_enumerates_all_paths_and_ranks_by_mean_score(large_frame):
    rng, messages, expected = random.Random(0), [], []
    for tree_id in (1, 2, None):
        parents = [
            None,
            *(
                rng.randrange(max(message_id - 4, 0), message_id)
                for message_id in range(1, 25)
            ),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (tree_id, n, parents[n], "user", f"{tree_id}/{n}", scores[n])
            for n in range(25)
        ]
        paths = [[leaf] for leaf in range(25) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (rank, pos, f"{tree_id}/{n}")
            for rank, path in enumerate(paths, 1)
            for pos, n in enumerate(path)
        ]
    result_df = reply_trees.select_best_paths(
        large_frame(MESSAGE_SCHEMA, messages), branches=None
    )
    assert to_multiset(result_df.select("branch", "position", "text")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("branches", [3, 1200, None])
def test_ranks_whole_tree_when_leaves_span_multiple_tasks(large_scale, branches):
    leaves = {None: range(1, 1501), 7: range(1, 5)}
    messages = [(tree, 0, None, "user", "question", 0.0) for tree in leaves]
    messages += [
        (tree, leaf, 0, "assistant", "answer", float(leaf % 7))
        for tree in leaves
        for leaf in leaves[tree]
    ]
    top_leaves = {
        tree: sorted(leaves[tree], key=lambda leaf: (-(leaf % 7), leaf))[:branches]
        for tree in leaves
    }
    expected = [
        (tree, rank, leaf)
        for tree in top_leaves
        for rank, leaf in enumerate(top_leaves[tree], 1)
    ]
    paths_df = reply_trees.select_best_paths(
        large_scale.createDataFrame(
            to_arrow_table(MESSAGE_SCHEMA, messages), MESSAGE_SCHEMA
        ),
        branches,
    )
    assert to_multiset(paths_df.select("tree_id", "branch", "leaf_id")) == to_multiset(
        expected * 2
    )


def test_formats_best_branch_of_malformed_trees_without_python_udfs(frame, capsys):
    messages = [
        *[(1, 1, None, "user", "hi", None)] * 2,
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 3, 1, "assistant", "better", 2.0),
        (1, 3, 1, "assistant", "superseded", float("nan")),
        (1, None, 1, "assistant", "no id", 9.0),
        (2, 5, 404, None, None, None),
        *(
            (3, message_id, parent_id, "user", "cycle", 1.0)
            for message_id, parent_id in ((1, 2), (2, 1), (3, 2), (4, 4))
        ),
    ]
    chats_df = reply_trees.format_branches(
        frame(f"{MESSAGE_SCHEMA}, node int, position int, formatted int", messages)
    )
    assert sorted(to_tuples(chats_df.select("tree_id", "formatted", "loss_spans"))) == [
        (
            1,
            "<s>user<|sep|>hi</s><s>assistant<|sep|>better</s>",
            [{"start": 39, "length": 6}],
        ),
        (2, "<s><|sep|></s>", []),
    ]
    chats_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.parametrize("branches", [1, None])
def test_empty_input_returns_no_conversations(frame, branches):
    assert (
        to_tuples(reply_trees.format_branches(frame(MESSAGE_SCHEMA, []), branches))
        == []
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHAT_TEMPLATE], ids=["default", "chat_markup"]
)
def test_template_prevents_turn_injection_and_round_trips_text(frame, template):
    fragments = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        "[INST]",
        "<",
        "\\",
        "é\n",
        "$0",
    ]
    fragments += [template.turn_end[1:]]
    texts = [*EDGE_CASE_TEXTS, *map("".join, product(fragments, repeat=3))]
    turns = [
        (("assistant", "user", None, text)[pos % 4], text)
        for pos, text in enumerate(texts)
    ]
    turns_df = frame(
        "chat int, position int, role string, text string",
        [(1, n, *turn) for n, turn in enumerate(turns)],
    )
    formatted_col = F.col("formatted")
    columns = (
        formatted_col,
        template.read_turns(formatted_col),
        template.read_learned(formatted_col, F.col("loss_spans")),
    )
    formatted_text, parsed_turns, loss_texts = (
        template.format(turns_df, ["chat"]).select(*columns).first()
    )
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]
    assert {formatted_text.count(delimiter) for delimiter in fragments[:3]} == {
        len(turns)
    }
    assert not any(token in formatted_text for token in template.reserved)


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate("<a<", "<b>", "<c>")
