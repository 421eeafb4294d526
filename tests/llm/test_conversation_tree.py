"""The tree of shared turns against one built turn by turn, on chats made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlens.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, rows = defaultdict(list), []
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [totals(x) for x in children[node]]
        return (sum(x[0] for x in below) or 1), saved + sum(x[1] for x in below)

    for node, own in members.items():
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), *totals(node), digest))
    return rows


@pytest.mark.parametrize(("seed", "height"), [(1, 16), (2, 2), (3, 3)])
def test_tree_matches_one_built_turn_by_turn(spark, seed, height):
    rng, chats = random.Random(seed), {}
    for conv in range(60):
        start = list(chats[rng.randrange(conv)][: rng.randint(0, 12)]) if conv and rng.random() < 0.8 else []
        chats[conv * 7] = chats[conv] = start + [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "tell me  more", "a\nb c"])) for _ in range(rng.randint(0, 9))]
    rows = [(c, i, *turn, "x", 0) for c, turns in chats.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), listed, height=height).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == sorted(tree(chats), key=str)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, 2, "user", "b", "", 0), (1, None, None, None, "", 0), (1, 2, "user", "b", "", 0), (2, 5, "", "", None, None), (2, 6, "user", "b", "", 0), (None, 1, "user", "lost", "", 0)]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA)).select(COLUMNS).collect()
    expected = tree({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_spans_slices_and_bands(spark):
    long = [("user", f"turn {i % 50}") for i in range(700)]
    chats = {1: long, 2: long[:650], 3: long[:300] + [("user", "other")]}
    rows = [(c, i, *turn, "", 0) for c, turns in chats.items() for i, turn in enumerate(turns)]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), height=8).select("conv_id", "depth", "n_convs", "n_leaves", "saved_tokens").collect()
    nodes = {(r.conv_id, r.depth): r for r in found}
    assert len(found) == 702
    assert tuple(nodes[1, 0])[2:] == (3, 2, 2 * (300 * 2 + 350))
    assert tuple(nodes[1, 301])[2:] == (2, 1, 2 * 350)
    assert tuple(nodes[3, 301])[2:] == (1, 1, 0)
