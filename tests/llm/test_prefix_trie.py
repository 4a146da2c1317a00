"""The tree of conversation beginnings against one built turn by turn; the turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from dealflow.llm.prefix_trie import conversation_trie


def turn_by_turn(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for k, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(k)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(inside) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(k) for k in sorted(inside) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(inside), len(node), parent, len(inside), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_a_tree_built_turn_by_turn(spark):
    rng = random.Random(4)
    conversations = {}
    for k in range(300):
        other = conversations.get(rng.randrange(k), []) if k else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "né", "a longer turn"])) for _ in range(rng.randrange(7))]
        conversations[k * 37] = other[: rng.randrange(12)] + own
        if k % 3 == 0:
            conversations[k] = conversations.get(k, []) or own
    rows = [(k, turn if turn else None, role or None, text or None, "clash") for k, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "clash"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    listed = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, listed).collect()), key=str) == turn_by_turn(conversations)
    with_turns = {k: x for k, x in conversations.items() if x}
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == turn_by_turn(with_turns)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
