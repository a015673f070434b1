"""The trie of conversation openings against one built prefix by prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm.prefix_trie import prefix_trie, trie_report

TURNS = "conv_id long, turn int, role string, text string, depth string"


def _plain(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, done = defaultdict(list), defaultdict(list), {}
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [done[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        done[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), *done[node],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


@pytest.mark.parametrize("block_rows", [1, 3, 1 << 16])
def test_trie_by_brute_force(spark, block_rows):
    # Made-up chats: copies, openings of one another, two long ones and odd texts.
    pick = random.Random(block_rows)
    said = [("user", "hi"), ("bot", "hi"), ("user", ""), ("", "é 漢"), ("user", "1:a"), ("user1", ":a")]
    convs = {c: pick.choices(said, k=pick.choice([0, 1, 2, 2, 3, 5])) for c in range(-5, 80)}
    convs |= {c: [said[0]] * 2 for c in range(100, 130)} | {200: said * 60, 201: said * 60 + said[:1]}
    rows = [(c, k, role or None, text or None, "x") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, None if k == 0 else k, role, text, x) for c, k, role, text, x in rows]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x")], TURNS)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = trie_report(prefix_trie(turns, ids, block_rows))
    assert sorted(tuple(r) for r in found.collect()) == _plain(convs)


def test_ends_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, 1, "user", "a", ""), (3, 1, "user", "a", ""), (4, 1, "user", "b", ""), (4, 2, "user", "b", "")], TURNS)
    trie = prefix_trie(turns)
    ends = {(r["conv_id"], r["depth"]): r["ends"] for part in trie for r in part.collect() if r["ends"]}
    assert ends == {(3, 1): [3, 5], (4, 2): [4]}
    assert trie_report(prefix_trie(turns.where("false"))).collect() == []
    alone = trie_report(prefix_trie(turns.where("false"), turns)).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 3, 0, 1, 0)]
