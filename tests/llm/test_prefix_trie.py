"""The prefix trie against plain dictionaries, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from loglens.llm.prefix_trie import gather_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(conversations: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        sums = (parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest)
        found[min(members[node]), len(node)] = sums
    return found


@pytest.mark.parametrize("tasks", [1, 23])
def test_trie_matches_dictionaries(spark, tasks):
    """With a third of the conversations equal, most beginning alike, deep ones, and some without turns."""
    rng = random.Random(tasks)
    say = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "how is the weather"), ("user", "x")]
    made = {}
    for conv_id in range(400):
        turns = [say[0], *(rng.choice(say) for _ in range(rng.randint(0, 6)))]
        made[conv_id] = tuple(turns if conv_id % 3 else say[:4])
    made[400] = made[401] = ()
    made[402] = tuple(say * 40)
    made[403] = (*made[402][:150], say[0])
    docs = spark.createDataFrame([(c, list(t)) for c, t in made.items()], TURNS)
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = prefix_trie(docs).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got == plain_trie(made)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 2, "user", "b"), (2, 5, "x", "y")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in got}
    assert turns == {1: [("user", "a"), ("", ""), ("user", "b"), ("user", "c")], 2: [("x", "y")]}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    only = prefix_trie(spark.createDataFrame([(3, [])], TURNS)).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 1, 0, 1, 0)]
