"""The prefix trie equals one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from graphloom.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, node int"


def _plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n]
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
            sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


def _made_up_conversations(n, seed):
    # made-up turns that often repeat, so that conversations share prefixes
    rng = random.Random(seed)
    return {
        c - 5: tuple((rng.choice(["user", ""]), rng.choice(["", "a", "bb", "a\n"])) for _ in range(rng.choice([1, 2, 3, 9, 20])))
        for c in range(n)}


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_equals_a_plain_one(spark, band):
    conversations = _made_up_conversations(60, band)
    rows = [(c, i if i else None, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    conversations[99] = ()  # no turns
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    others = spark.createDataFrame([(99,), (None,)], "conv_id long")
    got = trie.prefix_trie(turns, others, band=band)
    assert got.count() == len(_plain(conversations))
    assert {tuple(r) for r in got.collect()} == _plain(conversations)


def test_one_long_conversation_and_many_copies(spark):
    long = tuple(("user", str(i % 3)) for i in range(700))
    conversations = {1: long, 2: long[:650], **{i: (("user", "hi"),) for i in range(3, 200)}}
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 702
    root = next(r for r in got if r["depth"] == 0)
    assert (root["n_convs"], root["n_children"], root["n_leaves"]) == (199, 2, 2)
    assert root["saved_tokens"] == 650 + 196 * 2
    top = next(r for r in got if r["depth"] == 1 and r["conv_id"] == 3)
    assert top["ends_sha256"] == hashlib.sha256(",".join(map(str, range(3, 200))).encode()).hexdigest()


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "a", "x", 1)] * 2 + [(None, 0, "user", "a", "x", 1)]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in got) == [(0, 1), (1, 1), (2, 1)]


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
