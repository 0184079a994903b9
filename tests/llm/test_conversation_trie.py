"""Tries of small conversations, cut into spans of several lengths, against a plain computation."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedstar.llm import conversation_trie
from feedstar.llm.conversation_trie import conversation_trie as trie_of, hash_lists

SCHEMA = "conv_id long, turn int, role string, text string, node string, words string, index int"


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for prefix, through in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(through) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(through), len(prefix), parent, len(through), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("span", [2, 4, 1024])
def test_spans_of_any_length_give_the_same_trie(spark, span):
    rng = random.Random(8)
    # Made-up turns of few kinds, so that many conversations begin alike; one is much longer than the others.
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["a b", "", "a"]))
    long = [turn() for _ in range(37)]
    conversations = {c: [turn() for _ in range(rng.randint(1, 5))] for c in range(30)}
    conversations |= {40: long, 41: long[:36], 42: long[:16], 43: long[:16], 44: long[:20] + long[:9], -7: long}
    rows = [(c, i, *t, "x", "y", 0) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    found = trie_of(spark.createDataFrame(rows, SCHEMA), span)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "r", None), (1, 0, "r", None), (2, -5, "", "first"), (None, 1, "r", "lost"), (3, 0, "b", "t"), (3, 0, "a", "t")]
    turns = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    expected = {1: [("", "first"), ("r", ""), ("r", "")], 2: [("", "first")], 3: [("a", "t"), ("b", "t")]}
    assert sorted(map(tuple, trie_of(turns).collect()), key=repr) == plain_trie(expected)
    assert trie_of(turns.where("conv_id is null")).count() == 0


def test_long_lists_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LISTED_IDS", 7)
    ids = {b"a": range(-20, 500, 3), b"b": range(4), b"c": [10**18 + 1]}
    ends = spark.createDataFrame([(c, bytearray(n)) for n, cs in ids.items() for c in cs], "conv_id long, node binary")
    found = {bytes(r.node): r.ends_sha256 for r in hash_lists(ends).collect()}
    assert found == {n: hashlib.sha256(",".join(map(str, cs)).encode()).hexdigest() for n, cs in ids.items()}
