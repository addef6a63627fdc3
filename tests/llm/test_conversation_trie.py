"""The trie of conversations against a plain one. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallyhub.llm import conversation_trie as trie


def plain_trie(turns):
    """Rows of the trie of a dictionary from conversation to its (role, text) turns."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
            if depth:
                children[said[:depth - 1]].add(said[:depth])
        ends[said].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                    leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                   for n in members), key=str)


def as_table(spark, turns):
    rows = [(c, k, role, text, "x") for c, said in turns.items() for k, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


@pytest.mark.parametrize("lengths, height", [((0, 1, 2, 5), 8), ((0, 3, 9, 70), 4)])
def test_trie_matches_a_plain_one(spark, monkeypatch, lengths, height):
    monkeypatch.setattr(trie, "SEGMENT", 16)  # conversations of 70 turns are spread over tasks
    rng = random.Random(7)
    turns = {c: tuple(("user", rng.choice(["a", "a", "a", "a b", ""])) for _ in range(rng.choice(lengths)))
             for c in range(-3, 40)}
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    found = trie.conversation_trie(as_table(spark, turns), ids, height)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, None), (2, 0, "user", "first"), (2, 9, "", ""),
            (3, 1, "user", "first"), (3, 1, "user", "first"), (None, 1, "user", "lost"), (4, 0, "userf", "irst")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, empty = ("user", "first"), ("", "")
    expected = plain_trie({1: (first, empty), 2: (first, empty), 3: (first, first), 4: (("userf", "irst"),)})
    assert sorted(map(tuple, trie.conversation_trie(turns).collect()), key=str) == expected
    assert trie.conversation_trie(turns.limit(0)).count() == 0
