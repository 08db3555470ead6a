"""The trie against one that plain Python builds from all beginnings."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tripflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [node]
        for one in found:
            found += children[one]
        return found

    rows = []
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                len(children[node]),
                sum(not children[one] for one in below(node)),
                sum((len(members[one]) - 1) * len(one[-1][1].split()) for one in below(node) if one),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def invented(seed, count, most=6, letters="ab"):
    """Made-up conversations over few turns, so that many begin alike; some repeat whole."""
    draw = random.Random(seed)
    return {
        conv_id * 3 - 50: [(draw.choice(["", "user"]), draw.choice(letters) * 2 + " " + draw.choice(["", "x y"])) for _ in range(draw.randrange(most))]
        for conv_id in range(count)
    }


@pytest.mark.parametrize("block_turns", [1, 7, 40, 1 << 18])
def test_trie_equals_plain_one(spark, block_turns):
    conversations = invented(block_turns, 150)
    turns = [(i, at, role or None, text, "own") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows = spark.createDataFrame(turns, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(rows, ids, block_turns).collect()), key=str) == expected(conversations)


def test_odd_turns(spark):
    turns = [(1, None, "b", None, None), (1, 0, None, "", None), (2, 5, "b", "", None), (2, 5, "c", "one two", None), (None, 1, "b", "", None)]
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    conversations = {1: [("b", ""), ("", "")], 2: [("b", ""), ("c", "one two")]}
    assert sorted(map(tuple, found), key=str) == expected(conversations)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(row) for row in only] == expected({4: []})
