"""The trie of conversations against one built in memory, on made-up turns."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import prefix_trie


def trie_of(conversations):
    """Node rows of {conv_id: [text, ...]}, by all beginnings."""
    members, below = collections.defaultdict(list), collections.defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (len(members[node]) - 1) * (len(node[-1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    rng = random.Random(11)
    start = [f"system rule {i}" for i in range(12)]
    out = {i: [rng.choice("abcé") * rng.randint(0, 2) for _ in range(rng.randint(0, 5))] for i in range(150)}
    out |= {200 + i: start + [f"question {i % 30}", "answer"] for i in range(60)}
    out |= {300 + i: start[: i % 13] for i in range(40)}
    return out | {400 + i: start + ["the same"] for i in range(90)}


@pytest.mark.parametrize("container_paths", [10, 10_000])
def test_nodes_equal_a_trie_in_memory(spark, container_paths):
    conversations = made_up_conversations()
    rows = [(c, k if k else None, "user", t or None) for c, turns in conversations.items() for k, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    # Conversations without turns have no rows above.
    none = [(c,) for c, t in conversations.items() if not t]
    turns = turns.union(spark.createDataFrame(none, "conv_id long").withColumn("turns", F.array().cast("array<binary>")))
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, container_paths).collect()]
    order = lambda r: tuple(map(str, r))
    assert sorted(got, key=order) == sorted(trie_of(conversations), key=order)


def test_turns_with_nulls_and_an_empty_table(spark):
    rows = [(1, None, "user", "first"), (1, 1, None, None), (1, 1, "", ""), (2, 5, "user", "first"), (None, 1, "user", "lost")]
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r.turns for r in turns.collect()}
    assert len(found) == 2 and found[1][0] == found[2][0] and found[1][1] == found[1][2] != found[1][0]
    assert int.from_bytes(found[1][0][-4:], "big") == 5
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
