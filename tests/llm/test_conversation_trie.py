"""The prefix tree of conversations against brute force, on turns made up here."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidepool.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def want_nodes(conversations):
    """One row per node, straight from the definition: {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    total = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [total[child] for child in children[node]]
        total[node] = (sum(t[0] for t in below) or 1, sum(t[1] for t in below) + (len(members[node]) - 1) * words)
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               *total[node], hashlib.sha256(ends.encode()).hexdigest())


def made_up_conversations(seed, n, turns=("ask", "tell me more", "answer  one", "", "bye")):
    rng = random.Random(seed)
    found = {i: [(rng.choice("ua"), rng.choice(turns)) for _ in range(rng.choice([1, 2, 3, 5]))] for i in range(n)}
    return found | {n + i: found[3] for i in range(60)} | {9_000: found[3] + [("u", "again")] * 90, 9_001: found[3][:1]}


def rows_of(conversations, rng=random.Random(5)):
    rows = [(i, None if at == 0 and i % 3 else at, role or None, text or None, "x", 1)
            for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def nodes(df):
    return sorted(df.select(COLUMNS).collect(), key=str)


@pytest.mark.parametrize("merged,block", [(256, 1 << 16), (2, 40)])
def test_nodes_equal_brute_force(spark, monkeypatch, merged, block):
    monkeypatch.setattr(trie, "RANGES_MERGED", merged)
    monkeypatch.setattr(trie, "ID_BUCKET", 7)
    turnless = {5_000: [], 5_001: []}
    conversations = made_up_conversations(1, 300)
    turns = spark.createDataFrame(rows_of(conversations) + [(None, 1, "u", "of no conversation", "x", 1)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*turnless, *conversations, *conversations]], "conv_id long")
    if block < 1000:  # small blocks, in the Python workers
        monkeypatch.setattr(trie, "_range_nodes", in_blocks_of(block))
    assert nodes(trie.conversation_trie(turns, ids)) == sorted(want_nodes(conversations | turnless), key=str)


def in_blocks_of(turns):
    build = trie._range_nodes

    def nodes_in_small_blocks(batches):
        trie.BLOCK_TURNS = turns
        return build(batches)
    return nodes_in_small_blocks


def test_no_conversations_and_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).count() == 0
    only = spark.createDataFrame([(7,), (4,)], "conv_id long")
    assert nodes(trie.conversation_trie(none, only)) == list(want_nodes({4: [], 7: []}))


def test_repeated_rows_are_further_turns(spark):
    rows = [(1, 0, "u", "hello there", "x", 1)] * 2 + [(2, 0, "u", "hello there", "x", 1)]
    got = nodes(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == sorted(want_nodes({1: [("u", "hello there")] * 2, 2: [("u", "hello there")]}), key=str)


def test_tree_is_balanced(monkeypatch):
    """A thousand different first turns are found within ten comparisons."""
    made = []

    class Watched(trie.TurnTree):
        def __init__(self):
            super().__init__()
            made.append(self)

    monkeypatch.setattr(trie, "TurnTree", Watched)
    trie.block_tree([(i.to_bytes(20, "big"), i, 1) for i in range(1, 1001)])

    def height(node):
        return 0 if node == trie.NO_NODE else 1 + max(height(made[0]._less[node]), height(made[0]._more[node]))
    assert height(made[0]._down[0]) == 10
