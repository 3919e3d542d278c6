from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from devicelens.llm import conversation_trie as trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct beginning with its totals, by walking all of them."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def made_up_conversations(seed: int = 3) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: bushy beginnings, copies, one long chain with branches, and conversations without turns."""
    rng = random.Random(seed)
    found = {i: [(rng.choice("ua"), "x" * rng.randint(0, 2)) for _ in range(rng.randint(0, 6))] for i in range(-3, 120)}
    long = [("u", str(i)) for i in range(60)]
    found |= {200 + i: long[: rng.randint(1, 60)] + [("a", "é")] * (i % 2) for i in range(40)}
    return found | {300 + i: long for i in range(20)}


@pytest.mark.parametrize("sizes", [None, (8, 5, 2)])
def test_trie_matches_plain_walk(spark, monkeypatch, sizes):
    if sizes:
        for name, size in zip(("PIECE_TURNS", "PIECE_NODES", "TURNS_AT_ONCE"), sizes, strict=True):
            monkeypatch.setattr(trie, name, size)
    conversations = made_up_conversations()
    rows = [(c, None if i == 0 else i, r, None if t == "" else t, 7, "?") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", 7, "?")], "conv_id long, turn int, role string, text string, depth int, chain string").repartition(5)
    convs = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    found = trie.conversation_trie(turns, convs)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_trie(conversations)


def test_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.conversation_trie(turns).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_centroid_totals_match_a_walk(shape):
    rng = np.random.default_rng(5)
    n = 700
    parent = np.array([-1, *({"chain": i - 1, "star": 0, "random": int(rng.integers(-1, i))}[shape] for i in range(1, n))])
    values = rng.integers(-5, 1 << 60, (n, 2)) >> 8
    weight, expected = rng.integers(1, 9, n), values.copy()
    for i in range(n - 1, 0, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            expected[parent[i]] += expected[i]
    assert (trie.subtree_totals(parent, weight, values) == expected).all()
