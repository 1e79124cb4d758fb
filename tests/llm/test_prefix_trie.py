"""The prefix trie against a plain walk over made-up conversations."""

import hashlib
import random

import pytest

from meridian.llm import prefix_trie


def plain_trie(conversations):
    """Every node's figures, from dictionaries."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
                 len(childless), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def found_trie(spark, conversations):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return {tuple(r)[1:] for r in nodes.join(prefix_trie.id_digests(ends), "id", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()}).select(
        "id", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()}


@pytest.mark.parametrize("longest", [7, 40])
def test_equals_a_plain_walk(spark, longest):
    draw = random.Random(longest)
    made = {}
    for conv in draw.sample(range(-5, 20_000), 60):
        start = draw.choice([[], *made.values()])[: draw.randrange(longest)]
        made[conv] = (start + [(draw.choice(["user", "assistant"]), draw.choice(["", "é", "hello", "a b"])) for _ in range(draw.randrange(longest))])[:longest]
    made[20_001] = made[20_000] = [("user", "x" * 100_000)] * 16  # full blocks, a long text and a copy
    assert found_trie(spark, made) == plain_trie(made)


def test_missing_values_and_order(spark):
    rows = [(1, None, "user", None), (1, 5, None, "b"), (2, 0, "user", ""), (2, 1, "", "b"), (None, 0, "user", "a"), (3, 1, "user", ""), (3, 1, "user", "")]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {(r.conv_id, r.depth, r.n_convs, r.n_children) for r in nodes.collect()} == {(1, 0, 3, 1), (1, 1, 3, 2), (1, 2, 2, 0), (3, 2, 1, 0)}
    assert ends.count() == 3


def test_empty_table(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == 0 and prefix_trie.id_digests(ends).count() == 0
