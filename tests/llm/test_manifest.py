"""Proofs of a dataset manifest against a plain tree; the rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meridian.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(nodes):
    """The root, and for every node its siblings level by level."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[n: n + 16] for n in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            proofs[leaf] += "".join(run[: place % 16] + run[place % 16 + 1:])
        at, nodes = [place // 16 for place in at], [digest(*run) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = {}
    for source, number, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        groups.setdefault(source, []).append((number, leaf))
    trees = {source: plain_proofs([leaf for _, leaf in leaves]) for source, leaves in groups.items()}
    root, above = plain_proofs([tree[0] for tree in trees.values()])
    return sorted((source, number, leaf, trees[source][0], root, digest(own + rest))
                  for (source, leaves), rest in zip(groups.items(), above) for (number, leaf), own in zip(leaves, trees[source][1]))


@pytest.mark.parametrize("sizes", [{"b": 1}, {"a": 17, "": 16, "é": 257, "z": 1}, {f"s{n}": 2 for n in range(40)}, {"one": 4097, "two": 4096}])
def test_equals_a_plain_tree(spark, sizes):
    draw = random.Random(1)
    rows = [(source, number, digest(source, str(number))) for source, count in sizes.items() for number in draw.sample(range(-9, 9000), count)]
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string")
    found = manifest.prove(frame, "source", "doc_id").withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).select(
        "source", "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), "folded").collect()
    assert sorted(tuple(r)[:6] for r in found) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_missing_repeated_and_clashing_values(spark):
    rows = [(None, 1, "a"), (None, None, "b"), ("s", 2, "c"), ("s", 2, "c"), ("s", None, "d")]
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumns({"root": F.lit(1), "proof": F.lit("x")})
    found = manifest.prove(frame, "source", "doc_id")
    key = lambda r: str(r)
    assert sorted((tuple(r) for r in found.select("source", "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()), key=key) == \
        sorted(_with_missing(rows), key=key)
    assert manifest.prove(frame.limit(0), "source", "doc_id").count() == 0


def _with_missing(rows):
    unnamed, named = [digest("b", "a")][0], digest("d", "c", "c")
    root = digest(unnamed, named)
    return [(None, None, "b", unnamed, root, digest("a" + named)), (None, 1, "a", unnamed, root, digest("b" + named)),
            ("s", None, "d", named, root, digest("cc" + unnamed)), ("s", 2, "c", named, root, digest("dc" + unnamed)),
            ("s", 2, "c", named, root, digest("dc" + unnamed))]


def test_row_digest_and_changed_row(spark):
    row = spark.createDataFrame([(1, None, "é"), (12, "a", "")], "n int, a string, b string")
    assert [r[0] for r in row.select(manifest.row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()] == [digest("1:1-2:é"), digest("2:121:a0:")]
    proof = F.array(F.lit("ab*"), F.lit("*c"))
    assert spark.range(1).select(manifest.folded(F.lit("x"), proof)).first()[0] == digest(digest("abx") + "c")
