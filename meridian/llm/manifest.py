"""Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to the dataset.

Rows of a group, in order, are the leaves of a tree in which every FAN consecutive nodes have one parent; the groups' roots, in
order, are the leaves of a last tree. Digests are hex SHA-256 of the concatenated children.

The trees are evaluated by time-forward processing. Nodes are labelled so that children come before parents, and a priority
queue ordered by label delivers digests to parents. A reversed sweep then delivers to each node the rest of its proof. The
queue is external: a task holds the queue of one subtree of SPAN leaves, and what leaves the subtree goes through a shuffle
to the task of the labels above or below it. So no group, however large, meets in one task.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.graphs import saved
from meridian.operators.ordered import with_row_number
from meridian.session import new_workspace

FAN = 16
SPAN = FAN ** 3
SELF = "*"
_NODE = "_group string, _place long, _size long, leaf string"


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each `-` if NULL, else its length in UTF-8 bytes, `:` and its text."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def forward(digests: list[str], whole: bool) -> tuple[dict[tuple[int, int], list[str]], str]:
    """Children of every inner node of a subtree by label (level, number), and its root.

    A ``whole`` tree ends where one node remains; a part of a larger tree always has the same height.
    """
    runs: dict[tuple[int, int], list[str]] = {}
    queue = [(1, at // FAN, at, digest) for at, digest in enumerate(digests)]
    heapify(queue)
    root, height, width = digests[0], 0, len(digests) if whole else SPAN
    while width > 1:
        height, width = height + 1, -(-width // FAN)
    while queue and queue[0][0] <= height:
        label, run = queue[0][:2], []
        while queue and queue[0][:2] == label:
            run.append(heappop(queue)[3])
        runs[label] = run
        root = hashlib.sha256("".join(run).encode()).hexdigest()
        heappush(queue, (label[0] + 1, label[1] // FAN, label[1], root))
    return runs, root


def backward(runs: dict[tuple[int, int], list[str]], leaves: int, above: list[str]) -> list[list[str]]:
    """Proof of every leaf: for each level its run's digests with SELF in its own place, and then ``above``."""
    if not runs:
        return [above] * leaves
    proofs: list[list[str]] = [[]] * leaves
    top = max(runs)
    queue = [(-top[0], -top[1], above)]
    while queue:
        level, number, rest = heappop(queue)
        run = runs[-level, -number]
        for at in range(len(run)):
            proof = ["".join([*run[:at], SELF, *run[at + 1:]]), *rest]
            child = -number * FAN + at
            if level == -1:
                proofs[child] = proof
            else:
                heappush(queue, (level + 1, -child, proof))
    return proofs


def _in_order(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by("_place")


def _climb(nodes: pa.Table) -> pa.Table:
    """The root of one subtree, as a node of the tier above."""
    nodes = _in_order(nodes)
    size = nodes["_size"][0].as_py()
    _, root = forward(nodes["leaf"].to_pylist(), size <= SPAN)
    return pa.table({"_group": [nodes["_group"][0].as_py()], "_place": pa.array([nodes["_place"][0].as_py() // SPAN], pa.int64()),
                     "_size": pa.array([-(-size // SPAN)], pa.int64()), "leaf": [root]})


def _descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes of one subtree with their proofs, and what else is known of their group."""
    nodes = _in_order(nodes)
    runs, _ = forward(nodes["leaf"].to_pylist(), nodes["_size"][0].as_py() <= SPAN)
    proofs = backward(runs, len(nodes), above["proof"][0].as_py())
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes.append_column("proof", pa.array(proofs, pa.list_(pa.string()))).drop_columns(["_part"])


def _subtree(nodes: DataFrame, span: int = SPAN):
    return nodes.withColumn("_part", F.floor(F.col("_place") / span)).groupBy("_group", "_part")


def _tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes, then the roots of their subtrees, and so on up to one node per group."""
    tiers, most = [nodes], nodes.agg(F.coalesce(F.max("_size"), F.lit(0))).first()[0]
    while most > 1 or len(tiers) == 1:
        slim = tiers[-1].select("_group", "_place", "_size", "leaf")
        tiers.append(saved(_subtree(slim).applyInArrow(_climb, _NODE), f"{folder}/{len(tiers)}"))
        most = -(-most // SPAN)
    return tiers


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Send proofs down from the groups (``above``: _group, subroot, root, proof) to the first tier."""
    known = above.withColumn("_place", F.lit(0).cast("long"))
    for nodes in reversed(tiers[:-1]):
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), "subroot string", "root string", "proof array<string>"])
        known = _subtree(nodes).cogroup(_subtree(known.select("_group", "_place", "subroot", "root", "proof"), 1)).applyInArrow(_descend, schema)
    return known


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    sizes = rows.groupBy("_group").agg(F.count("*").alias("_size"))
    placed = with_row_number(rows, order, ["_group"], "_place")
    return placed.withColumn("_place", F.col("_place") - 1).join(sizes, "_group")


def prove(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add subroot, root and proof to rows that have a ``leaf`` digest.

    Leaves ascend by ``order`` (NULL first, ties by digest) within each ``group``; groups ascend in byte order, NULL first.
    Repeated rows are leaves of their own. All columns of ``rows`` stay, but those named subroot, root or proof are replaced.
    An empty frame gives an empty result. ``proof`` has a text for each level: the siblings' digests from left to right, with
    SELF where the node itself belongs; ``folded`` recomputes the root from it.
    """
    folder = new_workspace(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = saved(_numbered(rows.withColumn("_group", name), [F.col(f"`{order}`").asc_nulls_first(), F.col("leaf").asc()]), f"{folder}/leaves")
    trees = _tiers(leaves, f"{folder}/tier")
    subroots = trees[-1].select(F.lit("").alias("_group"), F.col("_group").alias("name"), "leaf")
    last = _tiers(saved(_numbered(subroots, [F.col("name").asc()]), f"{folder}/subroots"), f"{folder}/top")
    root = last[-1].select("_group", F.lit("").alias("subroot"), F.col("leaf").alias("root"), F.array().cast("array<string>").alias("proof"))
    groups = saved(_proofs(last, root).select(F.col("name").alias("_group"), F.col("leaf").alias("subroot"), "root", "proof"), f"{folder}/groups")
    return _proofs(trees, groups).drop("_group", "_place", "_size")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(SELF), digest), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit("")), 256)
