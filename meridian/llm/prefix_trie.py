"""Trie of conversation prefixes: what shared beginnings would save if each were read once.

A node is a distinct sequence of first turns (role and text); the root is the empty sequence. Turns become ids in positional
columns, and one ROLLUP over those columns aggregates every prefix at once. Longer conversations go on in further blocks of
columns, keyed by the node that the block before ended in, so all blocks go through the same ROLLUP.

Subtree figures need no walk over the tree. Each node belongs to its member with the smallest id, so a conversation owns an
unbroken end of its own path. Sums of what the members hold and of what they own, both taken by the ROLLUP, then give the
totals of every subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.graphs import saved
from meridian.operators.ordered import with_row_number
from meridian.session import new_workspace

WIDTH = 8
IDS_PER_PIECE = 4096
_COLUMNS = [f"t{n}" for n in range(1, WIDTH + 1)]


def _node(prior: Column, path: Column) -> Column:
    """Id of the node that the turns of ``path`` lead to from the node ``prior``."""
    return F.when(F.size(path) == 0, prior).otherwise(F.sha2(F.concat_ws(" ", prior, path), 256))


def _path(size: Column | int = WIDTH) -> Column:
    return F.slice(F.array_compact(F.array(*(F.col(c)["id"] for c in _COLUMNS))), F.lit(1), F.lit(size) if isinstance(size, int) else size)


def _turn_ids(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 0), UTF-8 bytes and id; a conversation may hold any share of the rows."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), F.struct(
            F.octet_length(text).cast("long").alias("bytes"), F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("id")).alias("step"))
    numbered = with_row_number(rows, [F.col("turn").asc_nulls_first(), F.col("step").asc()], ["conv_id"], "place")
    return numbered.select("conv_id", (F.col("place") - 1).alias("place"), "step")


def _prefix_ids(blocks: DataFrame, folder: str) -> DataFrame:
    """Node and number of bytes at the end of every full block. Each round doubles the number of blocks that an id covers."""
    ids = saved(blocks.filter(f"{_COLUMNS[-1]} is not null").select("conv_id", "block", _node(F.lit("root"), _path()).alias("node"), "bytes"),
                f"{folder}/ids-0")
    last, reach = ids.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0], 1
    while reach <= last:
        earlier = ids.select("conv_id", (F.col("block") + reach).alias("block"), F.col("node").alias("start"), F.col("bytes").alias("more"))
        ids = saved(ids.join(earlier, ["conv_id", "block"], "left").select(
            "conv_id", "block", F.when(F.col("start").isNull(), F.col("node")).otherwise(F.sha2(F.concat_ws(" ", "start", "node"), 256)).alias("node"),
            (F.col("bytes") + F.coalesce("more", F.lit(0))).alias("bytes")), f"{folder}/ids-{reach}")
        reach *= 2
    return ids


def _blocks(turns: DataFrame, conversations: DataFrame | None, folder: str) -> DataFrame:
    """One row per conversation and block: positional columns, the nodes at both ends, and bytes before it and in all.

    The last block of a conversation is never full, so each conversation ends in exactly one row with a free column.
    """
    steps = saved(_turn_ids(turns), f"{folder}/turns")
    filled = steps.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        *(F.max(F.when(F.col("place") % WIDTH == n, F.col("step"))).alias(c) for n, c in enumerate(_COLUMNS)), F.sum("step.bytes").alias("bytes"))
    ids = _prefix_ids(filled, folder)
    sizes = steps.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum("step.bytes").alias("total"))
    if conversations is not None:
        more = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).alias("n"), F.lit(0).alias("total"))
        sizes = sizes.unionByName(more).groupBy("conv_id").agg(F.max("n").alias("n"), F.max("total").alias("total"))
    ends = sizes.filter(F.col("n") % WIDTH == 0).select("conv_id", F.floor(F.col("n") / WIDTH).alias("block"))
    before = ids.select("conv_id", (F.col("block") + 1).alias("block"), F.col("node").alias("prior"), F.col("bytes").alias("before"))
    through = ids.select("conv_id", "block", F.col("node").alias("through"))
    rows = (filled.drop("bytes").unionByName(ends, allowMissingColumns=True).join(before, ["conv_id", "block"], "left")
            .join(through, ["conv_id", "block"], "left").join(sizes.select("conv_id", "total"), "conv_id"))
    return saved(rows.withColumns({"prior": F.coalesce("prior", F.lit("root")), "before": F.coalesce("before", F.lit(0))}), f"{folder}/blocks")


def _prefixes(rows: DataFrame, sums: str) -> DataFrame:
    """Every node with its id, parent, depth, bytes above it, and aggregates of its members."""
    columns = ", ".join(_COLUMNS)
    found = rows.sparkSession.sql(f"""
        SELECT block, prior, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, max(through) AS through, max(before) AS before, {sums}
        FROM {{rows}} GROUP BY block, prior, ROLLUP ({columns})""", rows=rows)
    level = F.col("level")
    above = F.aggregate(F.slice(F.array(*(F.coalesce(F.col(c)["bytes"], F.lit(0)) for c in _COLUMNS)), F.lit(1), F.greatest(level - 1, F.lit(0))),
                        F.col("before"), lambda a, b: a + b)
    # a prefix of as many turns as it has grouped columns; each later block starts from a node of the block before
    return (found.filter((F.size(_path()) == level) & ((level > 0) | (F.col("block") == 0)))
            .withColumns({"id": F.when(level == WIDTH, F.col("through")).otherwise(_node(F.col("prior"), _path())),
                          "parent": F.when(level > 0, _node(F.col("prior"), _path(F.greatest(level - 1, F.lit(0))))),
                          "depth": F.col("block") * WIDTH + level, "above": above})
            .drop("block", "prior", "level", "through", "before", *_COLUMNS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends (id, conv_id).

    ``turns`` has conv_id, turn (its order, NULL first; ties by length and hash of the turn), role and text; NULL role or text
    is empty, rows without conv_id are left out, repeated rows are turns of their own, other columns are ignored.
    ``conversations`` may add conv_ids that have no turns; they end at the root. Without any conversation there are no nodes.

    Nodes: id, conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree) and saved_tokens: over the subtree, the bytes of each node's last text times its members but one.
    """
    folder = new_workspace(turns.sparkSession, "prefix-trie")
    rows = _blocks(turns, conversations, folder)
    nodes = saved(_prefixes(rows, "min(conv_id) AS conv_id"), f"{folder}/nodes")
    children = saved(nodes.filter("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")), f"{folder}/children")
    leaves = nodes.join(children.select(F.col("parent").alias("id")), "id", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # from where on each conversation owns its path, and whether the path ends in a childless node of its own
    owned = (nodes.groupBy("conv_id").agg(F.min("above").alias("own_from")).join(leaves, "conv_id", "left"))
    weighed = rows.join(owned, "conv_id", "left").withColumns({
        "owned": F.coalesce(F.col("total") - F.col("own_from"), F.lit(0)), "leaf": F.coalesce("leaf", F.lit(0))})
    totals = _prefixes(weighed, "count(*) AS n_convs, min(struct(conv_id, total, owned)) AS first, sum(total) AS total, "
                                "sum(owned) AS owned, sum(leaf) AS n_leaves")
    read = F.col("total") - F.col("n_convs") * F.col("above")
    distinct = F.col("owned") - F.col("first.owned") + F.col("first.total") - F.col("above")
    figures = totals.join(children.withColumnRenamed("parent", "id"), "id", "left").select(
        "id", "parent", F.col("first.conv_id").alias("conv_id"), "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", (read - distinct).alias("saved_tokens"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = rows.filter(f"{_COLUMNS[-1]} is null").select(_node(F.col("prior"), _path()).alias("id"), "conv_id")
    return figures.join(parents, "parent", "left").drop("parent"), ends


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids per id.

    Ids are joined in pieces of a bounded range first; a task then feeds an id's pieces to the hash one by one, so neither a
    row nor a task ever holds all conversations that end in one place.
    """
    numbers = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = (ends.groupBy("id", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(F.array_join(numbers, ",").alias("ids"))
              .repartition("id").sortWithinPartitions("id", "piece").select("id", "ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                if name == now:
                    state.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done.append((now, state.hexdigest()))
                now, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["id", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (now, state.hexdigest())], ["id", "ends_sha256"])

    return pieces.mapInArrow(digest, "id string, ends_sha256 string")
