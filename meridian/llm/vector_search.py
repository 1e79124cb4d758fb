"""Exact top-k search by inner product: a ball tree for each shard of vectors, searched by branch and bound.

A node bounds the inner product of a query with all vectors in its ball. Nodes are opened in order of that bound, and a
query leaves a node out once the bound is below its current kth score. The kth scores found in the first shard are
handed to all others, so they start with a close limit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meridian.sources import read_table

SHARD_ROWS = 20_000
QUERY_BLOCK = 2_000
LEAF_ROWS = 256


class BallTree:
    """Balls around halves of the vectors, halves of these, and so on down to leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii, self.children, self.rows = [], [], [], []
        if len(ids):
            self._grow(np.arange(len(ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _grow(self, rows: np.ndarray) -> int:
        node, own = len(self.rows), self.vectors[rows]
        centre = own.mean(0)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((own - centre) ** 2).sum(1).max())))
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > LEAF_ROWS and self.radii[node] > 0:
            far = own[((own - centre) ** 2).sum(1).argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            order = np.argsort(own @ (far - other), kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._grow(np.sort(rows[order[:half]])), self._grow(np.sort(rows[order[half:]])))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's k best vectors but its own, by score and then smaller id.

        Vectors below a query's floor may be missing; places that stay free have id -1 and score -inf.
        """
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), -1, np.int64)
        if not len(self.ids):
            return best, best_ids
        lengths = np.sqrt((queries ** 2).sum(1))
        # a little room for rounding, so that no ball is left out wrongly
        bounds = queries @ self.centres.T + lengths[:, None] * self.radii
        bounds += 1e-9 * (1 + lengths[:, None] * (np.sqrt((self.centres ** 2).sum(1)) + self.radii))
        heap = [(-bounds[:, 0].max(), 0)]
        while heap:
            _, node = heapq.heappop(heap)
            open_ = np.flatnonzero(bounds[:, node] >= np.maximum(best[:, -1], floors))
            if not len(open_):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[open_, child].max(), child))
                continue
            rows = self.rows[node]
            for start in range(0, len(rows), LEAF_ROWS):
                some = rows[start: start + LEAF_ROWS]
                scores = queries[open_] @ self.vectors[some].T
                scores[query_ids[open_, None] == self.ids[some]] = -np.inf
                better = scores.max(1) >= np.maximum(best[open_, -1], floors[open_])
                at = open_[better]
                scores = np.concatenate([best[at], scores[better]], 1)
                ids = np.concatenate([best_ids[at], np.broadcast_to(self.ids[some], (len(at), len(some)))], 1)
                order = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[at], best_ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        best_ids[best == -np.inf] = -1
        return best, best_ids


_PACKED = "shard int, block long, ids binary, vectors binary, floors binary"


def _packed(ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, shard: int, block: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([block], pa.int64()),
         *(pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, floors))],
        ["shard", "block", "ids", "vectors", "floors"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(vectors: DataFrame, queries: DataFrame, shards: range, total: int, k: int) -> DataFrame:
    """query_id, vec_id and score: the k best of each query (query_id, vector, floor) in each of the shards."""
    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
                shard = batch.column("shard").to_numpy()
                for n in np.unique(shard).tolist():
                    yield _packed(ids[shard == n], rows[shard == n], np.zeros(0), n, -1)

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                some = batch.slice(start, QUERY_BLOCK)
                ids = some.column("query_id").to_numpy()
                yield _packed(ids, _matrix(some.column("vector")), some.column("floor").to_numpy(), 0, int(ids[0]) & (1 << 62) - 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, rows, tree = None, [], [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, ids, rows, tree = row["shard"], [], [], None
                own = np.frombuffer(row["ids"], np.int64)
                if row["block"] < 0:
                    ids.append(own)
                    rows.append(np.frombuffer(row["vectors"]).reshape(len(own), -1))
                    continue
                if not ids:
                    continue
                tree = tree or BallTree(np.concatenate(ids), np.concatenate(rows))
                scores, found = tree.search(own, np.frombuffer(row["vectors"]).reshape(len(own), -1),
                                            np.frombuffer(row["floors"]), k)
                query, place = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query]), pa.array(found[query, place]), pa.array(scores[query, place].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(total)).cast("int")
    data = (vectors.withColumn("shard", shard).filter(F.col("shard").between(shards.start, shards.stop - 1))
            .mapInArrow(pack_vectors, _PACKED))
    # every block of queries goes to every shard
    asked = (queries.mapInArrow(pack_queries, _PACKED)
             .withColumn("shard", F.explode(F.sequence(F.lit(shards.start), F.lit(shards.stop - 1)))))
    return (data.unionByName(asked).repartition(len(shards), "shard").sortWithinPartitions("shard", "block")
            .mapInArrow(search, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest integer inner products, ties to the smaller id.

    ``vectors`` has vec_id (distinct) and vector, an array of whole numbers as doubles. Rows with a null vector, a null component
    or a component that isn't finite take no part, nor do vectors of another length than the most common one (of equally common
    ones the smallest). Scores must stay below 2^53.
    """
    good = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = vectors.filter(good).select(F.col("vec_id").cast("long"), "vector")
    length, count = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.col("count").desc(), "n").first() or (0, 0)
    vectors = vectors.filter(F.size("vector") == length)
    queries = vectors.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    total = 1 + count // SHARD_ROWS
    start = queries.withColumn("floor", F.lit(float("-inf")))
    found = _search(vectors, start, range(1), total, k)
    if total > 1:
        found = found.persist(StorageLevel.MEMORY_AND_DISK)
        floors = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
        known = queries.join(floors, "query_id", "left").select(
            "query_id", "vector", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor"))
        found = found.unionByName(_search(vectors, known, range(1, total), total, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    def step(x: Column) -> Column:
        x = x.cast("double") * 256
        return F.when(F.abs(x) < float("inf"), F.floor(x).cast("double")).when(x.isNotNull(), float("nan"))

    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", step).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0, k=5)
