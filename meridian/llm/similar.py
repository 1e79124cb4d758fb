"""Documents that share most of their word shingles: an exact Jaccard join as a blocked sparse matrix product.

The matrix has a row for each distinct shingle set and a column for each shingle. Rows of a similar pair must meet in a
short prefix of their columns when all rows order columns alike; the bound follows from the set's size. Columns of a single
document come first in that order and frequent ones last, so documents that only share a phrase hardly ever meet. Blocks of
columns are multiplied apart from each other.

Copies and near copies would give all pairs within a group. So the rows that meet in a column are only written with the first
of them, and all rows with the same first row make a cell. Rows are compared within the task that holds their cell, which
gives no more links than it takes to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import SetFilter, components, saved, small_batches, tidy
from meridian.llm.words import LOWER, Words, mix, shingle_sets, text_slices
from meridian.session import new_workspace
from meridian.sources import read_table

WORDS = 5
PERCENT = 80
BLOCK_CHARS = 8_000_000
FREQUENT = 50
LEVEL_BITS = 1 << 27
# sizes of one class differ by less than this factor, which is a little over 1 / 0.8
SIZE_CLASS = 1.26
# number of a row's columns, and how many of them other documents have, too
COUNTS = np.dtype([("size", np.uint32), ("repeated", np.uint32)])
# A larger cell is dealt to several tasks; smaller ones share a task up to about this size.
CELL_SHINGLES = 1 << 19
SHARED_TASK_SHINGLES = 1 << 16


def row_keys(words: Words, docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set size, hash of the whole set) of each document; equal sets have equal keys."""
    sizes = np.bincount(docs, minlength=len(words.counts))
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _rows(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and row (null without shingles) of every document."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row_keys(words, *shingle_sets(words, WORDS)) for _, _, words in text_slices(batch.column("text"), LOWER)]
            sizes = np.concatenate([np.zeros(0, np.int64), *(s for s, _ in found)])
            rows = np.concatenate([np.zeros(0, np.int64), *(r for _, r in found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(rows, pa.int64(), mask=sizes == 0)], ["doc_id", "n_shingles", "row"])
    return documents.mapInArrow(tidy(keys), "doc_id long, n_shingles long, row long")


def _by_block(blocks: np.ndarray, count: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One record per block of columns with its packed values."""
    order = np.argsort(blocks, kind="stable")
    cuts = np.searchsorted(blocks[order], np.arange(count + 1))
    some = np.flatnonzero(np.diff(cuts))
    packed = [[c[order[cuts[b]: cuts[b + 1]]].tobytes() for b in some] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)],
                                      ["block", "columns", "rows", "counts"][: 1 + len(columns)])


class ColumnLevels:
    """How common each column is: 0 for a column of one document, 1 for repeated ones, 2 for those in more than FREQUENT.

    Kept as two bit sets of at most LEVEL_BITS bits each, whatever the corpus, of which every block of columns fills its own part.
    Columns that share a bit get the higher level. Levels only set the order of columns, which may be any order that all
    documents share, so a full bit set costs time but no link.
    """

    def __init__(self, documents: DataFrame, blocks: int, chars: int):
        self.blocks, self.part = blocks, -(-min(LEVEL_BITS, 2 * chars + 64) // blocks // 8) * 8
        part = self.part

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [shingle_sets(words, WORDS)[1] for _, _, words in text_slices(batch.column("text"), LOWER)]
                hashes = np.concatenate([np.zeros(0, np.uint64), *found])
                yield _by_block((hashes % np.uint64(blocks)).astype(np.int64), blocks, (hashes >> np.uint64(32)).astype(np.uint32))

        def mark(table: pa.Table) -> pa.Table:
            found = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["columns"]]))
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            sizes, packed = np.diff(np.append(starts, len(found))), []
            for least in (2, FREQUENT + 1):
                bits = np.zeros(part, bool)
                bits[_slot(found[starts[sizes >= least]], part)] = True
                packed.append(np.packbits(bits).tobytes())
            return pa.table({"block": table["block"][:1], "repeated": pa.array(packed[:1], pa.binary()), "frequent": pa.array(packed[1:], pa.binary())})

        self.bits = np.zeros((2, blocks * part // 8), np.uint8)
        for row in (documents.mapInArrow(tidy(split), "block long, columns binary").groupBy("block")
                    .applyInArrow(mark, "block long, repeated binary, frequent binary").toLocalIterator()):
            at = slice(row.block * part // 8, (row.block + 1) * part // 8)
            self.bits[0, at], self.bits[1, at] = np.frombuffer(row.repeated, np.uint8), np.frombuffer(row.frequent, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(self.blocks)).astype(np.int64) * self.part + _slot((hashes >> np.uint64(32)).astype(np.uint32), self.part)
        return (self.bits[:, at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).sum(0)


def _slot(columns: np.ndarray, slots: int) -> np.ndarray:
    return (columns.astype(np.uint64) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)


def _cells(documents: DataFrame, blocks: int, levels: ColumnLevels) -> DataFrame:
    """first and row, once for each row that meets others in a column of their prefixes, where ``first`` is one of them. That is the row
    that shares most of its columns with others; in a group of near copies, this is the common original.

    A similar set has at least 0.8 of the other's size, so the two are in the same size class or in neighbouring ones. Each list
    of a column holds the rows of one class and of the next, and rows of other sizes never meet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, rows, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, COUNTS)]
            for _, _, words in text_slices(batch.column("text"), LOWER):
                docs, hashes = shingle_sets(words, WORDS)
                sizes, keys = row_keys(words, docs, hashes)
                # place in the common order: by level, then by hash
                level = shared.value(hashes)
                order = np.lexsort((level, docs))
                place = np.empty(len(hashes), np.int64)
                place[order] = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[docs]
                prefix = sizes - (PERCENT * sizes + 99) // 100 + 1
                chosen = (place < prefix[docs]) & (level > 0)
                columns.append(hashes[chosen])
                rows.append(keys[docs[chosen]])
                own = np.zeros(len(sizes), COUNTS)
                own["size"], own["repeated"] = sizes, np.bincount(docs[level > 0], minlength=len(sizes))
                counts.append(own[docs[chosen]])
            columns, rows, counts = map(np.concatenate, (columns, rows, counts))
            yield _by_block((columns % np.uint64(blocks)).astype(np.int64), blocks, (columns >> np.uint64(32)).astype(np.uint32), rows, counts)

    def meet(table: pa.Table) -> pa.Table:
        columns = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["columns"]])
        rows = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["rows"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), COUNTS) for x in table["counts"]])
        own = 1 + (np.log(counts["size"]) / np.log(SIZE_CLASS)).astype(np.int64)
        # each row in the list of its own class, and in that of the class below
        lists = np.concatenate([columns.astype(np.int64) << 9 | own, columns.astype(np.int64) << 9 | own - 1])
        order = np.lexsort((np.tile(rows, 2), np.tile(1 - counts["repeated"] / counts["size"], 2), lists))
        lists, first, order = lists[order], order < len(rows), order % max(len(rows), 1)
        rows, counts = rows[order], counts[order]
        new = np.append(True, (lists[1:] != lists[:-1]) | (rows[1:] != rows[:-1]))
        lists, rows, counts, first = lists[new], rows[new], counts[new], first[new]
        starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        sizes = np.diff(np.append(starts, len(lists)))
        # a list without a row of its own class repeats a part of the next one
        kept = (sizes > 1) & np.logical_or.reduceat(first, starts)
        some = np.repeat(kept, sizes)
        first, rows = _distinct(np.repeat(rows[starts], sizes)[some], rows[some])
        return pa.Table.from_batches([_by_block((rows.view(np.uint64) % np.uint64(blocks)).astype(np.int64), blocks, first, rows)])

    def gather(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("first", "row"), _distinct(*(
            np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table[name]]) for name in ("columns", "rows"))))))

    # a row meets the same first row in many blocks; dealt by row, it is written with it once
    return (documents.mapInArrow(tidy(split), "block long, columns binary, rows binary, counts binary").groupBy("block")
            .applyInArrow(meet, "block long, columns binary, rows binary").groupBy("block").applyInArrow(gather, "first long, row long"))


def _distinct(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((other, one))
    one, other = one[order], other[order]
    new = np.ones(len(one), bool)
    new[1:] = (one[1:] != one[:-1]) | (other[1:] != other[:-1])
    return one[new], other[new]


def _sets(documents: DataFrame) -> DataFrame:
    """row and its packed shingle hashes, once for each distinct set."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_slices(batch.column("text"), LOWER):
                docs, hashes = shingle_sets(words, WORDS)
                sizes, rows = row_keys(words, docs, hashes)
                ends = np.cumsum(sizes)
                packed = [hashes[end - size: end].tobytes() for size, end in zip(sizes.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(packed, pa.binary())], ["row", "shingles"])
    return documents.select("text").mapInArrow(tidy(pack), "row long, shingles binary").dropDuplicates(["row"])


def connect(rows: np.ndarray, groups: np.ndarray, wanted: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect each wanted row with all rows similar to it, directly or through others; rows of one group are connected already.

    ``hashes`` holds the shingles of all rows one after the other. Every link joins two groups, so there are fewer links than rows.
    """
    _, columns, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[columns] > 1
    repeated = np.bincount(np.repeat(np.arange(len(rows)), sizes)[shared], minlength=len(rows))
    # a row needs this share of its columns in another one
    able = 100 * repeated >= PERCENT * sizes
    columns = columns[shared]
    starts = np.cumsum(repeated) - repeated
    groups = np.unique(groups, return_inverse=True)[1]
    marked, links = np.zeros(len(times), bool), []
    todo = np.flatnonzero(able & wanted)
    for at in todo[np.argsort(-repeated[todo] / sizes[todo], kind="stable")].tolist():
        other = np.flatnonzero(able & (groups != groups[at]) & (100 * np.minimum(sizes, sizes[at]) >= PERCENT * np.maximum(sizes, sizes[at])))
        if not len(other):
            continue
        own = columns[starts[at]: starts[at] + repeated[at]]
        length = repeated[other]
        begin = np.cumsum(length) - length
        marked[own] = True
        both = np.add.reduceat(marked[columns[np.repeat(starts[other] - begin, length) + np.arange(length.sum())]], begin, dtype=np.int64)
        marked[own] = False
        linked = other[100 * both >= PERCENT * (sizes[other] + sizes[at] - both)]
        joined, one = np.unique(groups[linked], return_index=True)
        links += [(int(rows[at]), int(rows[n])) for n in linked[one]]
        groups[np.isin(groups, joined)] = groups[at]
    return links


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar rows of each cell: members have cell, row, group, wanted and n_shingles."""
    tasks = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // SHARED_TASK_SHINGLES

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells, rows, groups, wanted = (table[name].to_numpy() for name in ("cell", "row", "group", "wanted"))
        cuts, links = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).tolist(), []
        for start, end in zip(cuts, [*cuts[1:], len(cells)]):
            hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"][start:end]]
            links += connect(rows[start:end], groups[start:end], wanted[start:end], np.array([len(h) for h in hashes]), np.concatenate(hashes))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (members.join(sets, "row").select(F.pmod("cell", F.lit(tasks)).alias("task"), "cell", "row", "group", "wanted", "shingles")
            .groupBy("task").applyInArrow(link, "a long, b long"))


def _parts(shingles: str) -> Column:
    return F.ceil(F.sum(shingles) / CELL_SHINGLES).cast("long")


def _part_of(parts: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(parts))


def _links_across(members: DataFrame, groups: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links between the parts of large cells. Most rows of a cell are in one group by now; the others are compared with all rows."""
    known = saved(members.join(groups.withColumnRenamed("item", "row"), "row", "left")
                  .withColumn("group", F.coalesce("component", "row")).drop("component"), f"{folder}/large")
    main = (known.groupBy("first", "group").count().groupBy("first").agg(F.max(F.struct("count", "group")).alias("most"))
            .select("first", F.col("most.group").alias("main")))
    alone = known.join(main, "first").filter("group <> main").drop("main")
    cells = alone.groupBy("first").agg(_parts("n_shingles").alias("alone_parts"))

    def deal(rows: DataFrame, wanted: bool, own: Column, other: Column) -> DataFrame:
        return (rows.join(cells, "first").withColumn("alone_part", own).withColumn("part", other)
                .select(F.xxhash64("first", "alone_part", "part").alias("cell"), "row", "group", F.lit(wanted).alias("wanted"), "n_shingles"))

    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    with_all = F.explode(F.sequence(F.lit(0).cast("long"), F.col("alone_parts") - 1))
    return _links(saved(deal(alone, True, _part_of("alone_parts"), everywhere)
                        .unionByName(deal(known, False, with_all, _part_of("parts"))), f"{folder}/across"), sets)


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document (doc_id distinct and not null, text).

    Two documents are linked when their sets of five-word shingles, A-Z in lower case, have a Jaccard similarity of 0.8
    or more; component_id is the smallest doc_id that links reach. A shorter text is one shingle. A null text or one
    without words has no shingles and is alone.
    """
    with small_batches(documents.sparkSession):
        return _similar(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))


def _similar(documents: DataFrame) -> DataFrame:
    folder = new_workspace(documents.sparkSession, "similar")
    rows = saved(_rows(documents), f"{folder}/rows")
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    cells = saved(_cells(documents, blocks, ColumnLevels(documents, blocks, chars)), f"{folder}/cells")
    one = rows.filter("row is not null").groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    members = saved(cells.join(one.filter("doc_id is not null"), "row"), f"{folder}/members")
    named = SetFilter(members.select("doc_id"))
    sets = saved(_sets(documents.filter("doc_id is not null").filter(named(F.col("doc_id")))), f"{folder}/sets")
    sized = members.join(members.groupBy("first").agg(_parts("n_shingles").alias("parts")), "first")
    # the first row is in every part of its cell
    part = F.when(F.col("row") == F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(_part_of("parts")))
    dealt = sized.withColumn("part", F.explode(part)).select(
        F.xxhash64("first", "part").alias("cell"), "row", F.col("row").alias("group"), F.lit(True).alias("wanted"), "n_shingles")
    links = saved(_links(dealt, sets), f"{folder}/links")
    groups = components(links, f"{folder}/groups")
    large = sized.filter("parts > 1")
    if not large.isEmpty():
        links = links.unionByName(saved(_links_across(large, groups, sets, folder), f"{folder}/more-links"))
        groups = components(links, f"{folder}/all-groups")
    group = rows.join(groups.withColumnRenamed("item", "row"), "row", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "row").alias("group"))
    smallest = group.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return group.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole corpus."""
    return similar_documents(read_table(spark, data_dir, "documents"))
