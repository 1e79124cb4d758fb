"""Removal of long word sequences that occurred earlier in the corpus, found with suffix automata.

Every window of 20 words has an anchor: the ten-word part with the lowest hash. Equal windows have equal anchors, so the
corpus is cut into shards by anchor, and only passages around anchors that occur more than once are looked at. In a
shard, passages are streamed in corpus order through a suffix automaton of those before them; where the longest match
reaches 20 words, the span is a repeat. The reference is the corpus itself, which no executor could hold as one
automaton, so each anchor has a small automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import SetFilter, in_filter, saved, small_batches, tidy
from meridian.llm.words import Spans, Words, text_slices
from meridian.session import new_workspace
from meridian.sources import read_table

LENGTH = 20
PART = 10
COUNT_CHARS = 64_000_000
SHARD_CHARS = 8_000_000
# Anchors with more passages than this are cut finer, by whole windows.
BUSY = 5_000


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        next_, link, length, last = self.next, self.link, self.length, 0
        for word in words:
            if word in next_[last]:
                near = next_[last][word]
                last = near if length[near] == length[last] + 1 else self._split(last, word, near)
                continue
            new = len(next_)
            next_.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and word not in next_[at]:
                next_[at][word] = new
                at = link[at]
            if at >= 0:
                near = next_[at][word]
                link[new] = near if length[near] == length[at] + 1 else self._split(at, word, near)
            last = new

    def _split(self, at: int, word: bytes, near: int) -> int:
        """A state of its own for the shorter sequences that end in ``near``."""
        copy = len(self.next)
        self.next.append(self.next[near].copy())
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[near])
        self.link[near] = copy
        while at >= 0 and self.next[at].get(word) == near:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        state = size = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            found.append(size)
        return found


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor hash) of each run of windows with one anchor."""
    parts = words.window_hash(PART)
    count = len(words.hash) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = words.doc[:count] == words.doc[LENGTH - 1:]
    steps = LENGTH - PART
    low = parts[:count].copy()
    for step in range(1, steps + 1):
        np.minimum(low, parts[step: step + count], out=low)
    at = np.zeros(count, np.int64)
    for step in range(steps, -1, -1):
        here = parts[step: step + count] == low
        at[here] = step
    at += np.arange(count)
    at[~inside] = -1
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last = np.append(first[1:], count) - 1
    kept = at[first] >= 0
    first, last = first[kept], last[kept]
    return first, last, parts[at[first]]


def _anchor_key(anchors: np.ndarray, blocks: int) -> np.ndarray:
    return (anchors >> np.uint64(32)).astype(np.int64) << 20 | (anchors % np.uint64(blocks)).astype(np.int64)


def _repeated_anchors(documents: DataFrame, blocks: int) -> DataFrame:
    """doc_id and packed keys of its anchors that occur more than once; busy ones are marked by the sign."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            anchors, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, _, words in text_slices(batch.column("text")):
                first, _, own = anchored_runs(words)
                anchors.append(own)
                docs.append(ids[row + words.doc[first]])
            anchors, docs = np.concatenate(anchors), np.concatenate(docs)
            block = (anchors % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            some = np.flatnonzero(np.diff(cuts))
            high = (anchors >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), *(pa.array([x[order[cuts[b]: cuts[b + 1]]].tobytes() for b in some], pa.binary())
                                               for x in (high, docs))], ["block", "anchors", "docs"])

    def count(table: pa.Table) -> pa.Table:
        anchors = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["anchors"]])
        docs = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["docs"]])
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        sizes = np.diff(np.append(starts, len(anchors)))
        size = np.repeat(sizes, sizes)
        anchors, docs, size = anchors[size > 1], docs[size > 1], size[size > 1]
        keys = anchors.astype(np.int64) << 20 | table["block"][0].as_py()
        keys = np.where(size > BUSY, ~keys, keys)
        order = np.lexsort((keys, docs))
        keys, docs = keys[order], docs[order]
        new = np.append(True, (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]))[:len(docs)]
        keys, docs = keys[new], docs[new]
        starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(docs))
        return pa.table({"doc_id": pa.array(docs[starts]),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return (documents.mapInArrow(tidy(split), "block long, anchors binary, docs binary").groupBy("block")
            .applyInArrow(count, "doc_id long, keys binary"))


def _passages(documents: DataFrame, blocks: int, shards: int) -> DataFrame:
    """Packed passages of documents (doc_id, version, text, keys) around repeated anchors, by shard."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([b" ".join((x or "").encode().split()) for x in batch.column("text").to_pylist()], pa.large_binary())
            ids, versions, keys = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy(), batch.column("keys").to_pylist()
            for row, end, words in text_slices(texts.view(pa.large_string())):
                first, last, anchors = anchored_runs(words)
                docs, own = words.doc[first], _anchor_key(anchors, blocks)
                cuts = np.searchsorted(docs, np.arange(end - row + 1))
                known, busy = np.zeros(len(first), bool), np.zeros(len(first), bool)
                for n in range(end - row):
                    wanted = np.frombuffer(b"".join(keys[row + n]), np.int64)
                    some = slice(cuts[n], cuts[n + 1])
                    busy[some] = np.isin(own[some], ~wanted[wanted < 0])
                    known[some] = busy[some] | np.isin(own[some], wanted)
                calm = np.flatnonzero(known & ~busy)
                spread = np.flatnonzero(busy)
                count = (last - first + 1)[spread]
                window = np.repeat(first[spread] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                begin, finish = np.append(first[calm], window), np.append(last[calm], window) + LENGTH - 1
                group = np.append(anchors[calm], words.window_hash(LENGTH)[window])
                shard = (group % np.uint64(shards)).astype(np.int64)
                raw = words.data.tobytes()
                for s in np.unique(shard).tolist():
                    at = np.flatnonzero(shard == s)
                    spans = zip(words.start[begin[at]].tolist(), words.end[finish[at]].tolist())
                    doc = words.doc[begin[at]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in (
                            group[at], ids[row + doc], versions[row + doc], (begin[at] - words.first[doc]).astype(np.uint32))),
                         pa.array([b"\n".join([raw[a:b] for a, b in spans])], pa.binary())],
                        ["shard", "anchors", "docs", "versions", "starts", "texts"])
    return documents.mapInArrow(tidy(cut), "shard long, anchors binary, docs binary, versions binary, starts binary, texts binary")


def _lines(codes: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash, number of words) of each line of a text that begins at byte ``at`` of the whole."""
    end = np.append(np.flatnonzero(codes == 10), len(codes))
    start = np.append(0, end[:-1] + 1)
    spaces = np.append(0, np.cumsum(codes == 32))
    return start + at, end + at, Spans(codes).hash(start, end), spaces[end] - spaces[start] + 1


def _find_repeats(table: pa.Table) -> pa.Table:
    """doc_id, version and packed (start, end) word spans of a shard's passages that occurred earlier."""
    anchors, docs, versions, starts = (
        np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
        for name, kind in (("anchors", np.uint64), ("docs", np.int64), ("versions", np.int64), ("starts", np.uint32)))
    data = b"\n".join([x.as_py() for x in table["texts"]])
    lines, at = [], 0
    for text in table["texts"]:
        lines.append(_lines(np.frombuffer(text.as_buffer(), np.uint8), at))
        at += len(text.as_buffer()) + 1
    begin, line, content, words = (np.concatenate(x) for x in zip(*lines))
    order = np.lexsort((starts, versions, docs, anchors))
    # a row given twice has each passage twice at one place, which is no repeat
    places = [x[order] for x in (anchors, docs, versions, starts)]
    order = order[np.append(True, np.any([x[1:] != x[:-1] for x in places], 0))]
    anchors, docs, versions, starts, content, words, begin, line = (
        x[order] for x in (anchors, docs, versions, starts, content, words, begin, line))
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    sizes = np.diff(np.append(first, len(anchors)))
    alike = np.minimum.reduceat(content, first) == np.maximum.reduceat(content, first)
    # all passages of an anchor are the same: each but the first is a repeat
    repeat = np.repeat(alike, sizes)
    repeat[first] = False
    found = [(docs[repeat], versions[repeat], starts[repeat].astype(np.int64), starts[repeat] + words[repeat])]
    own_docs, own_versions, own_starts, own_ends = [], [], [], []
    for group in np.flatnonzero(~alike).tolist():
        known, automaton = set(), SuffixAutomaton()
        for n in range(first[group], first[group] + sizes[group]):
            start, size = int(starts[n]), int(words[n])
            text = data[begin[n]: line[n]]
            if text in known:
                spans = [(start, start + size)]
            else:
                passage = text.split(b" ")
                spans = [(start + at + 1 - LENGTH, start + at + 1) for at, match in enumerate(automaton.matches(passage))
                         if match >= LENGTH] if known else []
                automaton.add(passage)
                known.add(text)
            for a, b in spans:
                own_docs.append(docs[n])
                own_versions.append(versions[n])
                own_starts.append(a)
                own_ends.append(b)
    found.append(tuple(np.array(x, np.int64) for x in (own_docs, own_versions, own_starts, own_ends)))
    docs, versions, starts, ends = (np.concatenate([f[n] for f in found]) for n in range(4))
    order = np.lexsort((versions, docs))
    docs, versions, spans = docs[order], versions[order], np.stack([starts, ends], 1)[order].astype(np.int64)
    cuts = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1]))[:len(docs)])
    return pa.table({"doc_id": pa.array(docs[cuts], pa.int64()), "version": pa.array(versions[cuts], pa.int64()),
                     "spans": pa.array([spans[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(docs)))], pa.binary())})


def _version() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, version and spans (packed first and last-plus-one words) of windows of 20 words that also start earlier.

    Earlier means a smaller doc_id, or the same document and a smaller position. ``version`` is a hash of the text, which
    tells different texts of one doc_id apart; the one with the smaller hash is earlier. A row given twice is one
    document, so neither copy repeats the other. Spans of a document may overlap and come in several rows.
    ``documents`` needs doc_id and text; null texts and those under 20 words have none.
    """
    with small_batches(documents.sparkSession):
        return _repeated_spans(documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")))


def _repeated_spans(documents: DataFrame) -> DataFrame:
    folder = new_workspace(documents.sparkSession, "repeats")
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, shards = 1 + chars // COUNT_CHARS, 1 + chars // SHARD_CHARS
    keys = saved(_repeated_anchors(documents, blocks), f"{folder}/anchors")
    # most documents share an anchor with another one, so they aren't filtered before the join
    keyed = documents.join(keys.groupBy("doc_id").agg(F.collect_list("keys").alias("keys")), "doc_id").withColumn("version", _version())
    found = (_passages(keyed, blocks, shards).groupBy("shard").applyInArrow(_find_repeats, "doc_id long, version long, spans binary"))
    return saved(found, f"{folder}/spans")


def _cut_text(text: str | None, spans: list[bytes] | None) -> tuple[str | None, int, int]:
    """The text without the words of the spans, its number of words, and how many of them went."""
    if text is None:
        return None, 0, 0
    words = next(text_slices(pa.array([text])))[2]
    total = len(words.start)
    if not spans:
        return text, total, 0
    edges = np.frombuffer(b"".join(spans), np.int64).reshape(-1, 2)
    depth = np.bincount(edges[:, 0], minlength=total + 1) - np.bincount(edges[:, 1], minlength=total + 1)
    gone = np.cumsum(depth)[:total] > 0
    change = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    raw = text.encode()
    follow = np.append(words.start, len(raw))  # a cut runs to the start of the next word that stays
    kept = [raw[follow[a]: follow[b]] for a, b in change.reshape(-1, 2).tolist()]
    return b"".join(kept).decode(), total, int(gone.sum())


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with spans cut from text, and n_words and n_removed; white space between kept words stays.

    The two new columns replace others of their names.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    documents = documents.select(*(F.col(f"`{c}`") for c in kept))
    among = SetFilter(spans.select("doc_id"))
    touched = F.col("doc_id").isNotNull() & among(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut_text(*x) for x in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist())]
            columns = {n: batch.column(n) for n in kept} | {"text": pa.array([r[0] for r in rows], pa.string())}
            yield pa.RecordBatch.from_arrays([*columns.values(), *(pa.array([r[n] for r in rows], pa.int64()) for n in (1, 2))],
                                             [*columns, "n_words", "n_removed"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", n_words long, n_removed long"
    own = spans.groupBy("doc_id", F.col("version").alias("_version")).agg(F.collect_list("spans").alias("_spans"))
    joined = (documents.filter(touched).withColumn("_version", _version()).join(own, ["doc_id", "_version"], "left")
              .select(*kept, "_spans"))
    others = documents.withColumn("_spans", F.lit(None).cast("array<binary>"))
    bits = among.bits

    def cut_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Without the documents that may have spans; filtered here, so that a task needs one Python worker only."""
        for batch in batches:
            ids = batch.column("doc_id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            there = known & in_filter(bits.value, ids.fill_null(0).to_numpy().astype(np.int64))
            yield from cut(iter([batch.filter(pa.array(~there))]))

    return joined.mapInArrow(tidy(cut), fields).unionByName(others.mapInArrow(tidy(cut_others), fields))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages from all documents: words, removed words and a digest of the words that stay."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = remove_spans(documents, repeated_spans(documents))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
