"""Byte-pair encoding and decoding of whole texts with a public byte-level vocabulary file.

The parts of all short words of a text slice lie in one contiguous array, with the rank of each adjacent pair beside
them. In every round each word's ranks are scanned for the lowest, its boundary is deleted and the ranks next to it are
looked up again. A word that occurs often in a slice is merged once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import tidy
from meridian.llm.words import Spans
from meridian.sources import read_table

NONE = 1 << 30
LONG_WORD = 64
SLICE_CHARS = 1_000_000
SLOT_BITS = 18
OTHER, LETTER, NUMBER, WHITE = range(4)


def _character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    codes = np.arange(0x110000, dtype="<u4")
    codes[0xD800:0xE000] = 32  # surrogates never occur
    points = codes.tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            kinds[run.start(): run.end()] = kind
    return kinds


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class BytePairs:
    """Encoder and decoder of one vocabulary file (JSON with vocab, merges and special tokens)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        # Printable bytes stand for themselves in the file; the others are written as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        shown = [chr(b if b in printable else 256 + others.index(b)) for b in range(256)]
        self.byte_ids = np.array([vocab[c] for c in shown], np.int32)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.pairs = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = np.array([vocab[left + right] for left, right in pairs], np.int32)
        self._keys, self._ranks = self._hash_table()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(shown)}
        tokens = {number: bytes(byte_of[c] for c in token) for token, number in vocab.items()}
        tokens |= {number: token.encode() for token, number in self.special.items()}
        self._lengths = np.array([len(tokens.get(n, b"")) for n in range(max(tokens) + 1)], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens[n] for n in sorted(tokens)), np.uint8)
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._kinds = _character_kinds()

    def word_starts(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words start in code points; ``texts`` holds each text's start and the end of the last.

        A word is a run of letters, of digits or of other signs, with one space before it, or an English contraction
        ending. Of a run of white space before a word, the last character stands alone or joins the word.
        """
        kind = self._kinds[codes]
        edge = np.ones(len(codes) + 3, bool)
        edge[1: len(codes)] = kind[1:] != kind[:-1]
        edge[texts] = True
        first = np.zeros(len(codes) + 3, bool)
        first[texts] = True
        after = np.flatnonzero(edge[1: len(codes)] & ~first[1: len(codes)] & (kind[:-1] == WHITE)) + 1
        edge[after - 1] = True
        edge[after[codes[after - 1] == 32]] = False
        quote = np.flatnonzero((codes == 39) & edge[: len(codes)])
        quote = quote[(quote + 1 < len(codes)) & ~first[quote + 1]]
        following = codes[quote + 1]
        one = quote[np.isin(following, [ord(c) for c in "stmd"])]
        two = quote[(quote + 2 < len(codes)) & ~first[quote + 2]]
        second = codes[two + 1] << np.uint32(8) | codes[two + 2]
        two = two[np.isin(second, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (codes[two + 1] < 256)
                  & (codes[two + 2] < 256)]
        for at, size in ((one, 2), (two, 3)):
            edge[at + 1] = False
            edge[at + size] = True
        return np.flatnonzero(edge[: len(codes)])

    def _hash_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Open addressing: pairs and their ranks at the slot of the pair's hash or the next free one."""
        keys, ranks = np.full(1 << SLOT_BITS, -1, np.int64), np.full(1 << SLOT_BITS, NONE, np.int32)
        pairs = np.array([left << 32 | right for left, right in self.pairs], np.int64)
        for pair, rank, slot in zip(pairs.tolist(), self.pairs.values(), _slot(pairs).tolist()):
            while keys[slot] != -1:
                slot = (slot + 1) % len(keys)
            keys[slot], ranks[slot] = pair, rank
        return keys, ranks

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts; NONE where they don't merge."""
        pairs = left.astype(np.int64) << 32 | right
        slots = _slot(pairs)
        found = self._keys[slots]
        ranks = self._ranks[slots]
        open_ = np.flatnonzero((found != pairs) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            found = self._keys[slots[open_]]
            ranks[open_] = self._ranks[slots[open_]]
            open_ = open_[(found != pairs[open_]) & (found != -1)]
        return ranks

    def merge(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as consecutive byte parts; returns their ids, again consecutive, and each word's count."""
        words = np.arange(len(lengths))
        ranks = np.full(len(parts), NONE, np.int32)
        ranks[:-1] = self.rank(parts[:-1], parts[1:])
        ranks[np.cumsum(lengths) - 1] = NONE
        done = []
        while len(words):
            starts = np.cumsum(lengths) - lengths
            low = np.minimum.reduceat(ranks, starts)
            ended = low == NONE
            if ended.any():
                out = np.repeat(ended, lengths)
                done.append((words[ended], lengths[ended], parts[out]))
                words, lengths, low, parts, ranks = words[~ended], lengths[~ended], low[~ended], parts[~out], ranks[~out]
                if not len(words):
                    break
                starts = np.cumsum(lengths) - lengths
            lowest = np.flatnonzero(ranks == np.repeat(low, lengths))
            at = lowest[np.searchsorted(lowest, starts)]
            parts[at] = self.merged[low]
            before, after = at[at > starts], at[at + 2 < starts + lengths]
            ranks[at] = NONE
            ranks[before - 1] = self.rank(parts[before - 1], parts[before])
            ranks[after] = self.rank(parts[after], parts[after + 2])
            stay = np.ones(len(parts), bool)
            stay[at + 1] = False
            parts, ranks, lengths = parts[stay], ranks[stay], lengths - 1
        words, lengths = (np.concatenate([d[n] for d in done]) for n in (0, 1))
        order = np.argsort(words)
        starts = np.cumsum(lengths) - lengths
        return _gather(np.concatenate([d[2] for d in done]), starts[order], lengths[order]), lengths[order]

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order from a heap, so that a very long word takes n log n steps."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        end = len(parts)
        heap = [(rank, at, pair) for at, pair in enumerate(zip(parts, parts[1:]))
                if (rank := self.pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            right = after[at]
            if right == end or (parts[at], parts[right]) != pair:
                continue
            parts[at], parts[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] != end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] != end:
                    pair = parts[left], parts[after[left]]
                    if (rank := self.pairs.get(pair)) is not None:
                        heapq.heappush(heap, (rank, left, pair))
        return [p for p in parts if p >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids as little-endian unsigned 32-bit integers; a special token's string becomes that token."""
        pieces = [self._split.split(text) if self.special else [text] for text in texts]
        plain = [piece for some in pieces for piece in some[::2]]
        ids = self._encode_plain(plain)
        out, at = [], 0
        for some in pieces:
            own = ids[at: at + (len(some) + 1) // 2]
            at += len(own)
            for n, mark in enumerate(some[1::2]):
                own[n] += np.array([self.special[mark]], "<u4").tobytes()
            out.append(b"".join(own))
        return out

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        whole = "".join(texts)
        if not whole:
            return [b""] * len(texts)
        codes, data = np.frombuffer(whole.encode("utf-32-le"), np.uint32), np.frombuffer(whole.encode(), np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        starts = self.word_starts(codes, ends)
        # from code points to bytes
        byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first, last = byte_at[starts], byte_at[np.append(starts[1:], len(codes))]
        _, example, which = np.unique(Spans(data).hash(first, last), return_index=True, return_inverse=True)
        begin, size = first[example], (last - first)[example]
        short = np.flatnonzero(size <= LONG_WORD)
        counts = np.zeros(len(example), np.int64)
        ids, counts[short] = (self.merge(self.byte_ids[_gather(data, begin[short], size[short])], size[short])
                              if len(short) else (np.zeros(0, np.int32), 0))
        id_at = np.zeros(len(example), np.int64)
        id_at[short] = np.cumsum(counts[short]) - counts[short]
        more, total = [ids], len(ids)
        for n in np.flatnonzero(size > LONG_WORD).tolist():
            merged = self.merge_long(self.byte_ids[data[begin[n]: begin[n] + size[n]]].tolist())
            more.append(np.array(merged, np.int32))
            id_at[n], counts[n] = total, len(merged)
            total += len(merged)
        flat = _gather(np.concatenate(more), id_at[which], counts[which]).astype("<u4").tobytes()
        word_ends = np.append(0, np.cumsum(counts[which])) * 4
        cuts = word_ends[np.searchsorted(starts, ends)].tolist()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        return _gather(self._bytes, self._starts[tokens], self._lengths[tokens]).tobytes().decode("utf-8", "replace")


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``values`` that begin at ``starts``, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def in_slices(texts: list[str], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``size`` characters together."""
    start = total = 0
    for at, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield texts[start: at + 1]
            start, total = at + 1, 0
    if start < len(texts):
        yield texts[start:]


_loaded: dict[str, BytePairs] = {}


def vocabulary(path: str) -> BytePairs:
    if path not in _loaded:
        _loaded[path] = BytePairs(path)
    return _loaded[path]


def encode(documents: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of each whole text as little-endian unsigned 32-bit integers, and if asked ``decoded``.

    A null text has no ids. Bytes that aren't UTF-8 decode to U+FFFD. The new columns replace others of their names.
    ``path`` is a vocabulary file that every executor can open.
    """
    added = ["ids", "decoded"][: 1 + decode]
    documents = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in added))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(path)
        for batch in batches:
            texts, start = [x or "" for x in batch.column("text").to_pylist()], 0
            for some in in_slices(texts):
                ids = pairs.encode(some)
                new = [pa.array(ids, pa.binary()), pa.array([pairs.decode(x) for x in ids] if decode else [], pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(some)).columns, *new[: len(added)]],
                                                 [*batch.schema.names, *added])
                start += len(some)
        _loaded.clear()

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(tidy(encoded), ", ".join([*fields, "ids binary", "decoded string"][: len(fields) + len(added)]))


def decode(column: Column, path: str) -> Column:
    """The text of a column of token ids made by ``encode``."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = vocabulary(path)
        for batch in batches:
            yield pd.Series([pairs.decode(x or b"") for x in batch], dtype=object)
    return decoded(column)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digests(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, token count and digests of the ids and of the text decoded from them."""
    return encode(documents.select("doc_id", "text"), path, decode=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both."""
    return digests(read_table(spark, data_dir, "documents"), vocabulary_path())
