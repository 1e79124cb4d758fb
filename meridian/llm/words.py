"""Word and word-window hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the space and the control characters 9 to 13. Every function works on a
whole slice of documents at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Byte tables for the texts to hash: as they are; with A-Z in lower case; and with ASCII signs as spaces, too.
PLAIN = np.arange(256, dtype=np.uint8)
LOWER = PLAIN.copy()
LOWER[65:91] += 32
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# ASCII signs that no contraction or control token starts with
_SIGN = np.array([chr(b) in "!\"#$%&()*+,-./:;=?@\\^`{}~" for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        _powers[name] = table if size <= 4 * SLICE_BYTES else _powers.get(name, table[: 2 * SLICE_BYTES])
    return table[:size]


class Spans:
    """64-bit hashes of byte spans of one buffer; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_table("up", int(_BASE), len(data)), out=self._sums[1:])
        self._down = _power_table("down", pow(int(_BASE), -1, 1 << 64), len(data) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


class Words:
    """The words of consecutive documents: byte spans, 64-bit hashes and the number of each word's document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray, signs_apart: bool = False):
        self.raw = data
        self.data = data if table is PLAIN else table[data]
        self.offsets = offsets
        space = _SPACE[self.data]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = space[1:] != space[:-1]
        if signs_apart:
            edge[1:-1] |= _ALNUM[self.data[:-1]] & _SIGN[self.data[1:]]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        if len(data):
            word = ~space[edges[:-1]]
            self.start, self.end = edges[:-1][word], edges[1:][word]
        else:
            self.start = self.end = np.zeros(0, np.int64)
        self.spans = Spans(self.data)
        self.hash = self.spans.hash(self.start, self.end)
        # the first word of each document, and the document of each word
        self.first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def window_hash(self, size: int) -> np.ndarray:
        """Hash of the words i to i+size-1 for every i; windows that cross documents are included."""
        count = len(self.hash) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(self.hash) + 1, np.uint64)
        np.cumsum(self.hash * _power_table("up", int(_BASE), len(self.hash)), out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * _power_table("down", pow(int(_BASE), -1, 1 << 64), count))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(number of the first word, hash) of every window that lies within one document."""
        hashes = self.window_hash(size)
        inside = np.flatnonzero(self.doc[: len(hashes)] == self.doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        return inside, hashes[inside]


def text_slices(column: pa.Array, table: np.ndarray = PLAIN, size: int = SLICE_BYTES,
                signs_apart: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of consecutive slices of about ``size`` bytes; a null text has no words.

    With ``signs_apart`` a sign after an ASCII letter or digit starts another word.
    """
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, Words(data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row], table, signs_apart)
        row = end


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct shingles, sorted by both; a text of fewer words is one shingle."""
    at, hashes = words.windows(size)
    docs = words.doc[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for step in range(size - 1):
            more = words.counts[short] > step
            whole[more] = mix(whole[more] * _BASE + words.hash[words.first[short[more]] + step])
        docs, hashes = np.concatenate([docs, short]), np.concatenate([hashes, whole])
    if len(short):
        order = np.argsort(docs, kind="stable")
        docs, hashes = docs[order], hashes[order]
    bounds = np.searchsorted(docs, np.arange(len(words.counts) + 1))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]
