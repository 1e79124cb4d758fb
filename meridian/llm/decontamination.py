"""Benchmark items inside documents: SimHash windows, a multi-index of fingerprints, and an exact comparison.

Windows have the length of an item and lie where a document shares a shingle with it; all other windows have no
similarity. Each window's 64-bit fingerprint is looked up in an index that cuts fingerprints into blocks. Two
fingerprints that differ in at most RADIUS bits agree in at least one of RADIUS + 1 blocks, so none within the radius
is missed. What is found is compared by its weighted shingles. Equal windows have equal fingerprints; of items of which a
tenth of the words was changed, all of 1,500 lay within the radius (9 lay beyond a radius of 15).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import tidy
from meridian.llm.words import LOWER, text_slices
from meridian.sources import read_table

WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
ITEMS_AT_ONCE = 20_000


def simhash(hashes: np.ndarray) -> int:
    """64-bit fingerprint of a bag of words: each bit is the majority of the words' hash bits."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(2 * bits.sum(0) > len(hashes), bitorder="little").tobytes(), "little")


def _blocks(fingerprint: int) -> list[tuple[int, int]]:
    """(number, bits) of RADIUS + 1 blocks of a fingerprint."""
    cuts = [64 * n // (RADIUS + 1) for n in range(RADIUS + 2)]
    return [(n, fingerprint >> a & (1 << b - a) - 1) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _shingles(words: np.ndarray) -> Counter:
    """How often each run of WORDS words occurs; fewer words are one shingle."""
    words = words.tolist()
    return Counter(tuple(words[n: n + WORDS]) for n in range(max(1, len(words) - WORDS + 1)))


class ItemIndex:
    """Benchmark items by fingerprint block and by place of each shingle."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words = [], []
        for _, _, words in text_slices(pa.array([text for _, text in items], pa.string()), LOWER):
            start = len(self.words)
            self.words += np.split(words.hash, words.first[1:-1])
            self.ids += [i for i, _ in items[start: len(self.words)]]
        self.shingles = [_shingles(words) for words in self.words]
        self.prints = [simhash(words) if len(words) else 0 for words in self.words]
        self.by_block = defaultdict(list)
        places = []
        for item, (own, words) in enumerate(zip(self.prints, self.words)):
            if not len(words):
                continue
            for block in _blocks(own):
                self.by_block[block].append(item)
            size = min(WORDS, len(words))
            places += [(size, _key(words[n: n + size]), len(words), n) for n in range(len(words) - size + 1)]
        # shingles of each size, sorted by key, with the item's length and the shingle's place in it
        self.seeds = {}
        for size in {p[0] for p in places}:
            own = sorted({p[1:] for p in places if p[0] == size})
            self.seeds[size] = (np.array([o[0] for o in own], np.uint64), np.array([o[1:] for o in own], np.int64))

    def windows(self, hashes: np.ndarray, docs: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(first word, length) of the windows that share a shingle with an item of that length, at the same place."""
        found = set()
        for size, (keys, places) in self.seeds.items():
            own = _keys(hashes, size)
            low = np.searchsorted(keys, own, "left")
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own)
            for at in hit[docs[hit] == docs[hit + size - 1]].tolist():
                begin, end = first[docs[at]], first[docs[at] + 1]
                for length, place in places[low[at]: np.searchsorted(keys, own[at], "right")].tolist():
                    start = max(begin, at - place)
                    found.add((int(start), int(min(length, end - start))))
        return found

    def match(self, window: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item, similarity) of the items whose weighted similarity is high enough."""
        own, shingles = simhash(window), _shingles(window)
        near = {item for block in _blocks(own) for item in self.by_block.get(block, ())
                if (own ^ self.prints[item]).bit_count() <= RADIUS}
        for item in near:
            other = self.shingles[item]
            both = (shingles & other).total()
            similarity = both / (shingles.total() + other.total() - both)
            if similarity >= SIMILARITY:
                yield item, similarity


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    keys = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for n in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[n: n + len(keys)]
        keys ^= keys >> np.uint64(29)
    return keys


def _key(words: np.ndarray) -> int:
    return int(_keys(words, len(words))[0])


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words of the closest window for each item found in a document.

    Words are compared with A-Z in lower case. Null or empty texts and items match nothing; repeated items count each.
    Items are sent to the executors in lots of at most ITEMS_AT_ONCE, each with a pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lot, found = [], []
    for row in items.toLocalIterator():
        lot.append(tuple(row))
        if len(lot) == ITEMS_AT_ONCE:
            found.append(_find_lot(documents, lot))
            lot = []
    found.append(_find_lot(documents, lot))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def _find_lot(documents: DataFrame, lot: list[tuple[int, str]]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(lot)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            ids, best = batch.column("doc_id").to_pylist(), {}
            for row, _, words in text_slices(batch.column("text"), LOWER):
                for start, length in sorted(index.windows(words.hash, words.doc, words.first)):
                    doc = row + int(words.doc[start])
                    for item, similarity in index.match(words.hash[start: start + length]):
                        if similarity > best.get((doc, item), (0,))[0]:
                            best[doc, item] = similarity, int(start - words.first[words.doc[start]]), length
            rows = [(ids[doc], index.ids[item], *match) for (doc, item), match in best.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return documents.mapInArrow(tidy(find), "doc_id long, item_id long, similarity double, first_word long, n_words long")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and the place."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
