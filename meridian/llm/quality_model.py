"""Text quality without labels: rough rules vote, their accuracies are estimated, and a scorer learns from the result.

Each rule calls a text good or bad or abstains. Expectation-maximisation estimates how often each rule is right from
how the rules agree, which turns every pattern of votes into a probability. A linear scorer over hashed word shapes is
then fitted to these probabilities, so that it also grades texts on which the rules abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import PLAIN, Words, mix, text_slices
from meridian.sources import read_table

# Rule: (bad from this value on, good up to this value); between them it abstains.
RULES = {"shouting": (0.15, 0.06), "odd signs": (0.02, 0.005), "stuttering": (0.04, 0.01), "poor vocabulary": (0.65, 0.5),
         "bare signs": (0.04, 0.01), "no sentences": (0.985, 0.97)}
# How often a rule is expected to notice a bad text, and to pass a good one, and what share of all texts this expectation weighs:
# enough to tell the good class from the bad one, too little to hold the estimates back where one text in twenty is bad.
EXPECTED = (0.35, 0.99)
EXPECTED_WEIGHT = 0.003
FEWEST_WORDS = 8
TRAINING_DOCUMENTS = 20_000
BUCKET_BITS = 14
_LOWER, _UPPER, _DIGIT, _STOP, _SIGN = (1 << n for n in range(5))
_KIND = np.full(256, _LOWER, np.uint8)  # bytes beyond ASCII count as letters
_KIND[:128] = _SIGN
_KIND[97:123], _KIND[65:91], _KIND[48:58] = _LOWER, _UPPER, _DIGIT
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = _STOP


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


class Shapes:
    """What the words of each text look like."""

    def __init__(self, words: Words):
        self.words, kind = words, _KIND[words.raw]
        self.texts = len(words.counts)
        self.size = words.end - words.start
        sums = {k: np.append(0, np.cumsum(kind == k)) for k in (_LOWER, _UPPER, _DIGIT, _STOP, _SIGN)}
        # white space counts as a sign in ``kind``, but words hold none
        self.count = {k: s[words.end] - s[words.start] for k, s in sums.items()}
        self.same = np.zeros(len(self.size), bool)
        self.same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
        last = words.raw[words.end - 1] if len(self.size) else np.zeros(0, np.uint8)
        self.closes = np.isin(last, [33, 46, 63])

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words.doc, values, self.texts)

    def votes(self) -> np.ndarray:
        """One row per text and one column per rule: 1 good, 0 bad, -1 abstains."""
        total, count = self.words.counts, self.count
        letters = self.by_text(count[_LOWER] + count[_UPPER])
        pairs = np.unique(np.stack([self.words.doc.astype(np.uint64), self.words.hash], 1), axis=0)[:, 0]
        distinct = np.bincount(pairs.astype(np.int64), minlength=self.texts)
        values = np.stack([
            _share(self.by_text(count[_UPPER]), letters), _share(self.by_text(count[_SIGN]), self.by_text(self.size)),
            _share(self.by_text(self.same), total), 1 - _share(distinct, total),
            _share(self.by_text(count[_LOWER] + count[_UPPER] + count[_DIGIT] == 0), total), 1 - _share(self.by_text(self.closes), total)], 1)
        bad, good = np.array([*RULES.values()]).T
        votes = np.where(values >= bad, 0, np.where(values <= good, 1, -1))
        votes[total < FEWEST_WORDS] = -1
        return votes

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, bucket) of each word's shape and of each pair of neighbouring shapes."""
        shape = self.same.astype(np.uint64)
        for kind in (_LOWER, _UPPER, _DIGIT, _STOP, _SIGN):
            shape = shape * np.uint64(4) + np.minimum(self.count[kind], 3).astype(np.uint64)
        near = self.words.doc[1:] == self.words.doc[:-1]
        pair = mix(shape[:-1] * np.uint64(1 << 20) + shape[1:] + np.uint64(1))[near]
        buckets = np.concatenate([mix(shape + np.uint64(1 << 50)), pair]) >> np.uint64(64 - BUCKET_BITS)
        return np.concatenate([self.words.doc, self.words.doc[1:][near]]), buckets.astype(np.int64)

    def score(self, weights: np.ndarray) -> np.ndarray:
        texts, buckets = self.features()
        total = _share(np.bincount(texts, weights[:-1][buckets], self.texts), np.bincount(texts, minlength=self.texts))
        return 1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30)))


def _pattern(votes: np.ndarray) -> np.ndarray:
    return ((votes + 1) * 3 ** np.arange(votes.shape[1])).sum(1)


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """(probability of good per vote pattern, each rule's accuracy on bad and on good texts, share of good texts)."""
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1
    right, good, expected = np.tile(EXPECTED, (len(RULES), 1)), 0.7, EXPECTED_WEIGHT * counts.sum()
    for _ in range(rounds):
        score = np.full(len(votes), np.log(good / (1 - good)))
        score += np.where(votes == 1, np.log(right[:, 1] / (1 - right[:, 0])), 0).sum(1)
        score += np.where(votes == 0, np.log((1 - right[:, 1]) / right[:, 0]), 0).sum(1)
        chance = 1 / (1 + np.exp(-score))
        weight = np.stack([counts * (1 - chance), counts * chance])
        good = float(np.clip(weight[1].sum() / max(1, counts.sum()), 0.02, 0.98))
        for value in (0, 1):
            agree, voted = weight[value] @ (votes == value), weight[value] @ (votes >= 0)
            right[:, value] = (agree + EXPECTED[value] * expected) / (voted + expected)
    return chance, right, good


def fit(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the shape buckets, the bias last. Votes are counted over all texts; the scorer is fitted on at most
    ``most`` whole texts, picked by a hash of their ids. Without texts all weights are 0.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for _, _, words in text_slices(batch.column("text"), PLAIN):
                counts += np.bincount(_pattern(Shapes(words).votes()), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["pattern", "texts"])

    found = (documents.select("text").mapInArrow(vote, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts"))
             .orderBy("pattern").toArrow())
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    if not found.num_rows:
        return weights
    chance = np.full(3 ** len(RULES), 0.5)
    chance[found["pattern"].to_numpy()] = estimate_labels(found["pattern"].to_numpy(), found["texts"].to_numpy())[0]

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, end, words in text_slices(batch.column("text"), PLAIN):
                own = Shapes(words)
                good = chance[_pattern(own.votes())]
                texts, buckets = own.features()
                keys, counts = np.unique(texts << BUCKET_BITS | buckets, return_counts=True)
                cuts = np.searchsorted(keys >> BUCKET_BITS, np.arange(own.texts + 1))
                packed = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (
                    (keys & (1 << BUCKET_BITS) - 1).astype(np.int32), counts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(good), *(pa.array(p, pa.binary()) for p in packed)], ["good", "buckets", "counts"])

    picked = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    sample = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text")
              .mapInArrow(shapes, "good double, buckets binary, counts binary").toArrow())
    buckets = [np.frombuffer(x.as_py(), np.int32) for x in sample["buckets"]]
    text = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    flat = np.concatenate([np.zeros(0, np.int32), *buckets])
    count = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x.as_py(), np.int32) for x in sample["counts"])])
    value = count / np.maximum(np.bincount(text, count, len(buckets)), 1)[text]
    good = sample["good"].to_numpy()
    mean, square = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, 301):  # Adam on the log-likelihood of the estimated labels
        total = np.bincount(text, value * weights[flat], len(buckets)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - good
        gradient = np.append(np.bincount(flat, value * error[text], len(weights) - 1), error.sum()) / max(1, len(good)) + 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.5 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality`` (0 to 1) of each whole text; it replaces another column of that name. Null and empty texts score 0."""
    documents = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c != "quality"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.where(words.counts > 0, Shapes(words).score(weights), 0.0) for _, _, words in text_slices(batch.column("text"), PLAIN)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*batch.schema.names, "quality"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(grade, f"{fields}, quality double")


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score(documents, fit(documents)).select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("keep"))
