"""Toxicity of documents and their sentences, learnt from document labels alone.

A document is a bag of sentences. Each sentence has a probability of being toxic from its words, and the document's is
the noisy-or of them: one toxic sentence is enough. Only the documents carry labels, so the sentence scores are fitted
through that combination, and then show which sentences are at fault.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import tidy
from meridian.llm.words import LETTERS, Words, text_slices
from meridian.sources import read_table

BUCKET_BITS = 20
PREFIXES = (4, 5, 6)
TRAINING_DOCUMENTS = 20_000
FEATURES = 4_000
LEAST_DOCUMENTS = 4
_ENDS = np.zeros(256, bool)
_ENDS[[10, 33, 46, 63]] = True


def word_features(words: Words) -> np.ndarray:
    """Hash buckets of each word and of its beginnings; a short word's beginnings are the word itself."""
    size = words.end - words.start
    columns = [words.hash, *(words.spans.hash(words.start, words.start + np.minimum(size, n)) for n in PREFIXES)]
    return (np.stack(columns, 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def sentence_numbers(words: Words) -> np.ndarray:
    """Number of each word's sentence; a line end or . ! ? closes one, and so does the end of a document."""
    return (np.cumsum(_ENDS[words.raw]) - 1)[words.start] + words.doc + 1 if len(words.start) else words.doc


def _training_rows(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Text and label of at most ``most`` documents, picked by a hash of their ids."""
    picked = (labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int"))


def _select_features(rows: DataFrame) -> np.ndarray:
    """Buckets of the words that best tell toxic documents, at most FEATURES."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        totals = np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            totals += np.bincount(toxic, minlength=2)
            for first, _, words in text_slices(batch.column("text"), LETTERS):
                found = np.unique(words.doc[:, None].astype(np.int64) << BUCKET_BITS | word_features(words))
                label = toxic[first + (found >> BUCKET_BITS)]
                bucket = found & (1 << BUCKET_BITS) - 1
                for value in (0, 1):
                    counts[value] += np.bincount(bucket[label == value], minlength=1 << BUCKET_BITS)
        some = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[0][some], totals[0])),
                                          pa.array(np.append(counts[1][some], totals[1]))], ["bucket", "clean", "toxic"])

    # a bucket's clean and toxic documents can be in different tasks, so it is judged only by its sums over all of them
    counts = (rows.mapInArrow(tidy(count), "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.filter("bucket = -1").first()
    if total is None or not total.toxic or not total.clean:
        return np.zeros(0, np.int64)
    odds = F.log((F.col("toxic") + 0.1) / total.toxic) - F.log((F.col("clean") + 0.1) / total.clean)
    best = (counts.filter((F.col("bucket") >= 0) & (F.col("toxic") >= LEAST_DOCUMENTS) & (odds > 1))
            .orderBy((F.col("toxic") * odds).desc(), "bucket").limit(FEATURES).select("bucket"))
    return np.sort(np.array([r.bucket for r in best.collect()], np.int64))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weight of each bucket, with the sentence bias at the end, from documents (doc_id, text) and labels (doc_id, toxic).

    At most ``most`` labelled documents are used, whole. Repeated labels of a document count as toxic if any does.
    Without labels of both kinds every weight is 0 and every score is near 0.
    """
    rows = _training_rows(documents, labels, most)
    features = _select_features(rows)
    weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    weights[-1] = -12
    if not len(features):
        return weights

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(1 << BUCKET_BITS, -1, np.int32)
        column[features] = np.arange(len(features))
        for batch in batches:
            ids, sentences = [b""] * batch.num_rows, [b""] * batch.num_rows
            for first, end, words in text_slices(batch.column("text"), LETTERS):
                known, numbers = column[word_features(words)], sentence_numbers(words)
                for row in range(end - first):
                    own = slice(words.first[row], words.first[row + 1])
                    word, place = np.nonzero(known[own] >= 0)
                    ids[first + row] = known[own][word, place].tobytes()
                    sentences[first + row] = numbers[own][word].astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(ids), pa.array(sentences)],
                                             ["toxic", "ids", "sentences"])

    found = rows.mapInArrow(tidy(reduce), "toxic int, ids binary, sentences binary").toArrow()
    ids = [np.frombuffer(x.as_py(), np.int32) for x in found["ids"]]
    sentences = [np.frombuffer(x.as_py(), np.int32) for x in found["sentences"]]
    weights[features], weights[-1] = _train(ids, sentences, found["toxic"].to_numpy(), len(features))
    return weights


def _train(ids: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray, size: int,
           steps: int = 300, rate: float = 0.3, shrink: float = 2e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that make the noisy-or of sentence scores fit the labels (Adam on the log-likelihood)."""
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    flat = np.concatenate(ids)
    bag, which = np.unique(doc.astype(np.int64) << 32 | np.concatenate(sentences), return_inverse=True)
    bag_doc = bag >> 32
    weights = np.append(np.full(size, 0.5), -4.0)  # the last is the bias
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(which, weights[flat], len(bag)) + weights[-1]
        toxic_p = 1 / (1 + np.exp(-score))
        # log of the chance that no sentence is toxic; sentences without known words add almost nothing
        none = -np.bincount(bag_doc, np.logaddexp(0, score), len(ids)) - 1e-4
        push = np.where(toxic == 1, -np.exp(none) / -np.expm1(none), 1.0)
        slope = toxic_p * push[bag_doc]
        gradient = np.append(np.bincount(flat, slope[which], size), slope.sum()) / len(ids)
        gradient[:-1] += shrink * np.sign(weights[:-1]) + shrink * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate / (1 + step / 50) * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``toxicity`` (0 to 1) of each whole text, and ``offending``: its sentences of at least ``threshold``.

    Both columns replace others of their names. A null or empty text scores 0.
    """
    kept = [c for c in documents.columns if c not in ("toxicity", "offending")]
    documents = documents.select(*(F.col(f"`{c}`") for c in kept))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, offending = [], []
            for first, end, words in text_slices(batch.column("text"), LETTERS):
                numbers = sentence_numbers(words)
                begin = np.flatnonzero(np.diff(numbers, prepend=-1))
                if not len(begin):
                    chance.append(np.zeros(end - first))
                    offending += [[]] * (end - first)
                    continue
                word_score = weights[:-1][word_features(words)].sum(1, dtype=np.float64)
                known = np.add.reduceat((word_score != 0).astype(np.int32), begin) > 0
                total = np.where(known, np.add.reduceat(word_score, begin) + weights[-1], -30.0)
                doc = words.doc[begin]
                chance.append(-np.expm1(-np.bincount(doc, np.logaddexp(0, total), end - first)))
                own = [[] for _ in range(end - first)]
                for n in np.flatnonzero(total >= np.log(threshold / (1 - threshold))).tolist():
                    last = begin[n + 1] if n + 1 < len(begin) else len(numbers)
                    own[doc[n]].append(words.raw[words.start[begin[n]]: words.end[last - 1]].tobytes().decode())
                offending += own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(chance) if chance else [], pa.float64()),
                 pa.array(offending, pa.list_(pa.string()))], [*batch.schema.names, "toxicity", "offending"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(tidy(scored), f"{fields}, toxicity double, offending array<string>")


def held_out_rows(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, which training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from three quarters of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit(documents, read_table(spark, data_dir, "labels").filter(~held_out_rows()))
    return score(documents, weights).select(
        "doc_id", held_out_rows().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
